"""Each query against its independent DuckDB statement, on the sf0.01 tables
and on the small copy with nulls, repeated rows and repeated keys."""

import datetime as dt
import decimal

import duckdb
import pytest

from revload import jobs
from revload.operators import accounts_sql, analyses_sql, billing_log_sql, history_sql, quality_sql, reports_sql, workload_sql
from revload.plans import gold_sql

CASES = {
    "month_calendar": gold_sql.MONTH_CALENDAR_SQL,
    "company_month_grid": gold_sql.COMPANY_MONTH_GRID_SQL,
    "subscription_mrr_spans": gold_sql.SUBSCRIPTION_MRR_SPANS_SQL,
    "monthly_mrr": gold_sql.MONTHLY_MRR_SQL,
    "support_load_score": gold_sql.SUPPORT_LOAD_SCORE_SQL,
    "attach_support_metrics": gold_sql.ATTACH_SUPPORT_METRICS_SQL,
    "zero_fill_metrics": gold_sql.ZERO_FILL_METRICS_SQL,
    "high_priority_mom_change": gold_sql.HIGH_PRIORITY_MOM_CHANGE_SQL,
    "high_priority_spike_flag": gold_sql.HIGH_PRIORITY_SPIKE_FLAG_SQL,
    "company_monthly_metrics": gold_sql.COMPANY_MONTHLY_METRICS_SQL,
    "company_monthly_metrics_documented": gold_sql.DOCUMENTED_COMPANY_MONTHLY_METRICS_SQL,
    "billable_support_months": reports_sql.BILLABLE_SUPPORT_MONTHS_SQL,
    "toxic_score": reports_sql.TOXIC_SCORE_SQL,
    "industry_expense_ratio": reports_sql.INDUSTRY_EXPENSE_RATIO_SQL,
    "top_expensive_industries": reports_sql.TOP_EXPENSIVE_INDUSTRIES_SQL,
    "top_expensive_companies": reports_sql.TOP_EXPENSIVE_COMPANIES_SQL,
    "toxic_segment_flag": reports_sql.TOXIC_SEGMENT_FLAG_SQL,
    "toxic_companies": reports_sql.TOXIC_COMPANIES_SQL,
    "industry_growth_imbalance": reports_sql.INDUSTRY_GROWTH_IMBALANCE_SQL,
    "companies_without_revenue": reports_sql.COMPANIES_WITHOUT_REVENUE_SQL,
    "industry_monthly_summary": reports_sql.INDUSTRY_MONTHLY_SUMMARY_SQL,
    "spike_alerts": reports_sql.SPIKE_ALERTS_SQL,
    "rolling_support_load": reports_sql.ROLLING_SUPPORT_LOAD_SQL,
    "clean_companies": analyses_sql.CLEAN_COMPANIES_SQL,
    "clean_subscriptions": analyses_sql.CLEAN_SUBSCRIPTIONS_SQL,
    "parse_ticket_telemetry": analyses_sql.PARSE_TICKET_TELEMETRY_SQL,
    "high_priority_indicator": analyses_sql.HIGH_PRIORITY_INDICATOR_SQL,
    "plan_mrr_by_month": analyses_sql.PLAN_MRR_BY_MONTH_SQL,
    "active_subscription_counts": analyses_sql.ACTIVE_SUBSCRIPTION_COUNTS_SQL,
    "subscription_tenure_periods": analyses_sql.SUBSCRIPTION_TENURE_PERIODS_SQL,
    "invalid_subscription_spans": analyses_sql.INVALID_SUBSCRIPTION_SPANS_SQL,
    "priority_mix_by_month": analyses_sql.PRIORITY_MIX_BY_MONTH_SQL,
    "telemetry_breakdown": analyses_sql.TELEMETRY_BREAKDOWN_SQL,
    "late_arriving_tickets": analyses_sql.LATE_ARRIVING_TICKETS_SQL,
    "resolution_hours_by_industry": analyses_sql.RESOLUTION_HOURS_BY_INDUSTRY_SQL,
    "orphan_tickets": analyses_sql.ORPHAN_TICKETS_SQL,
    "off_calendar_tickets": analyses_sql.OFF_CALENDAR_TICKETS_SQL,
    "mrr_movements": analyses_sql.MRR_MOVEMENTS_SQL,
    "revenue_retention_by_cohort": analyses_sql.REVENUE_RETENTION_BY_COHORT_SQL,
    "industry_revenue_retention": analyses_sql.INDUSTRY_REVENUE_RETENTION_SQL,
    "validate_sources": quality_sql.VALIDATE_SOURCES_SQL,
    "validate_silver": quality_sql.VALIDATE_SILVER_SQL,
    "validate_gold": quality_sql.VALIDATE_GOLD_SQL,
    "check_unique_key": quality_sql.CHECK_UNIQUE_KEY_SQL,
    "check_numeric_bounds": quality_sql.CHECK_NUMERIC_BOUNDS_SQL,
    "check_accepted_values": quality_sql.CHECK_ACCEPTED_VALUES_SQL,
    "check_no_future_dates": quality_sql.CHECK_NO_FUTURE_DATES_SQL,
    "check_company_references": quality_sql.CHECK_COMPANY_REFERENCES_SQL,
    "quarantine_bad_telemetry": quality_sql.QUARANTINE_BAD_TELEMETRY_SQL,
    "dedup_support_tickets": quality_sql.DEDUP_SUPPORT_TICKETS_SQL,
    "upsert_companies": quality_sql.UPSERT_COMPANIES_SQL,
    "upsert_subscriptions": quality_sql.UPSERT_SUBSCRIPTIONS_SQL,
    "open_ticket_backlog": quality_sql.OPEN_TICKET_BACKLOG_SQL,
    "check_csv_headers": quality_sql.CHECK_CSV_HEADERS_SQL,
    "write_layer_table": quality_sql.WRITE_LAYER_TABLE_SQL,
    "read_layer_table": quality_sql.READ_LAYER_TABLE_SQL,
    "medallion_refresh": quality_sql.MEDALLION_REFRESH_SQL,
    "incremental_gold_refresh": gold_sql.COMPANY_MONTHLY_METRICS_SQL,
    "industry_scorecard": accounts_sql.INDUSTRY_SCORECARD_SQL,
    "publish_stored_reports": accounts_sql.PUBLISH_STORED_REPORTS_SQL,
    "renewal_worklist": accounts_sql.RENEWAL_WORKLIST_SQL,
    "support_cost_per_plan": accounts_sql.SUPPORT_COST_PER_PLAN_SQL,
    "zero_month_effect": accounts_sql.ZERO_MONTH_EFFECT_SQL,
    "plan_migrations": billing_log_sql.PLAN_MIGRATIONS_SQL,
    "reconcile_billing": billing_log_sql.RECONCILE_BILLING_SQL,
    "account_profitability": billing_log_sql.ACCOUNT_PROFITABILITY_SQL,
    "company_history": history_sql.COMPANY_HISTORY_SQL,
    "support_load_by_past_industry": history_sql.SUPPORT_LOAD_BY_PAST_INDUSTRY_SQL,
    "restated_mrr": history_sql.RESTATED_MRR_SQL,
    "revenue_after_spikes": history_sql.REVENUE_AFTER_SPIKES_SQL,
    "customer_survival": history_sql.CUSTOMER_SURVIVAL_SQL,
    "lasting_load_changes": history_sql.LASTING_LOAD_CHANGES_SQL,
    "support_workload_peaks": workload_sql.SUPPORT_WORKLOAD_PEAKS_SQL,
}
FOLDERS = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in ["raw_companies", "raw_subscriptions", "raw_support_tickets", "landing_lines", "subscription_events", "support_rates"]:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{folder}/{t}.parquet'")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, duck, name, folder):
    got = getattr(jobs, name)(spark, f"{data_dir}/{folder}").collect()
    want = duck[folder].execute(CASES[name]).fetchall()
    assert _rows(got) == _rows(want)

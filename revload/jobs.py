"""Runnable jobs: each reads the raw tables of a folder and returns a result.

Every job takes ``(spark, folder)``, where the folder holds the raw tables as
``<name>.parquet``. The reporting date is the ``revload.asOf`` setting of the
session (``yyyy-MM-dd``), defaulting to ``REPORTING_DATE``; one value serves
every layer of a run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revload.functions.dates import utc_instant
from revload.operators import (billing_log, cleaning, history, outcomes, quality, reports, revenue, sketches, support, timeline,
                               versions, workload)
from revload.plans import gold, incremental, medallion, publishing
from revload.schemas import BRONZE, GOLD, SILVER
from revload.session import storage_root
from revload.sources import landing, layers, tables

AS_OF_CONF = "revload.asOf"
# The reporting date of the current data deliveries.
REPORTING_DATE = _dt.date(2026, 6, 15)


def as_of(spark: SparkSession) -> _dt.date:
    """The reporting date of this session's runs."""
    value = spark.conf.get(AS_OF_CONF, None)
    return _dt.date.fromisoformat(value) if value else REPORTING_DATE


def _silver_companies(spark, folder):
    return cleaning.clean_companies(tables.raw_companies(spark, folder))


def _gold(spark, folder, **kwargs) -> DataFrame:
    return gold.company_monthly_metrics(
        _silver_companies(spark, folder), tables.raw_subscriptions(spark, folder),
        tables.raw_support_tickets(spark, folder), as_of(spark), **kwargs)


def _documented(spark, folder) -> DataFrame:
    return _gold(spark, folder, drop_declines=False, flag_zero_baseline=True)


def _dense(spark, folder) -> DataFrame:
    return gold.dense_metrics(
        _silver_companies(spark, folder), tables.raw_subscriptions(spark, folder),
        tables.raw_support_tickets(spark, folder), as_of(spark))


# --- silver ---------------------------------------------------------------

def _store(spark: SparkSession, df: DataFrame, layer: str, table: str) -> DataFrame:
    """Overwrite ``layer.table`` under the storage root; return the stored rows."""
    return layers.write_layer_table(spark, df, layer, table, storage_root(spark))


def clean_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Silver company dimension (one survivor per id), stored as silver companies."""
    return _store(spark, _silver_companies(spark, folder), SILVER, "companies")


def clean_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver subscriptions (business columns of every row), stored as silver subscriptions."""
    return _store(spark, cleaning.clean_subscriptions(tables.raw_subscriptions(spark, folder)),
                  SILVER, "subscriptions")


def parse_ticket_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Silver tickets with telemetry flattened, stored as silver support_tickets."""
    return _store(spark, cleaning.parse_ticket_telemetry(tables.raw_support_tickets(spark, folder)),
                  SILVER, "support_tickets")


def high_priority_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket: parsed priority and is_high."""
    return cleaning.high_priority_indicator(tables.raw_support_tickets(spark, folder))


def ingestion_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket rows with their load time appended."""
    return cleaning.ingestion_metadata(tables.raw_support_tickets(spark, folder))


def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Silver month calendar, stored as silver calendar."""
    return _store(spark, timeline.month_calendar(tables.raw_subscriptions(spark, folder), as_of(spark)),
                  SILVER, "calendar")


# --- gold building blocks -------------------------------------------------

def company_month_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every company x every calendar month."""
    bounds = timeline.calendar_bounds(tables.raw_subscriptions(spark, folder), as_of(spark))
    return timeline.company_month_grid(_silver_companies(spark, folder), bounds)


def subscription_mrr_spans(spark: SparkSession, folder: str) -> DataFrame:
    """MRR per company and raw date pair with month bounds."""
    return revenue.subscription_mrr_spans(tables.raw_subscriptions(spark, folder), as_of(spark))


def monthly_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """MRR per company and covered month."""
    return revenue.monthly_mrr(tables.raw_subscriptions(spark, folder), as_of(spark))


def support_load_score(spark: SparkSession, folder: str) -> DataFrame:
    """Support load and high-priority count per company and ticket month."""
    return support.support_load_score(tables.raw_support_tickets(spark, folder))


def attach_support_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Grid with support metrics, NULL where no tickets."""
    bounds = timeline.calendar_bounds(tables.raw_subscriptions(spark, folder), as_of(spark))
    lo, hi = timeline.bounds_scalars(bounds)
    return support.attach_support_metrics(_silver_companies(spark, folder),
                                          support_load_score(spark, folder), lo, hi)


def zero_fill_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Dense company-month table, zero-filled, before change and flag."""
    return _dense(spark, folder).select(
        "company_id", "company_name", "industry", "metric_month", "mrr",
        "priority_tickets", "support_load_score")


def high_priority_mom_change(spark: SparkSession, folder: str) -> DataFrame:
    """Percent change of high-priority tickets against the previous month."""
    return _dense(spark, folder).select(
        "company_id", "metric_month", "priority_tickets", "prev_priority_tickets",
        "high_priority_mom_pct_spike")


def high_priority_spike_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Spike flag, declining months removed."""
    return support.high_priority_spike_flag(_dense(spark, folder)).select(
        "company_id", "metric_month", "high_priority_mom_pct_spike",
        "high_priority_mom_spike_flag")


def company_monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table with the long-standing defaults, stored as gold
    company_monthly_metrics."""
    return _store(spark, _gold(spark, folder), GOLD, "company_monthly_metrics")


def company_monthly_metrics_documented(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table with the documented behaviour (dense, zero-baseline spikes)."""
    return _documented(spark, folder)


# --- reports ----------------------------------------------------------------

def billable_support_months(spark: SparkSession, folder: str) -> DataFrame:
    """Gold company-months with non-zero MRR and non-zero support load: the base of every cost ratio."""
    return reports.billable_support_months(_gold(spark, folder))


def toxic_score(spark: SparkSession, folder: str) -> DataFrame:
    """Support load as a percent of MRR per billable company-month, to spot customers whose support eats their revenue."""
    return reports.toxic_score(_gold(spark, folder))


def industry_expense_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Support load per unit of MRR for each industry label, over billable months."""
    return reports.industry_expense_ratio(billable_support_months(spark, folder))


def top_expensive_industries(spark: SparkSession, folder: str) -> DataFrame:
    """The five industries that cost most to support relative to their MRR."""
    return reports.top_expensive_industries(industry_expense_ratio(spark, folder))


def top_expensive_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers that cost most to support relative to their MRR."""
    return reports.top_expensive_companies(billable_support_months(spark, folder))


def toxic_segment_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Industries whose support load exceeds 30 percent of their MRR on the dense table."""
    return reports.toxic_segment_flag(_documented(spark, folder))


def toxic_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose support load exceeds 30 percent of their MRR on the dense table."""
    return reports.toxic_companies(_documented(spark, folder))


def industry_growth_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Industry-months where MRR grows but support load grows at least twice as fast."""
    return reports.industry_growth_imbalance(_documented(spark, folder))


def companies_without_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Registered customers that file tickets but never pay, which billable reports hide."""
    return reports.companies_without_revenue(_documented(spark, folder))


def industry_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """MRR, load, high-priority tickets and spikes per industry and month, for executive reporting."""
    return reports.industry_monthly_summary(_gold(spark, folder, drop_declines=False))


def spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged spike months with the counts before and after, for account teams."""
    return reports.spike_alerts(_gold(spark, folder, keep_previous=True))


def rolling_support_load(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing three-month support load and high-priority tickets per customer."""
    return support.rolling_support_load(zero_fill_metrics(spark, folder))


# --- revenue and ticket analyses -------------------------------------------

def plan_mrr_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """MRR and covering subscription rows per plan and month."""
    return revenue.plan_mrr_by_month(tables.raw_subscriptions(spark, folder), as_of(spark))


def active_subscription_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct covering subscriptions and companies per calendar month, zeros included."""
    subs = tables.raw_subscriptions(spark, folder)
    return revenue.active_subscription_counts(
        subs, timeline.month_calendar(subs, as_of(spark)), as_of(spark))


def subscription_tenure_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's continuous runs of covered months (tenures)."""
    return revenue.subscription_tenure_periods(tables.raw_subscriptions(spark, folder), as_of(spark))


def invalid_subscription_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription rows that bill wrongly or never, one row per broken rule."""
    return revenue.invalid_subscription_spans(tables.raw_subscriptions(spark, folder), as_of(spark))


def priority_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per month and parsed priority value, exposing missing and misspelled priorities."""
    return support.priority_mix_by_month(tables.raw_support_tickets(spark, folder))


def telemetry_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets and high-priority tickets per month, browser and operating system."""
    return support.telemetry_breakdown(tables.raw_support_tickets(spark, folder))


def late_arriving_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """How many ticket rows arrive in a later month than created, and how late, per creation month."""
    return support.late_arriving_tickets(tables.raw_support_tickets(spark, folder))


def resolution_hours_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Total and average resolution hours of solved tickets per industry and month."""
    return support.resolution_hours_by_industry(tables.raw_support_tickets(spark, folder),
                                                _silver_companies(spark, folder))


def orphan_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Support load that tickets of unregistered or missing companies take out of the gold table."""
    return support.orphan_tickets(tables.raw_support_tickets(spark, folder),
                                  tables.raw_companies(spark, folder))


def off_calendar_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket rows the gold table cannot place, with the reason."""
    bounds = timeline.calendar_bounds(tables.raw_subscriptions(spark, folder), as_of(spark))
    return support.off_calendar_tickets(tables.raw_support_tickets(spark, folder),
                                        _silver_companies(spark, folder), bounds)


# --- data quality -------------------------------------------------------------

def _raws(spark, folder):
    return (tables.raw_companies(spark, folder), tables.raw_subscriptions(spark, folder),
            tables.raw_support_tickets(spark, folder))


def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Five checks over the raw tables (NULL fails)."""
    return quality.validate_sources(*_raws(spark, folder))


def validate_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Eight checks over the four silver tables."""
    comp, subs, tick = _raws(spark, folder)
    return quality.validate_silver(cleaning.clean_companies(comp), cleaning.clean_subscriptions(subs),
                                   cleaning.parse_ticket_telemetry(tick),
                                   timeline.month_calendar(subs, as_of(spark)), as_of(spark))


def validate_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Grain, sign and flag checks over the gold table."""
    return quality.validate_gold(_gold(spark, folder))


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Key uniqueness of the raw tables and the landed lines."""
    comp, subs, tick = _raws(spark, folder)
    return quality.check_unique_key({
        "raw_companies": (comp, ["company_id"]),
        "raw_subscriptions": (subs, ["subscription_id"]),
        "raw_support_tickets": (tick, ["ticket_id"]),
        "landing_lines": (tables.landing_lines(spark, folder), ["source_file", "line_no"]),
    })


def check_numeric_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Zero and negative amounts and non-positive resolution hours."""
    _, subs, tick = _raws(spark, folder)
    return quality.check_numeric_bounds(subs, tick)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses and parsed priorities outside their exact accepted values."""
    _, subs, tick = _raws(spark, folder)
    return quality.check_accepted_values(subs, tick)


def check_no_future_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar months and ticket creation days after the reporting date."""
    _, subs, tick = _raws(spark, folder)
    return quality.check_no_future_dates(timeline.month_calendar(subs, as_of(spark)), tick,
                                         as_of(spark))


def check_company_references(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription and ticket rows whose company is missing from the registry."""
    comp, subs, tick = _raws(spark, folder)
    return quality.check_company_references(comp, {"raw_subscriptions": subs,
                                                   "raw_support_tickets": tick})


def quarantine_bad_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with invalid telemetry, stored as the quarantine table."""
    bad = quality.quarantine_bad_telemetry(tables.raw_support_tickets(spark, folder))
    return layers.write_layer_table(spark, bad, "quarantine", "bad_telemetry", storage_root(spark))


# --- current versions ------------------------------------------------------

def dedup_support_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered version of every ticket."""
    return versions.dedup_support_tickets(tables.raw_support_tickets(spark, folder))


def _merge_current(spark, table: str, merge, deliveries: DataFrame, folder: str) -> DataFrame:
    """Merge deliveries into the stored current table fed from ``folder``.

    Each source keeps its own current table, so deliveries of one source
    never mix with another's.
    """
    import hashlib
    table = f"{table}_{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}"
    root = storage_root(spark)
    current = (layers.read_layer_table(spark, "current", table)
               if layers.table_exists(spark, "current", table) else None)
    merged = layers.cut_lineage(merge(current, deliveries))
    return layers.write_layer_table(spark, merged, "current", table, root)


def upsert_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all company exports into the stored current company table."""
    return _merge_current(spark, "companies", versions.upsert_companies,
                          tables.raw_companies(spark, folder), folder)


def upsert_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all subscription extracts into the stored current subscription table."""
    return _merge_current(spark, "subscriptions", versions.upsert_subscriptions,
                          tables.raw_subscriptions(spark, folder), folder)


def open_ticket_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Open tickets per company as of the reporting date."""
    landed = support.landed_before(tables.raw_support_tickets(spark, folder), as_of(spark))
    return support.open_ticket_backlog(versions.dedup_support_tickets(landed))


# --- sketches ---------------------------------------------------------------

def approx_resolution_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, p90 and p99 resolution hours per industry from mergeable KLL sketches."""
    return sketches.approx_resolution_percentiles(tables.raw_support_tickets(spark, folder),
                                                  _silver_companies(spark, folder))


def approx_distinct_ticketing_companies(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct ticketing companies per month."""
    return sketches.approx_distinct_ticketing_companies(tables.raw_support_tickets(spark, folder))


def approx_top_support_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Companies filing at least one percent of all tickets (heavy hitters)."""
    return sketches.approx_top_support_companies(tables.raw_support_tickets(spark, folder))


# --- landed files and layer tables -------------------------------------------

def _ingest(spark: SparkSession, folder: str, kind: str, table: str) -> DataFrame:
    rows, rejected = landing.ingest_landed(tables.landing_lines(spark, folder), kind)
    root = storage_root(spark)
    layers.write_layer_table(spark, rejected, BRONZE, f"rejected_{kind}_files", root)
    return layers.write_layer_table(spark, rows, BRONZE, table, root)


def ingest_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Landed company files into bronze raw_companies (bad files rejected whole)."""
    return _ingest(spark, folder, "companies", "raw_companies")


def ingest_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed subscription files into bronze raw_subscriptions."""
    return _ingest(spark, folder, "subscriptions", "raw_subscriptions")


def ingest_support_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ticket files into bronze raw_support_tickets."""
    return _ingest(spark, folder, "tickets", "raw_support_tickets")


def check_csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each landed file's header names the expected columns in order."""
    return landing.check_csv_headers(tables.landing_lines(spark, folder))


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed landed lines, stored as the quarantine table."""
    bad = landing.quarantine_malformed_lines(tables.landing_lines(spark, folder))
    return layers.write_layer_table(spark, bad, "quarantine", "malformed_lines", storage_root(spark))


def write_layer_table(spark: SparkSession, folder: str) -> DataFrame:
    """raw_subscriptions stored as 1_bronze.raw_subscriptions and read back."""
    return layers.write_layer_table(spark, tables.raw_subscriptions(spark, folder), BRONZE,
                                    "raw_subscriptions", storage_root(spark))


def read_layer_table(spark: SparkSession, folder: str) -> DataFrame:
    """raw_companies stored once as 1_bronze.raw_companies, read by name."""
    layers.write_layer_table(spark, tables.raw_companies(spark, folder), BRONZE, "raw_companies",
                             storage_root(spark))
    return layers.read_layer_table(spark, BRONZE, "raw_companies")


def medallion_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All eight tables rebuilt; rows stored per table."""
    comp, subs, tick = _raws(spark, folder)
    return medallion.refresh(spark, comp, subs, tick, storage_root(spark), as_of(spark))


# The landing time splitting the first gold build from the increment.
INCREMENT_CUTOFF = _dt.datetime(2026, 5, 1)


def incremental_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Gold built from tickets landed before the cutoff, then the later
    tickets applied as an increment; equals a full rebuild."""
    comp, subs, tick = _raws(spark, folder)
    companies = cleaning.clean_companies(comp)
    cutoff = utc_instant(INCREMENT_CUTOFF)
    early, late = tick.where(F.col("landed_at") < cutoff), tick.where(F.col("landed_at") >= cutoff)
    root = storage_root(spark)
    gold0, state0 = incremental.initial_build(companies, subs, early, as_of(spark))
    layers.write_layer_table(spark, gold0, GOLD, "company_monthly_metrics", root, partition_by=["metric_month"])
    layers.write_layer_table(spark, state0, GOLD, "support_state", root, partition_by=["ticket_month"])
    return incremental.refresh_stored(spark, companies, subs, tick, late, root, as_of(spark))


# --- models -----------------------------------------------------------------

def cancellation_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Cancel probability per labelled company; the hold-out AUC is stored
    in the models.cancellation_risk_quality table."""
    from revload.models import churn
    comp, subs, tick = _raws(spark, folder)
    scores, auc = churn.cancellation_risk(cleaning.clean_companies(comp), subs, tick, as_of(spark))
    quality_row = spark.createDataFrame([(auc,)], "holdout_auc double")
    layers.write_layer_table(spark, quality_row, "models", "cancellation_risk_quality",
                             storage_root(spark))
    return scores


def company_segments(spark: SparkSession, folder: str) -> DataFrame:
    """K-means customer segments named sustainable or costly."""
    from revload.models import features, segments
    tick = tables.raw_support_tickets(spark, folder)
    return segments.company_segments(_documented(spark, folder),
                                     features.company_ticket_features(tick, as_of(spark)))


def support_load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's support load per industry with a one-month backtest."""
    from revload.models import forecast
    return forecast.support_load_forecast(_documented(spark, folder), as_of(spark))


def priority_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred priority for tickets without a valid one; hold-out accuracy
    is stored in the models.priority_inference_quality table."""
    from revload.models import priority
    inferred, quality_stats = priority.priority_inference(tables.raw_support_tickets(spark, folder))
    q = spark.createDataFrame([tuple(quality_stats.values())],
                              "holdout_accuracy double, holdout_rows long, majority_baseline double")
    layers.write_layer_table(spark, q, "models", "priority_inference_quality", storage_root(spark))
    return inferred


def mrr_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly MRR bridge: new, expansion, contraction and churned MRR."""
    subs = tables.raw_subscriptions(spark, folder)
    return revenue.mrr_movements(subs, timeline.calendar_bounds(subs, as_of(spark)), as_of(spark))


def revenue_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue retention by first-paying-month cohort, month by month."""
    subs = tables.raw_subscriptions(spark, folder)
    return revenue.revenue_retention_by_cohort(subs, timeline.calendar_bounds(subs, as_of(spark)),
                                               as_of(spark))


def industry_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-month net revenue retention per industry: how durable each
    industry's revenue is, next to the support it consumes."""
    return revenue.industry_revenue_retention(tables.raw_subscriptions(spark, folder),
                                              _silver_companies(spark, folder), as_of(spark))


# --- accounts and renewals ----------------------------------------------------

def _current_subscriptions(spark, folder):
    return versions.upsert_subscriptions(None, tables.raw_subscriptions(spark, folder))


def _current_dense(spark, folder) -> DataFrame:
    """The dense company-month table in which every subscription and ticket id counts once."""
    return gold.dense_metrics(_silver_companies(spark, folder), _current_subscriptions(spark, folder),
                              dedup_support_tickets(spark, folder), as_of(spark))


def industry_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per industry, a year's revenue, support load, growth and kept revenue: is it sustainable?"""
    return reports.industry_scorecard(_current_dense(spark, folder), as_of(spark))


def support_cost_per_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Support load per unit of MRR by plan, to price plans against the support they consume."""
    covered = revenue.covered_months(_current_subscriptions(spark, folder), as_of(spark))
    return reports.support_cost_per_plan(_current_dense(spark, folder), covered)


def renewal_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions that end within 90 days, with what their company costs to support."""
    return reports.renewal_worklist(_current_subscriptions(spark, folder), _silver_companies(spark, folder),
                                    _current_dense(spark, folder), as_of(spark))


def zero_month_effect(spark: SparkSession, folder: str) -> DataFrame:
    """What expense ratios hide by leaving out months without revenue or support load."""
    return reports.zero_month_effect(_gold(spark, folder), as_of(spark))


def publish_stored_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Silver and gold stored once, then all reports and checks published from them."""
    medallion_refresh(spark, folder)
    return publishing.publish(spark, storage_root(spark), as_of(spark))


# --- history and outcomes -------------------------------------------------------

def company_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each company's registry entry with its validity period, merged into the stored history."""
    return _merge_current(spark, "company_history", history.company_history, tables.raw_companies(spark, folder), folder)


def support_load_by_past_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Support load by the industry each company had at the time, whatever it is called now."""
    versions_of = history.company_history(None, tables.raw_companies(spark, folder))
    return history.support_load_by_past_industry(versions_of, dedup_support_tickets(spark, folder))


def restated_mrr(spark: SparkSession, folder: str) -> DataFrame:
    """How far later billing extracts restated each month's revenue as known at its end."""
    return outcomes.restated_mrr(tables.raw_subscriptions(spark, folder), as_of(spark))


def revenue_after_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue three months after a high-priority spike, beside the industry's other months."""
    flagged = support.high_priority_spike_flag(_current_dense(spark, folder), drop_declines=False, flag_zero_baseline=True)
    return outcomes.revenue_after_spikes(flagged, as_of(spark))


def customer_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long customers stay, per industry, with running ones counted as far as they have come."""
    return outcomes.customer_survival(_current_subscriptions(spark, folder), _silver_companies(spark, folder), as_of(spark))


def lasting_load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose support load moved to a lastingly different level, and since when."""
    load = support.support_load_score(dedup_support_tickets(spark, folder))
    return outcomes.lasting_load_changes(load, _silver_companies(spark, folder), as_of(spark))


def support_workload_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Most tickets in work at once and hours of work per day, to plan support staffing."""
    return workload.support_workload_peaks(dedup_support_tickets(spark, folder), as_of(spark))


# --- subscription log and support costs ------------------------------------------

def plan_migrations(spark: SparkSession, folder: str) -> DataFrame:
    """Between which plans customers and revenue move each month."""
    return billing_log.plan_migrations(tables.subscription_events(spark, folder))


def reconcile_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions whose current billing disagrees with their event log, and why."""
    return billing_log.reconcile_billing(_current_subscriptions(spark, folder), tables.subscription_events(spark, folder), as_of(spark))


def account_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """What a year's revenue leaves after the real cost of support, per customer and industry."""
    return billing_log.account_profitability(_silver_companies(spark, folder), _current_subscriptions(spark, folder),
                                             dedup_support_tickets(spark, folder), tables.support_rates(spark, folder), as_of(spark))

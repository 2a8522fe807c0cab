"""Independent DuckDB statements of the account, renewal and published reports (reporting date 2026-06-15)."""

from revload.operators.quality_sql import (DEDUP_SUPPORT_TICKETS_SQL, UPSERT_SUBSCRIPTIONS_SQL, VALIDATE_GOLD_SQL,
                                           VALIDATE_SILVER_SQL)
from revload.operators.reports_sql import GOLD_CTE, TOP_EXPENSIVE_INDUSTRIES_SQL, TOXIC_SCORE_SQL, _round_div
from revload.plans.gold_sql import DENSE_SQL

# The dense table over the current version of every subscription and ticket.
CURRENT_DENSE_SQL = (f"WITH current_subscriptions AS ({UPSERT_SUBSCRIPTIONS_SQL}), current_tickets AS ({DEDUP_SUPPORT_TICKETS_SQL}),"
                     + DENSE_SQL.strip().removeprefix("WITH").replace("raw_subscriptions", "current_subscriptions")
                     .replace("raw_support_tickets", "current_tickets"))

_THIS_YEAR = "metric_month BETWEEN DATE '2025-07-01' AND DATE '2026-06-01'"
_LAST_YEAR = "metric_month BETWEEN DATE '2024-07-01' AND DATE '2025-06-01'"

INDUSTRY_SCORECARD_SQL = CURRENT_DENSE_SQL + f""",
labelled AS (SELECT *, lower(regexp_replace(industry, '\\s+', '', 'g')) AS label FROM dense),
spelled AS (
  SELECT label, industry, row_number() OVER (PARTITION BY label ORDER BY count(DISTINCT company_id) DESC, industry) AS place
  FROM labelled GROUP BY label, industry),
kept AS (
  SELECT label, CAST(sum(now) AS DOUBLE) / CAST(sum(base) AS DOUBLE) AS kept_revenue
  FROM (SELECT label, company_id, sum(mrr) FILTER (WHERE metric_month = DATE '2025-06-01') AS base,
               coalesce(sum(mrr) FILTER (WHERE metric_month = DATE '2026-06-01'), 0) AS now
        FROM labelled GROUP BY label, company_id) WHERE base > 0 GROUP BY label),
totals AS (
  SELECT label, count(DISTINCT company_id) AS companies,
         coalesce(sum(mrr) FILTER (WHERE {_THIS_YEAR}), 0) AS mrr,
         coalesce(sum(mrr) FILTER (WHERE {_LAST_YEAR}), 0) AS mrr_last_year,
         coalesce(sum(support_load_score) FILTER (WHERE {_THIS_YEAR}), 0) AS support_load,
         coalesce(sum(support_load_score) FILTER (WHERE {_LAST_YEAR}), 0) AS load_last_year
  FROM labelled GROUP BY label),
grown AS (
  SELECT *, CASE WHEN mrr_last_year <> 0 THEN CAST(mrr - mrr_last_year AS DOUBLE) / CAST(mrr_last_year AS DOUBLE) END AS mrr_growth,
         CASE WHEN load_last_year <> 0 THEN CAST(support_load - load_last_year AS DOUBLE) / CAST(load_last_year AS DOUBLE) END AS load_growth
  FROM totals)
SELECT s.industry, companies, mrr, mrr_last_year, support_load, load_last_year, mrr_growth, load_growth, kept_revenue,
       support_load > 0.30 * mrr AS is_toxic, coalesce(mrr_growth > 0 AND load_growth >= 2 * mrr_growth, false) AS is_imbalanced
FROM grown g JOIN spelled s ON s.label IS NOT DISTINCT FROM g.label AND s.place = 1
LEFT JOIN kept k ON k.label IS NOT DISTINCT FROM g.label"""

SUPPORT_COST_PER_PLAN_SQL = CURRENT_DENSE_SQL + """,
busy AS MATERIALIZED (
  SELECT company_id, metric_month, support_load_score FROM dense WHERE mrr <> 0 AND support_load_score <> 0),
held AS MATERIALIZED (
  SELECT company_id, metric_month, plan_name, coalesce(sum(monthly_amount), 0) AS amount,
         count(*) OVER (PARTITION BY company_id, metric_month) AS plans
  FROM covered GROUP BY company_id, metric_month, plan_name)
SELECT plan_name, count(*) AS company_months, sum(amount) AS mrr, sum(CAST(support_load_score AS DOUBLE) / plans) AS support_load,
       CASE WHEN sum(amount) <> 0 THEN sum(CAST(support_load_score AS DOUBLE) / plans) / CAST(sum(amount) AS DOUBLE) END AS load_per_mrr
FROM held JOIN busy USING (company_id, metric_month) GROUP BY plan_name"""

RENEWAL_WORKLIST_SQL = CURRENT_DENSE_SQL + f""",
account AS (
  SELECT c.company_id, c.company_name, c.industry, coalesce(sum(mrr) FILTER (WHERE {_THIS_YEAR}), 0) AS company_mrr,
         coalesce(sum(support_load_score) FILTER (WHERE {_THIS_YEAR}), 0) AS company_load
  FROM companies c LEFT JOIN dense USING (company_id) GROUP BY ALL)
SELECT subscription_id, s.company_id, company_name, industry, plan_name, monthly_amount, end_date, company_mrr, company_load,
       coalesce(company_load > 0.30 * company_mrr, false) AS renegotiate
FROM current_subscriptions s LEFT JOIN account a ON a.company_id = s.company_id
WHERE lower(trim(status)) = 'active' AND end_date BETWEEN DATE '2026-06-16' AND DATE '2026-09-13'"""

_BILLABLE = "FILTER (WHERE mrr <> 0 AND support_load_score <> 0)"
ZERO_MONTH_EFFECT_SQL = DENSE_SQL + GOLD_CTE + f"""
SELECT industry, CAST({_round_div(f"sum(support_load_score) {_BILLABLE}", f"sum(mrr) {_BILLABLE}", 6)} AS DECIMAL(38,6)) AS ratio_without_zero_months,
       CAST({_round_div("sum(support_load_score)", "sum(mrr)", 6)} AS DECIMAL(38,6)) AS ratio_with_zero_months,
       coalesce(sum(support_load_score) FILTER (WHERE mrr = 0), 0) AS unpaid_load,
       coalesce(sum(mrr) FILTER (WHERE support_load_score = 0), 0) AS quiet_mrr
FROM gold WHERE metric_month <= DATE '2026-06-01' GROUP BY industry"""

PUBLISH_STORED_REPORTS_SQL = f"""
SELECT 'toxic_score' AS report, company_id AS subject, metric_month, CAST(toxic_score AS DECIMAL(38,6)) AS value
FROM ({TOXIC_SCORE_SQL})
UNION ALL SELECT 'top_expensive_industries', industry, NULL, expense_ratio FROM ({TOP_EXPENSIVE_INDUSTRIES_SQL})
UNION ALL SELECT 'validate_silver', table_name || '.' || check_name, NULL, violations FROM ({VALIDATE_SILVER_SQL})
UNION ALL SELECT 'validate_gold', table_name || '.' || check_name, NULL, violations FROM ({VALIDATE_GOLD_SQL})"""

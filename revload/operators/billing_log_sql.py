"""Independent DuckDB statements of the reports on the subscription log and support costs (reporting date 2026-06-15)."""

from revload.operators.quality_sql import DEDUP_SUPPORT_TICKETS_SQL, UPSERT_SUBSCRIPTIONS_SQL
from revload.plans.gold_sql import COMPANIES_SQL, MRR_SQL, TELEMETRY_TEXT

PLAN_MIGRATIONS_SQL = """
WITH e AS (
  SELECT DISTINCT subscription_id, event_no, CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS m, lower(trim(event_type)) = 'cancel' AS over,
         plan_name, coalesce(monthly_amount, 0) AS amount FROM subscription_events),
s AS (SELECT subscription_id, event_no, m, CASE WHEN NOT over THEN plan_name END AS plan, CASE WHEN over THEN 0 ELSE amount END AS amount FROM e),
moves AS (
  SELECT now.*, old.plan AS from_plan, coalesce(old.amount, 0) AS old_amount FROM s now LEFT JOIN s old ON old.subscription_id = now.subscription_id
     AND old.event_no = (SELECT max(event_no) FROM s x WHERE x.subscription_id = now.subscription_id AND x.event_no < now.event_no))
SELECT m AS metric_month, from_plan, plan AS to_plan, count(*) AS events, count(DISTINCT subscription_id) AS subscriptions,
       sum(old_amount) AS mrr_before, sum(amount) AS mrr_after, sum(amount - old_amount) AS mrr_change
FROM moves GROUP BY ALL"""

RECONCILE_BILLING_SQL = f"""
WITH b AS (
  SELECT subscription_id, company_id, coalesce(start_date <= DATE '2026-06-15' AND (end_date IS NULL OR end_date > DATE '2026-06-15'), false) AS runs, monthly_amount
  FROM ({UPSERT_SUBSCRIPTIONS_SQL})),
l AS (
  SELECT DISTINCT subscription_id, company_id, occurred_at, lower(trim(event_type)) = 'cancel' AS over, monthly_amount FROM subscription_events e
  WHERE occurred_at < TIMESTAMPTZ '2026-06-16 00:00:00+00' AND event_no = (SELECT max(event_no) FROM subscription_events x
        WHERE x.subscription_id = e.subscription_id AND x.occurred_at < TIMESTAMPTZ '2026-06-16 00:00:00+00')),
j AS (
  SELECT subscription_id, coalesce(b.company_id, l.company_id) AS company_id, CASE WHEN runs THEN coalesce(b.monthly_amount, 0) ELSE 0 END AS billed,
         CASE WHEN over THEN 0 ELSE coalesce(l.monthly_amount, 0) END AS logged,
         CASE WHEN l.occurred_at IS NULL THEN 'not_logged' WHEN over THEN 'cancelled' WHEN runs THEN 'wrong_amount' ELSE 'not_billed' END AS reason, occurred_at
  FROM b FULL JOIN l USING (subscription_id))
SELECT subscription_id, company_id, billed, logged, logged - billed AS difference, reason, occurred_at AS logged_since FROM j WHERE billed <> logged"""

ACCOUNT_PROFITABILITY_SQL = f"""
WITH {COMPANIES_SQL.strip()},
current_subscriptions AS ({UPSERT_SUBSCRIPTIONS_SQL}),
{MRR_SQL.strip().replace("raw_subscriptions", "current_subscriptions")},
t AS (
  SELECT company_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(resolution_time_hours, 0) AS hours,
         lower(trim(CASE WHEN json_type(tj) = 'OBJECT' AND json_type(tj, '$.priority') = 'VARCHAR' THEN json_extract_string(tj, '$.priority') END)) AS said
  FROM (SELECT *, {TELEMETRY_TEXT} AS tj FROM ({DEDUP_SUPPORT_TICKETS_SQL}))),
priced AS (
  SELECT t.company_id, r.cost_per_ticket + t.hours * r.cost_per_hour AS cost
  FROM t LEFT JOIN support_rates r ON r.company_id = t.company_id
   AND r.priority = CASE said WHEN 'medium' THEN 'Medium' WHEN 'low' THEN 'Low' ELSE 'High' END
   AND r.valid_from = (SELECT max(valid_from) FROM support_rates x WHERE x.company_id = r.company_id AND x.priority = r.priority AND x.valid_from <= t.day)
  WHERE day >= DATE '2025-07-01' AND day < DATE '2026-07-01'),
support_cost AS (SELECT company_id, count(*) AS tickets, count(*) - count(cost) AS uncosted, sum(cost) AS cost FROM priced GROUP BY company_id),
paid AS (SELECT company_id, sum(mrr) AS mrr FROM mrr WHERE metric_month BETWEEN DATE '2025-07-01' AND DATE '2026-06-01' GROUP BY company_id),
accounts AS (
  SELECT industry, company_id, coalesce(mrr, 0) AS mrr, coalesce(tickets, 0) AS tickets, coalesce(uncosted, 0) AS uncosted_tickets, coalesce(cost, 0) AS support_cost
  FROM companies LEFT JOIN paid USING (company_id) LEFT JOIN support_cost USING (company_id)),
every AS (
  SELECT * FROM accounts UNION ALL
  SELECT industry, NULL, sum(mrr), sum(tickets), sum(uncosted_tickets), sum(support_cost) FROM accounts GROUP BY industry)
SELECT industry, company_id, mrr, CAST(tickets AS BIGINT), CAST(uncosted_tickets AS BIGINT), support_cost, mrr - support_cost AS margin,
       CASE WHEN mrr <> 0 THEN CAST(support_cost AS DOUBLE) / CAST(mrr AS DOUBLE) END AS cost_per_mrr, support_cost > 0.30 * mrr AS is_toxic FROM every"""

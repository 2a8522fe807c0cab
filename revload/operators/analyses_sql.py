"""Independent DuckDB statements of the silver tables and the revenue and
ticket analyses (raw tables as views, reporting date 2026-06-15)."""

from revload.plans.gold_sql import (CALENDAR_SQL, COMPANIES_SQL, MRR_SQL, TELEMETRY_TEXT)

_UTC_MONTH = "CAST(date_trunc('month', {c} AT TIME ZONE 'UTC') AS DATE)"
_PARSED = f"""
parsed AS (
  SELECT *, {TELEMETRY_TEXT} AS tj FROM raw_support_tickets),
fields AS (
  SELECT *,
    CASE WHEN json_type(tj) = 'OBJECT' AND json_type(tj, '$.browser') NOT IN ('NULL')
         THEN json_extract_string(tj, '$.browser') END AS browser,
    CASE WHEN json_type(tj) = 'OBJECT' AND json_type(tj, '$.os') NOT IN ('NULL')
         THEN json_extract_string(tj, '$.os') END AS os,
    CASE WHEN json_type(tj) = 'OBJECT' AND json_type(tj, '$.priority') NOT IN ('NULL')
         THEN json_extract_string(tj, '$.priority') END AS priority
  FROM parsed)"""
_IS_HIGH = "CASE WHEN upper(priority) <> 'HIGH' THEN 0 ELSE 1 END"

CLEAN_COMPANIES_SQL = f"""
WITH {COMPANIES_SQL.strip()}
SELECT company_id, company_name, created_at, industry FROM companies"""

CLEAN_SUBSCRIPTIONS_SQL = """
SELECT subscription_id, company_id, plan_name, monthly_amount, status, start_date, end_date
FROM raw_subscriptions"""

PARSE_TICKET_TELEMETRY_SQL = f"""
WITH {_PARSED.strip()}
SELECT ticket_id, company_id, created_at, resolution_time_hours, status, browser, os, priority,
       date_trunc('month', created_at AT TIME ZONE 'UTC') AS metric_month
FROM fields"""

HIGH_PRIORITY_INDICATOR_SQL = f"""
WITH {_PARSED.strip()}
SELECT ticket_id, priority, CAST({_IS_HIGH} AS INTEGER) AS is_high FROM fields"""

PLAN_MRR_BY_MONTH_SQL = f"""
WITH {MRR_SQL.strip()}
SELECT plan_name, metric_month, count(*) AS subscription_rows,
       CAST(coalesce(sum(monthly_amount), 0) AS DECIMAL(38,2)) AS mrr
FROM covered GROUP BY plan_name, metric_month"""

ACTIVE_SUBSCRIPTION_COUNTS_SQL = f"""
WITH {CALENDAR_SQL.strip()},
{MRR_SQL.strip()}
SELECT cal.months AS metric_month, count(DISTINCT c.subscription_id) AS subscriptions,
       count(DISTINCT c.company_id) AS companies
FROM calendar cal LEFT JOIN covered c ON c.metric_month = cal.months
GROUP BY cal.months"""

SUBSCRIPTION_TENURE_PERIODS_SQL = f"""
WITH {MRR_SQL.strip()},
months AS (SELECT DISTINCT company_id, metric_month FROM covered),
runs AS (
  SELECT company_id, metric_month,
         (year(metric_month) * 12 + month(metric_month))
           - row_number() OVER (PARTITION BY company_id ORDER BY metric_month) AS run
  FROM months)
SELECT company_id, min(metric_month) AS period_start, max(metric_month) AS period_end,
       CAST(count(*) AS INTEGER) AS months
FROM runs GROUP BY company_id, run"""

INVALID_SUBSCRIPTION_SPANS_SQL = """
WITH s AS (
  SELECT *, date_trunc('month', start_date) AS sm, date_trunc('month', end_date) AS em FROM raw_subscriptions)
SELECT subscription_id, company_id, source_file, 'null_start' AS reason FROM s WHERE start_date IS NULL
UNION ALL SELECT subscription_id, company_id, source_file, 'inverted' FROM s
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND em < sm
UNION ALL SELECT subscription_id, company_id, source_file, 'starts_after_as_of' FROM s
  WHERE end_date IS NULL AND sm > DATE '2026-06-01'
UNION ALL SELECT subscription_id, company_id, source_file, 'cancelled_no_end' FROM s
  WHERE status = 'cancelled' AND end_date IS NULL
UNION ALL SELECT subscription_id, company_id, source_file, 'null_amount' FROM s WHERE monthly_amount IS NULL
UNION ALL SELECT subscription_id, company_id, source_file, 'non_positive_amount' FROM s WHERE monthly_amount <= 0"""

PRIORITY_MIX_BY_MONTH_SQL = f"""
WITH {_PARSED.strip()},
counts AS (
  SELECT {_UTC_MONTH.format(c='created_at')} AS ticket_month, priority, count(*) AS tickets
  FROM fields WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT ticket_month, priority, tickets,
       CAST(tickets AS DOUBLE) / sum(tickets) OVER (PARTITION BY ticket_month) AS share
FROM counts"""

TELEMETRY_BREAKDOWN_SQL = f"""
WITH {_PARSED.strip()}
SELECT {_UTC_MONTH.format(c='created_at')} AS ticket_month, browser, os, count(*) AS tickets,
       CAST(sum({_IS_HIGH}) AS BIGINT) AS high_tickets
FROM fields WHERE created_at IS NOT NULL GROUP BY ALL"""

LATE_ARRIVING_TICKETS_SQL = f"""
SELECT {_UTC_MONTH.format(c='created_at')} AS ticket_month, count(*) AS ticket_rows,
       count(*) FILTER (WHERE {_UTC_MONTH.format(c='landed_at')} > {_UTC_MONTH.format(c='created_at')}) AS late_rows,
       CAST(max(floor((epoch_us(landed_at) - epoch_us(created_at)) / 86400000000.0)) AS BIGINT) AS max_delay_days,
       CAST(count(*) FILTER (WHERE {_UTC_MONTH.format(c='landed_at')} > {_UTC_MONTH.format(c='created_at')}) AS DOUBLE)
         / count(*) AS late_share
FROM raw_support_tickets WHERE created_at IS NOT NULL GROUP BY 1"""

RESOLUTION_HOURS_BY_INDUSTRY_SQL = f"""
WITH {COMPANIES_SQL.strip()}
SELECT c.industry, {_UTC_MONTH.format(c='t.created_at')} AS ticket_month, count(*) AS solved_tickets,
       CAST(sum(t.resolution_time_hours) AS DECIMAL(38,2)) AS hours_total,
       CAST(sum(t.resolution_time_hours) AS DOUBLE) / nullif(count(t.resolution_time_hours), 0) AS hours_avg
FROM raw_support_tickets t JOIN companies c ON c.company_id = t.company_id
WHERE t.status = 'solved' AND t.created_at IS NOT NULL GROUP BY 1, 2"""

ORPHAN_TICKETS_SQL = """
SELECT company_id, count(*) AS ticket_rows,
       CAST(count(*) + coalesce(sum(resolution_time_hours), 0) AS DECIMAL(38,2)) AS support_load,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM raw_support_tickets t
WHERE company_id IS NULL OR company_id NOT IN (SELECT company_id FROM raw_companies WHERE company_id IS NOT NULL)
GROUP BY company_id"""

OFF_CALENDAR_TICKETS_SQL = f"""
WITH {COMPANIES_SQL.strip()},
{CALENDAR_SQL.strip()}
SELECT * FROM (
  SELECT t.ticket_id, t.company_id, t.created_at,
    CASE WHEN c.company_id IS NULL THEN 'unknown_company'
         WHEN t.created_at IS NULL THEN 'no_created_at'
         WHEN (SELECT lo FROM bounds) IS NULL
           OR {_UTC_MONTH.format(c='t.created_at')} < (SELECT lo FROM bounds)
           OR {_UTC_MONTH.format(c='t.created_at')} > (SELECT hi FROM bounds) THEN 'outside_calendar' END AS reason
  FROM raw_support_tickets t LEFT JOIN companies c ON c.company_id = t.company_id)
WHERE reason IS NOT NULL"""

MRR_MOVEMENTS_SQL = f"""
WITH {CALENDAR_SQL.strip()},
{MRR_SQL.strip()},
pairs AS (
  SELECT coalesce(c.metric_month, CAST(p.metric_month + INTERVAL 1 MONTH AS DATE)) AS metric_month,
         coalesce(p.mrr, 0) AS p, coalesce(c.mrr, 0) AS c
  FROM mrr c FULL OUTER JOIN mrr p
    ON p.company_id = c.company_id AND CAST(p.metric_month + INTERVAL 1 MONTH AS DATE) = c.metric_month),
per_month AS (
  SELECT metric_month, sum(p) AS starting_mrr,
         sum(CASE WHEN p = 0 THEN c END) AS new_mrr,
         sum(CASE WHEN p <> 0 AND c <> 0 AND c > p THEN c - p END) AS expansion_mrr,
         sum(CASE WHEN p <> 0 AND c <> 0 AND c < p THEN p - c END) AS contraction_mrr,
         sum(CASE WHEN c = 0 THEN p END) AS churned_mrr, sum(c) AS ending_mrr,
         count(*) FILTER (WHERE p = 0 AND c <> 0) AS new_companies,
         count(*) FILTER (WHERE c = 0 AND p <> 0) AS churned_companies
  FROM pairs GROUP BY metric_month)
SELECT cal.months AS metric_month,
       CAST(coalesce(starting_mrr, 0) AS DECIMAL(38,2)) AS starting_mrr,
       CAST(coalesce(new_mrr, 0) AS DECIMAL(38,2)) AS new_mrr,
       CAST(coalesce(expansion_mrr, 0) AS DECIMAL(38,2)) AS expansion_mrr,
       CAST(coalesce(contraction_mrr, 0) AS DECIMAL(38,2)) AS contraction_mrr,
       CAST(coalesce(churned_mrr, 0) AS DECIMAL(38,2)) AS churned_mrr,
       CAST(coalesce(ending_mrr, 0) AS DECIMAL(38,2)) AS ending_mrr,
       coalesce(new_companies, 0) AS new_companies, coalesce(churned_companies, 0) AS churned_companies
FROM calendar cal LEFT JOIN per_month pm ON pm.metric_month = cal.months
WHERE cal.months <= DATE '2026-06-01'"""

REVENUE_RETENTION_BY_COHORT_SQL = f"""
WITH {CALENDAR_SQL.strip()},
{MRR_SQL.strip()},
firsts AS (SELECT company_id, min(metric_month) AS cohort_month FROM mrr WHERE mrr > 0 GROUP BY company_id),
tagged AS (SELECT m.*, f.cohort_month FROM mrr m JOIN firsts f USING (company_id) WHERE m.metric_month >= f.cohort_month),
starts AS (SELECT cohort_month, count(*) AS cohort_companies, sum(mrr) AS starting_mrr
           FROM tagged WHERE metric_month = cohort_month GROUP BY cohort_month),
later AS (SELECT cohort_month, metric_month, sum(mrr) AS mrr, count(*) FILTER (WHERE mrr > 0) AS paying_companies
          FROM tagged GROUP BY cohort_month, metric_month),
grid AS (SELECT s.*, c.months AS metric_month FROM starts s JOIN calendar c
         ON c.months BETWEEN s.cohort_month AND DATE '2026-06-01')
SELECT g.cohort_month, g.metric_month,
       CAST(date_diff('month', g.cohort_month, g.metric_month) AS INTEGER) AS months_since,
       g.cohort_companies, coalesce(l.paying_companies, 0) AS paying_companies,
       CAST(g.starting_mrr AS DECIMAL(38,2)) AS starting_mrr, CAST(coalesce(l.mrr, 0) AS DECIMAL(38,2)) AS mrr,
       CAST(coalesce(l.mrr, 0) AS DOUBLE) / CAST(g.starting_mrr AS DOUBLE) AS net_retention
FROM grid g LEFT JOIN later l ON l.cohort_month = g.cohort_month AND l.metric_month = g.metric_month"""

INDUSTRY_REVENUE_RETENTION_SQL = f"""
WITH {COMPANIES_SQL.strip()},
{MRR_SQL.strip()},
firsts AS (
  SELECT company_id, min(metric_month) AS cohort_month FROM mrr WHERE mrr > 0 GROUP BY company_id
  HAVING min(metric_month) + INTERVAL 12 MONTH <= DATE '2026-06-01'),
per_company AS (
  SELECT f.company_id, s.mrr AS starting_mrr, l.mrr AS later_mrr
  FROM firsts f
  JOIN mrr s ON s.company_id = f.company_id AND s.metric_month = f.cohort_month
  LEFT JOIN mrr l ON l.company_id = f.company_id AND l.metric_month = f.cohort_month + INTERVAL 12 MONTH)
SELECT c.industry, count(*) AS cohort_companies, CAST(sum(starting_mrr) AS DECIMAL(38,2)) AS starting_mrr,
       CAST(coalesce(sum(later_mrr), 0) AS DECIMAL(38,2)) AS retained_mrr,
       CAST(coalesce(sum(later_mrr), 0) AS DOUBLE) / CAST(sum(starting_mrr) AS DOUBLE) AS net_retention
FROM per_company p JOIN companies c ON c.company_id = p.company_id GROUP BY c.industry"""

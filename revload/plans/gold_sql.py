"""Independent SQL statements of the gold model, for checking the Spark plans.

They are written for DuckDB over the raw tables registered as views under
their own names, with the reporting date 2026-06-15, and state each result
from its definition rather than from the Spark code.
"""

# Lenient telemetry text: standard JSON, or single-quoted JSON read as if
# double-quoted (Spark's JSON reader accepts both).
TELEMETRY_TEXT = """CASE WHEN json_valid(telemetry_metadata) THEN telemetry_metadata
     WHEN json_valid(replace(telemetry_metadata, '''', '"')) THEN replace(telemetry_metadata, '''', '"') END"""

TICKET_FACTS_SQL = f"""
ticket_json AS (
  SELECT *, {TELEMETRY_TEXT} AS tj FROM raw_support_tickets),
ticket_facts AS (
  SELECT company_id,
         CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS ticket_month,
         CASE WHEN json_type(tj) = 'OBJECT' AND json_type(tj, '$.priority') = 'VARCHAR'
              THEN json_extract_string(tj, '$.priority') END AS priority,
         resolution_time_hours
  FROM ticket_json),
support AS (
  SELECT company_id, ticket_month,
         CAST(sum(CASE WHEN upper(priority) <> 'HIGH' THEN 0 ELSE 1 END) AS BIGINT) AS priority_tickets,
         CAST(count(*) + sum(coalesce(resolution_time_hours, 0)) AS DECIMAL(23,2)) AS support_load_score
  FROM ticket_facts GROUP BY company_id, ticket_month)"""

COMPANIES_SQL = """
companies AS (
  SELECT company_id, company_name, created_at, industry FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY created_at DESC NULLS LAST,
             company_name ASC NULLS LAST, industry ASC NULLS LAST) AS rn
    FROM raw_companies) WHERE rn = 1)"""

CALENDAR_SQL = """
raw_bounds AS (
  SELECT CAST(min(date_trunc('month', start_date)) AS DATE) AS lo,
         CAST(max(date_trunc('month', coalesce(end_date, DATE '2026-06-15'))) AS DATE) AS hi
  FROM raw_subscriptions),
bounds AS (
  SELECT CASE WHEN lo <= hi THEN lo END AS lo, CASE WHEN lo <= hi THEN hi END AS hi FROM raw_bounds),
calendar AS (
  SELECT CAST(m AS DATE) AS months FROM bounds,
         unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS t(m)
  WHERE lo IS NOT NULL)"""

MRR_SQL = """
covered AS (
  SELECT s.*, CAST(m AS DATE) AS metric_month FROM raw_subscriptions s,
         unnest(generate_series(CAST(date_trunc('month', start_date) AS TIMESTAMP),
                                CAST(date_trunc('month', coalesce(end_date, DATE '2026-06-15')) AS TIMESTAMP),
                                INTERVAL 1 MONTH)) AS t(m)
  WHERE start_date IS NOT NULL
    AND date_trunc('month', start_date) <= date_trunc('month', coalesce(end_date, DATE '2026-06-15'))),
mrr AS (
  SELECT company_id, metric_month, CAST(sum(monthly_amount) AS DECIMAL(20,2)) AS mrr
  FROM covered WHERE monthly_amount IS NOT NULL GROUP BY company_id, metric_month)"""

DENSE_SQL = f"""
WITH {COMPANIES_SQL.strip()},
{CALENDAR_SQL.strip()},
{MRR_SQL.strip()},
{TICKET_FACTS_SQL.strip()},
dense AS (
  SELECT c.company_id, c.company_name, c.industry, cal.months AS metric_month,
         CAST(coalesce(m.mrr, 0) AS DECIMAL(20,2)) AS mrr,
         CAST(coalesce(s.priority_tickets, 0) AS BIGINT) AS priority_tickets,
         CAST(coalesce(s.support_load_score, 0) AS DECIMAL(23,2)) AS support_load_score
  FROM companies c CROSS JOIN calendar cal
  LEFT JOIN mrr m ON m.company_id = c.company_id AND m.metric_month = cal.months
  LEFT JOIN support s ON s.company_id = c.company_id AND s.ticket_month = cal.months),
changes AS (
  SELECT *, lag(priority_tickets) OVER (PARTITION BY company_id ORDER BY metric_month) AS prev_priority_tickets
  FROM dense),
pct AS (
  SELECT *, CASE WHEN prev_priority_tickets IS NULL OR prev_priority_tickets = 0 THEN 0.0
                 ELSE (priority_tickets - prev_priority_tickets) / prev_priority_tickets * 100 END
            AS high_priority_mom_pct_spike
  FROM changes)"""

COMPANY_MONTHLY_METRICS_SQL = DENSE_SQL + """
SELECT company_id, company_name, industry, metric_month, mrr, priority_tickets, support_load_score,
       CAST(high_priority_mom_pct_spike AS DOUBLE) AS high_priority_mom_pct_spike,
       high_priority_mom_pct_spike > 200 AS high_priority_mom_spike_flag
FROM pct WHERE high_priority_mom_pct_spike >= 0"""

DOCUMENTED_COMPANY_MONTHLY_METRICS_SQL = DENSE_SQL + """
SELECT company_id, company_name, industry, metric_month, mrr, priority_tickets, support_load_score,
       CAST(high_priority_mom_pct_spike AS DOUBLE) AS high_priority_mom_pct_spike,
       (high_priority_mom_pct_spike > 200)
         OR (prev_priority_tickets = 0 AND priority_tickets > 0) AS high_priority_mom_spike_flag
FROM pct"""

ZERO_FILL_METRICS_SQL = DENSE_SQL + """
SELECT company_id, company_name, industry, metric_month, mrr, priority_tickets, support_load_score FROM dense"""

HIGH_PRIORITY_MOM_CHANGE_SQL = DENSE_SQL + """
SELECT company_id, metric_month, priority_tickets, prev_priority_tickets,
       CAST(high_priority_mom_pct_spike AS DOUBLE) AS high_priority_mom_pct_spike FROM pct"""

HIGH_PRIORITY_SPIKE_FLAG_SQL = DENSE_SQL + """
SELECT company_id, metric_month, CAST(high_priority_mom_pct_spike AS DOUBLE) AS high_priority_mom_pct_spike,
       high_priority_mom_pct_spike > 200 AS high_priority_mom_spike_flag
FROM pct WHERE high_priority_mom_pct_spike >= 0"""

MONTH_CALENDAR_SQL = f"""
WITH {CALENDAR_SQL.strip()}
SELECT months, CAST(year(months) AS INTEGER) AS year FROM calendar"""

COMPANY_MONTH_GRID_SQL = f"""
WITH {COMPANIES_SQL.strip()},
{CALENDAR_SQL.strip()}
SELECT c.company_id, c.company_name, c.industry, cal.months AS metric_month
FROM companies c CROSS JOIN calendar cal"""

MONTHLY_MRR_SQL = f"""
WITH {MRR_SQL.strip()}
SELECT company_id, metric_month, mrr FROM mrr"""

SUPPORT_LOAD_SCORE_SQL = f"""
WITH {TICKET_FACTS_SQL.strip()}
SELECT company_id, ticket_month, priority_tickets, support_load_score FROM support"""

ATTACH_SUPPORT_METRICS_SQL = f"""
WITH {COMPANIES_SQL.strip()},
{CALENDAR_SQL.strip()},
{TICKET_FACTS_SQL.strip()}
SELECT c.company_id, c.company_name, c.industry, cal.months AS metric_month,
       s.priority_tickets, s.support_load_score
FROM companies c CROSS JOIN calendar cal
LEFT JOIN support s ON s.company_id = c.company_id AND s.ticket_month = cal.months"""

SUBSCRIPTION_MRR_SPANS_SQL = """
SELECT company_id, CAST(date_trunc('month', start_date) AS DATE) AS start_date,
       CAST(date_trunc('month', coalesce(end_date, DATE '2026-06-15')) AS DATE) AS end_date,
       CAST(sum(monthly_amount) AS DECIMAL(20,2)) AS mrr
FROM raw_subscriptions GROUP BY company_id, raw_subscriptions.start_date, raw_subscriptions.end_date"""

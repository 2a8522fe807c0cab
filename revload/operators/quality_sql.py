"""Independent DuckDB statements of the quality checks and current-version
tables (raw tables as views, reporting date 2026-06-15)."""

from revload.plans.gold_sql import CALENDAR_SQL, COMPANIES_SQL, DENSE_SQL, TELEMETRY_TEXT

# Strict validation of a telemetry payload: the first failing reason, or NULL.
STRICT_REASON = """CASE
  WHEN telemetry_metadata IS NULL OR regexp_matches(telemetry_metadata, '^\\s*$') THEN 'missing'
  WHEN NOT json_valid(telemetry_metadata) OR json_type(telemetry_metadata) <> 'OBJECT' THEN 'unparseable'
  WHEN json_type(telemetry_metadata, '$.priority') IS NULL
       OR json_type(telemetry_metadata, '$.priority') <> 'VARCHAR' THEN 'no_priority'
  WHEN json_extract_string(telemetry_metadata, '$.priority') NOT IN ('High', 'Medium', 'Low') THEN 'bad_priority'
END"""

_LENIENT_PRIORITY = f"""CASE WHEN json_type(tj) = 'OBJECT' AND json_type(tj, '$.priority') NOT IN ('NULL')
     THEN json_extract_string(tj, '$.priority') END"""


def _check(table: str, name: str, violations: str, source: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{name}' AS check_name, CAST(({violations}) AS BIGINT) AS violations, "
            f"CAST(count(*) AS BIGINT) AS rows_checked, ({violations}) = 0 AS passed FROM {source}")


VALIDATE_SOURCES_SQL = "\nUNION ALL ".join([
    _check("raw_companies", "unique_company_id", "count(*) - count(DISTINCT (company_id,))", "raw_companies"),
    _check("raw_subscriptions", "unique_subscription_id", "count(*) - count(DISTINCT (subscription_id,))", "raw_subscriptions"),
    _check("raw_subscriptions", "amount_not_negative",
           "count(*) FILTER (WHERE monthly_amount < 0 OR monthly_amount IS NULL)", "raw_subscriptions"),
    _check("raw_support_tickets", "unique_ticket_id", "count(*) - count(DISTINCT (ticket_id,))", "raw_support_tickets"),
    _check("raw_support_tickets", "priority_valid", f"count(*) FILTER (WHERE ({STRICT_REASON}) IS NOT NULL)",
           "raw_support_tickets"),
])

VALIDATE_SILVER_SQL = f"""
WITH {COMPANIES_SQL.strip()},
{CALENDAR_SQL.strip()},
silver_tickets AS (
  SELECT *, {_LENIENT_PRIORITY} AS priority FROM (SELECT *, {TELEMETRY_TEXT} AS tj FROM raw_support_tickets))
""" + "\nUNION ALL ".join([
    _check("companies", "unique_company_id", "count(*) - count(DISTINCT (company_id,))", "companies"),
    _check("subscriptions", "unique_subscription_id", "count(*) - count(DISTINCT (subscription_id,))", "raw_subscriptions"),
    _check("subscriptions", "amount_not_zero", "count(*) FILTER (WHERE monthly_amount = 0)", "raw_subscriptions"),
    _check("support_tickets", "unique_ticket_id", "count(*) - count(DISTINCT (ticket_id,))", "silver_tickets"),
    _check("support_tickets", "hours_positive", "count(*) FILTER (WHERE resolution_time_hours <= 0)", "silver_tickets"),
    _check("support_tickets", "priority_in_domain",
           "count(*) FILTER (WHERE priority NOT IN ('High', 'Medium', 'Low'))", "silver_tickets"),
    _check("calendar", "unique_month", "count(*) - count(DISTINCT months)", "calendar"),
    _check("calendar", "no_future_month", "count(*) FILTER (WHERE months > DATE '2026-06-15')", "calendar"),
])

VALIDATE_GOLD_SQL = DENSE_SQL + """,
gold AS (SELECT * FROM pct WHERE high_priority_mom_pct_spike >= 0)
""" + "\nUNION ALL ".join([
    _check("company_monthly_metrics", "unique_grain", "count(*) - count(DISTINCT (company_id, metric_month))", "gold"),
    _check("company_monthly_metrics", "mrr_not_negative", "count(*) FILTER (WHERE mrr < 0)", "gold"),
    _check("company_monthly_metrics", "priority_tickets_not_negative", "count(*) FILTER (WHERE priority_tickets < 0)", "gold"),
    _check("company_monthly_metrics", "load_not_negative", "count(*) FILTER (WHERE support_load_score < 0)", "gold"),
    _check("company_monthly_metrics", "pct_not_negative", "count(*) FILTER (WHERE high_priority_mom_pct_spike < 0)", "gold"),
    _check("company_monthly_metrics", "flag_boolean", "0", "gold"),
])

CHECK_UNIQUE_KEY_SQL = """
SELECT 'raw_companies' AS table_name, 'company_id' AS key_columns,
       count(*) - count(DISTINCT (company_id,)) AS violations, count(*) = count(DISTINCT (company_id,)) AS passed
FROM raw_companies
UNION ALL SELECT 'raw_subscriptions', 'subscription_id', count(*) - count(DISTINCT (subscription_id,)),
       count(*) = count(DISTINCT (subscription_id,)) FROM raw_subscriptions
UNION ALL SELECT 'raw_support_tickets', 'ticket_id', count(*) - count(DISTINCT (ticket_id,)),
       count(*) = count(DISTINCT (ticket_id,)) FROM raw_support_tickets
UNION ALL SELECT 'landing_lines', 'source_file,line_no', count(*) - count(DISTINCT (source_file, line_no)),
       count(*) = count(DISTINCT (source_file, line_no)) FROM landing_lines"""

CHECK_NUMERIC_BOUNDS_SQL = """
SELECT 'raw_subscriptions' AS table_name, 'monthly_amount' AS column_name, 'not_zero' AS rule,
       count(*) FILTER (WHERE monthly_amount = 0) AS violations,
       count(*) FILTER (WHERE monthly_amount = 0) = 0 AS passed FROM raw_subscriptions
UNION ALL SELECT 'raw_subscriptions', 'monthly_amount', 'not_negative', count(*) FILTER (WHERE monthly_amount < 0),
       count(*) FILTER (WHERE monthly_amount < 0) = 0 FROM raw_subscriptions
UNION ALL SELECT 'raw_support_tickets', 'resolution_time_hours', 'positive',
       count(*) FILTER (WHERE resolution_time_hours <= 0),
       count(*) FILTER (WHERE resolution_time_hours <= 0) = 0 FROM raw_support_tickets"""

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH t AS (SELECT *, {_LENIENT_PRIORITY} AS priority FROM (SELECT *, {TELEMETRY_TEXT} AS tj FROM raw_support_tickets))
SELECT 'raw_subscriptions' AS table_name, 'status' AS column_name,
       count(*) FILTER (WHERE status NOT IN ('active', 'cancelled')) AS violations,
       count(*) FILTER (WHERE status NOT IN ('active', 'cancelled')) = 0 AS passed FROM raw_subscriptions
UNION ALL SELECT 'raw_support_tickets', 'status', count(*) FILTER (WHERE status NOT IN ('solved', 'open')),
       count(*) FILTER (WHERE status NOT IN ('solved', 'open')) = 0 FROM t
UNION ALL SELECT 'raw_support_tickets', 'priority', count(*) FILTER (WHERE priority NOT IN ('High', 'Medium', 'Low')),
       count(*) FILTER (WHERE priority NOT IN ('High', 'Medium', 'Low')) = 0 FROM t"""

CHECK_NO_FUTURE_DATES_SQL = f"""
WITH {CALENDAR_SQL.strip()}
SELECT 'calendar' AS table_name, 'months' AS column_name, count(*) FILTER (WHERE months > DATE '2026-06-15') AS violations,
       count(*) FILTER (WHERE months > DATE '2026-06-15') = 0 AS passed FROM calendar
UNION ALL SELECT 'raw_support_tickets', 'created_at',
       count(*) FILTER (WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) > DATE '2026-06-15'),
       count(*) FILTER (WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) > DATE '2026-06-15') = 0
FROM raw_support_tickets"""

_REF = """
SELECT '{t}' AS table_name,
       count(*) FILTER (WHERE company_id IS NULL OR company_id NOT IN (SELECT company_id FROM registry)) AS violations,
       count(DISTINCT company_id) FILTER (WHERE company_id NOT IN (SELECT company_id FROM registry)) AS distinct_missing,
       count(*) AS rows_checked,
       count(*) FILTER (WHERE company_id IS NULL OR company_id NOT IN (SELECT company_id FROM registry)) = 0 AS passed
FROM {t}"""
CHECK_COMPANY_REFERENCES_SQL = (
    "WITH registry AS (SELECT DISTINCT company_id FROM raw_companies WHERE company_id IS NOT NULL)"
    + _REF.format(t="raw_subscriptions") + "\nUNION ALL" + _REF.format(t="raw_support_tickets"))

QUARANTINE_BAD_TELEMETRY_SQL = f"""
SELECT * FROM (SELECT ticket_id, source_file, telemetry_metadata, {STRICT_REASON} AS reason FROM raw_support_tickets)
WHERE reason IS NOT NULL"""

DEDUP_SUPPORT_TICKETS_SQL = """
SELECT ticket_id, company_id, created_at, resolution_time_hours, status, telemetry_metadata, source_file, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY landed_at DESC NULLS LAST,
        source_file DESC NULLS LAST, status DESC NULLS LAST, resolution_time_hours DESC NULLS LAST,
        telemetry_metadata DESC NULLS LAST, company_id DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
      FROM raw_support_tickets) WHERE rn = 1"""

UPSERT_COMPANIES_SQL = """
SELECT company_id, company_name, created_at, industry, source_file AS last_source_file
FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY
        CAST(regexp_extract(source_file, 'export-(\\d{4}-\\d{2}-\\d{2})\\.csv', 1) AS DATE) DESC NULLS LAST,
        company_name DESC NULLS LAST, industry DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
      FROM raw_companies) WHERE rn = 1"""

UPSERT_SUBSCRIPTIONS_SQL = """
SELECT subscription_id, company_id, plan_name, monthly_amount, status, start_date, end_date,
       source_file AS last_source_file
FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY
        CAST(regexp_extract(source_file, 'extract-(\\d{4}-\\d{2}-\\d{2})\\.csv', 1) AS DATE) DESC NULLS LAST,
        status DESC NULLS LAST, end_date DESC NULLS LAST, monthly_amount DESC NULLS LAST,
        start_date DESC NULLS LAST, plan_name DESC NULLS LAST, company_id DESC NULLS LAST) AS rn
      FROM raw_subscriptions) WHERE rn = 1"""

OPEN_TICKET_BACKLOG_SQL = f"""
WITH landed AS (SELECT * FROM raw_support_tickets WHERE landed_at < TIMESTAMPTZ '2026-06-16 00:00:00+00'),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY landed_at DESC NULLS LAST,
        source_file DESC NULLS LAST, status DESC NULLS LAST, resolution_time_hours DESC NULLS LAST,
        telemetry_metadata DESC NULLS LAST, company_id DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
      FROM landed) WHERE rn = 1),
open_rows AS (
  SELECT *, {_LENIENT_PRIORITY} AS priority FROM (SELECT *, {TELEMETRY_TEXT} AS tj FROM latest)
  WHERE lower(trim(status)) = 'open')
SELECT company_id, count(*) AS open_tickets,
       CAST(sum(CASE WHEN upper(priority) <> 'HIGH' THEN 0 ELSE 1 END) AS BIGINT) AS open_high,
       min(created_at) AS oldest_open_created
FROM open_rows GROUP BY company_id"""

CHECK_CSV_HEADERS_SQL = """
SELECT source_file, regexp_extract(source_file, '^landing/([^/]+)/', 1) AS file_kind,
       max(CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') END) AS header,
       coalesce(max(CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') END) =
         CASE regexp_extract(source_file, '^landing/([^/]+)/', 1)
           WHEN 'companies' THEN 'company_id,company_name,created_at,industry'
           WHEN 'subscriptions' THEN 'subscription_id,company_id,plan_name,monthly_amount,status,start_date,end_date'
           WHEN 'tickets' THEN 'ticket_id,company_id,created_at,resolution_time_hours,status,telemetry_metadata' END,
         false) AS header_matches,
       count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS data_lines
FROM landing_lines GROUP BY source_file"""

WRITE_LAYER_TABLE_SQL = "SELECT * FROM raw_subscriptions"
READ_LAYER_TABLE_SQL = "SELECT * FROM raw_companies"

MEDALLION_REFRESH_SQL = DENSE_SQL + """
SELECT '1_bronze' AS layer, 'raw_companies' AS table_name, (SELECT count(*) FROM raw_companies) AS row_count
UNION ALL SELECT '1_bronze', 'raw_subscriptions', (SELECT count(*) FROM raw_subscriptions)
UNION ALL SELECT '1_bronze', 'raw_support_tickets', (SELECT count(*) FROM raw_support_tickets)
UNION ALL SELECT '2_silver', 'companies', (SELECT count(*) FROM companies)
UNION ALL SELECT '2_silver', 'subscriptions', (SELECT count(*) FROM raw_subscriptions)
UNION ALL SELECT '2_silver', 'support_tickets', (SELECT count(*) FROM raw_support_tickets)
UNION ALL SELECT '2_silver', 'calendar', (SELECT count(*) FROM calendar)
UNION ALL SELECT '3_gold', 'company_monthly_metrics', (SELECT count(*) FROM pct WHERE high_priority_mom_pct_spike >= 0)"""

"""Independent DuckDB statements of the history, restatement and outcome reports (reporting date 2026-06-15)."""

from revload.operators.accounts_sql import CURRENT_DENSE_SQL
from revload.operators.quality_sql import DEDUP_SUPPORT_TICKETS_SQL, UPSERT_SUBSCRIPTIONS_SQL
from revload.plans.gold_sql import COMPANIES_SQL

_HISTORY_CTE = """
exports AS (
  SELECT * FROM (SELECT company_id, company_name, created_at, industry, e, row_number() OVER (PARTITION BY company_id, e
             ORDER BY company_name DESC NULLS LAST, industry DESC NULLS LAST, created_at DESC NULLS LAST) AS place
    FROM (SELECT *, CAST(regexp_extract(source_file, 'export-(\\d{4}-\\d{2}-\\d{2})\\.csv', 1) AS DATE) AS e FROM raw_companies))
  WHERE place = 1),
begun AS (
  SELECT now.* FROM exports now LEFT JOIN exports old ON old.company_id = now.company_id
     AND old.e = (SELECT max(e) FROM exports x WHERE x.company_id = now.company_id AND x.e < now.e)
  WHERE old.e IS NULL OR old.company_name IS DISTINCT FROM now.company_name OR old.industry IS DISTINCT FROM now.industry
     OR old.created_at IS DISTINCT FROM now.created_at),
history AS (
  SELECT company_id, company_name, created_at, industry, e AS valid_from,
         (SELECT min(e) FROM begun x WHERE x.company_id = b.company_id AND x.e > b.e) AS valid_to FROM begun b)"""

COMPANY_HISTORY_SQL = f"WITH {_HISTORY_CTE} SELECT *, valid_to IS NULL AS is_current FROM history"

SUPPORT_LOAD_BY_PAST_INDUSTRY_SQL = f"""
WITH {_HISTORY_CTE},
tickets AS (
  SELECT company_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, 1 + coalesce(resolution_time_hours, 0) AS load
  FROM ({DEDUP_SUPPORT_TICKETS_SQL}) WHERE created_at IS NOT NULL),
placed AS (
  SELECT h.industry, t.*, c.industry AS industry_now
  FROM tickets t JOIN history h ON h.company_id = t.company_id
   AND (t.day >= h.valid_from OR h.valid_from = (SELECT min(valid_from) FROM history f WHERE f.company_id = t.company_id))
   AND (t.day < h.valid_to OR h.valid_to IS NULL)
  JOIN history c ON c.company_id = t.company_id AND c.valid_to IS NULL)
SELECT industry, CAST(date_trunc('month', day) AS DATE) AS metric_month, count(*) AS tickets, sum(load) AS support_load_score,
       coalesce(sum(load) FILTER (WHERE industry IS DISTINCT FROM industry_now), 0) AS reclassified_load
FROM placed GROUP BY ALL"""

# Every month's state is rebuilt from the extracts known by then.
RESTATED_MRR_SQL = """
WITH extracts AS (
  SELECT *, CAST(regexp_extract(source_file, 'extract-(\\d{4}-\\d{2}-\\d{2})\\.csv', 1) AS DATE) AS e FROM raw_subscriptions),
months AS (
  SELECT CAST(m AS DATE) AS m FROM (SELECT date_trunc('month', min(e)) AS lo FROM extracts),
         unnest(generate_series(CAST(lo AS TIMESTAMP), TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) AS t(m)),
states AS (
  SELECT m, known, x.*, row_number() OVER (PARTITION BY m, known, subscription_id ORDER BY e DESC NULLS LAST, status DESC NULLS LAST,
         end_date DESC NULLS LAST, monthly_amount DESC NULLS LAST, start_date DESC NULLS LAST, plan_name DESC NULLS LAST, company_id DESC NULLS LAST) AS place
  FROM months, (VALUES (true), (false)) AS k(known), extracts x WHERE NOT known OR e <= last_day(m)),
billing AS (
  SELECT m, subscription_id, coalesce(sum(amount) FILTER (WHERE known), 0) AS reported, coalesce(sum(amount) FILTER (WHERE NOT known), 0) AS now
  FROM (SELECT *, CASE WHEN date_trunc('month', start_date) <= m AND (end_date IS NULL OR date_trunc('month', end_date) >= m)
                       THEN coalesce(monthly_amount, 0) ELSE 0 END AS amount FROM states WHERE place = 1) GROUP BY ALL)
SELECT m AS metric_month, sum(reported) AS reported_mrr, sum(now) AS current_mrr, sum(now - reported) AS restatement,
       count(*) FILTER (WHERE now <> reported) AS changed_subscriptions
FROM billing GROUP BY m"""

REVENUE_AFTER_SPIKES_SQL = CURRENT_DENSE_SQL + """,
flagged AS (
  SELECT *, high_priority_mom_pct_spike > 200 OR (prev_priority_tickets = 0 AND priority_tickets > 0) AS flag FROM pct),
paired AS (
  SELECT f.industry, coalesce(f.flag, false) AS spiked, f.mrr, coalesce(l.mrr, 0) AS later
  FROM flagged f LEFT JOIN dense l ON l.company_id = f.company_id AND l.metric_month = CAST(f.metric_month + INTERVAL 3 MONTH AS DATE)
  WHERE f.metric_month <= DATE '2026-03-01' AND f.mrr > 0 AND f.support_load_score <> 0)
SELECT industry, spiked, count(*) AS company_months, sum(mrr) AS mrr, sum(later) AS mrr_after, count(*) FILTER (WHERE later <= 0) AS lost_months,
       CAST(sum(later) AS DOUBLE) / CAST(sum(mrr) AS DOUBLE) AS kept_share
FROM paired GROUP BY industry, spiked"""

CUSTOMER_SURVIVAL_SQL = f"""
WITH RECURSIVE {COMPANIES_SQL.strip()},
subscriptions AS ({UPSERT_SUBSCRIPTIONS_SQL}),
covered AS (
  SELECT DISTINCT company_id, CAST(m AS DATE) AS m FROM subscriptions, unnest(generate_series(CAST(date_trunc('month', start_date) AS TIMESTAMP),
         CAST(date_trunc('month', coalesce(end_date, DATE '2026-06-15')) AS TIMESTAMP), INTERVAL 1 MONTH)) AS t(m)),
runs AS (
  SELECT company_id, min(m) AS a, max(m) AS b
  FROM (SELECT *, year(m) * 12 + month(m) - row_number() OVER (PARTITION BY company_id ORDER BY m) AS run FROM covered) GROUP BY company_id, run),
tenures AS (
  SELECT industry, date_diff('month', a, least(b, DATE '2026-06-01')) + 1 AS length, b < DATE '2026-06-01' AS over
  FROM runs JOIN companies USING (company_id) WHERE a <= DATE '2026-06-01'),
counts AS (
  SELECT i.industry, CAST(month_no AS INTEGER) AS month_no, count(*) FILTER (WHERE length >= month_no) AS at_risk,
         count(*) FILTER (WHERE length = month_no AND over) AS ended
  FROM (SELECT industry, max(length) AS longest FROM tenures GROUP BY industry) i, unnest(generate_series(1, longest)) AS t(month_no),
       tenures x WHERE x.industry IS NOT DISTINCT FROM i.industry GROUP BY ALL),
curve AS (
  SELECT *, 1 - ended / at_risk AS survival FROM counts WHERE month_no = 1
  UNION ALL
  SELECT c.*, p.survival * (1 - c.ended / c.at_risk) FROM curve p JOIN counts c ON c.month_no = p.month_no + 1 AND c.industry IS NOT DISTINCT FROM p.industry)
SELECT * FROM curve"""

LASTING_LOAD_CHANGES_SQL = CURRENT_DENSE_SQL + """,
months AS (SELECT k, CAST(DATE '2024-06-01' + to_months(CAST(k AS INTEGER)) AS DATE) AS m FROM range(24) AS t(k)),
series AS (
  SELECT c.company_id, k, m, CAST(coalesce(support_load_score, 0) * 100 AS HUGEINT) AS x
  FROM companies c, months LEFT JOIN support s ON s.company_id = c.company_id AND s.ticket_month = m),
splits AS (
  SELECT company_id, cut, sum(x) FILTER (WHERE k < cut) AS a, sum(x) FILTER (WHERE k >= cut) AS b, sum(x * x) AS q
  FROM series, range(6, 19) AS t(cut) GROUP BY company_id, cut),
best AS (
  SELECT * FROM (SELECT *, 12252240 * q - a * a * (12252240 // cut) - b * b * (12252240 // (24 - cut)) AS apart,
                        12252240 * q - (a + b) * (a + b) * 510510 AS whole FROM splits)
  QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY apart, cut) = 1)
SELECT company_id, CAST(DATE '2024-06-01' + to_months(CAST(cut AS INTEGER)) AS DATE) AS changed_from,
       CAST(a AS DOUBLE) / (100 * cut) AS load_before, CAST(b AS DOUBLE) / (100 * (24 - cut)) AS load_after
FROM best WHERE whole > 0 AND 10 * apart <= 7 * whole AND greatest(a * (24 - cut), b * cut) > 3 * least(a * (24 - cut), b * cut)"""

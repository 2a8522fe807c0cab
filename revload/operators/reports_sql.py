"""Independent DuckDB statements of the gold reports (reporting date 2026-06-15).

Rounded ratios are computed in integer cents, rounding half away from zero,
so they state the exact decimal result rather than a floating-point one.
"""

from revload.plans.gold_sql import DENSE_SQL


def _round_div(num: str, den: str, scale: int) -> str:
    """num / den rounded half away from zero to ``scale`` decimals (NULL if den = 0)."""
    n = f"(CAST(({num}) * 100 AS HUGEINT) * CAST(1{'0' * scale} AS HUGEINT))"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) / 1{'0' * scale} END")


GOLD_CTE = """,
gold AS (
  SELECT company_id, company_name, industry, metric_month, mrr, priority_tickets, support_load_score,
         CAST(high_priority_mom_pct_spike AS DOUBLE) AS high_priority_mom_pct_spike,
         high_priority_mom_pct_spike > 200 AS high_priority_mom_spike_flag, prev_priority_tickets
  FROM pct WHERE high_priority_mom_pct_spike >= 0),
billable AS (SELECT * FROM gold WHERE mrr <> 0 AND support_load_score <> 0)"""

DOCUMENTED_CTE = """,
documented AS (
  SELECT company_id, company_name, industry, metric_month, mrr, priority_tickets, support_load_score
  FROM pct)"""

BILLABLE_SUPPORT_MONTHS_SQL = DENSE_SQL + GOLD_CTE + """
SELECT company_id, company_name, industry, metric_month, mrr, priority_tickets, support_load_score,
       high_priority_mom_pct_spike, high_priority_mom_spike_flag FROM billable"""

_SCORE = _round_div("support_load_score * 100", "mrr", 2)
TOXIC_SCORE_SQL = DENSE_SQL + GOLD_CTE + f""",
scored AS (SELECT *, {_SCORE} AS s FROM billable)
SELECT company_id, company_name, industry, metric_month,
       CASE WHEN abs(s) < 100000000 THEN CAST(s AS DECIMAL(10,2)) END AS toxic_score FROM scored"""

_INDUSTRY_RATIO = _round_div("sum(support_load_score)", "sum(mrr)", 6)
INDUSTRY_RATIO_CTE = f""",
industry_ratio AS (
  SELECT industry, CAST({_INDUSTRY_RATIO} AS DECIMAL(38,6)) AS expense_ratio
  FROM billable GROUP BY industry)"""

INDUSTRY_EXPENSE_RATIO_SQL = DENSE_SQL + GOLD_CTE + INDUSTRY_RATIO_CTE + """
SELECT industry, expense_ratio FROM industry_ratio"""

TOP_EXPENSIVE_INDUSTRIES_SQL = DENSE_SQL + GOLD_CTE + INDUSTRY_RATIO_CTE + """
SELECT CAST(row_number() OVER (ORDER BY expense_ratio DESC NULLS LAST, industry ASC NULLS LAST) AS INTEGER) AS rank_no,
       industry, expense_ratio
FROM industry_ratio ORDER BY expense_ratio DESC NULLS LAST, industry ASC NULLS LAST LIMIT 5"""

_COMPANY_RATIO = _round_div("sum(support_load_score)", "sum(mrr)", 6)
TOP_EXPENSIVE_COMPANIES_SQL = DENSE_SQL + GOLD_CTE + f""",
company_ratio AS (
  SELECT company_id, company_name, industry, CAST({_COMPANY_RATIO} AS DECIMAL(38,6)) AS expense_ratio
  FROM billable GROUP BY company_id, company_name, industry)
SELECT CAST(row_number() OVER (ORDER BY expense_ratio DESC NULLS LAST, company_id ASC NULLS LAST) AS INTEGER) AS rank_no,
       company_id, company_name, industry, expense_ratio
FROM company_ratio ORDER BY expense_ratio DESC NULLS LAST, company_id ASC NULLS LAST LIMIT 10"""


def _toxicity_sql(keys: str) -> str:
    r = _round_div("sum(support_load_score)", "sum(mrr)", 6)
    return DENSE_SQL + DOCUMENTED_CTE + f"""
SELECT {keys}, CAST(sum(mrr) AS DECIMAL(38,2)) AS total_mrr,
       CAST(sum(support_load_score) AS DECIMAL(38,2)) AS total_load,
       CAST({r} AS DECIMAL(38,6)) AS load_per_mrr,
       sum(support_load_score) > 0.30 * sum(mrr) AS is_toxic
FROM documented GROUP BY {keys}"""


TOXIC_SEGMENT_FLAG_SQL = _toxicity_sql("industry")
TOXIC_COMPANIES_SQL = _toxicity_sql("company_id, company_name, industry")

INDUSTRY_GROWTH_IMBALANCE_SQL = DENSE_SQL + DOCUMENTED_CTE + """,
monthly AS (
  SELECT industry, metric_month, CAST(sum(mrr) AS DECIMAL(38,2)) AS mrr,
         CAST(sum(support_load_score) AS DECIMAL(38,2)) AS support_load_score
  FROM documented GROUP BY industry, metric_month),
lagged AS (
  SELECT *, lag(mrr) OVER w AS pm, lag(support_load_score) OVER w AS pl
  FROM monthly WINDOW w AS (PARTITION BY industry ORDER BY metric_month)),
grown AS (
  SELECT industry, metric_month, mrr, support_load_score,
         CASE WHEN pm <> 0 THEN CAST(mrr - pm AS DOUBLE) / CAST(pm AS DOUBLE) END AS mrr_growth,
         CASE WHEN pl <> 0 THEN CAST(support_load_score - pl AS DOUBLE) / CAST(pl AS DOUBLE) END AS load_growth
  FROM lagged)
SELECT *, coalesce(mrr_growth > 0 AND load_growth >= 2 * mrr_growth, false) AS is_imbalanced FROM grown"""

COMPANIES_WITHOUT_REVENUE_SQL = DENSE_SQL + DOCUMENTED_CTE + """
SELECT company_id, company_name, industry, CAST(sum(support_load_score) AS DECIMAL(38,2)) AS total_load,
       count(*) FILTER (WHERE support_load_score <> 0) AS ticket_months
FROM documented GROUP BY company_id, company_name, industry
HAVING count(*) FILTER (WHERE mrr <> 0) = 0 AND count(*) FILTER (WHERE support_load_score <> 0) > 0"""

INDUSTRY_MONTHLY_SUMMARY_SQL = DENSE_SQL + """
SELECT industry, metric_month, count(*) AS companies, count(*) FILTER (WHERE mrr > 0) AS paying_companies,
       CAST(sum(mrr) AS DECIMAL(38,2)) AS mrr, CAST(sum(support_load_score) AS DECIMAL(38,2)) AS support_load_score,
       CAST(sum(priority_tickets) AS BIGINT) AS priority_tickets,
       count(*) FILTER (WHERE high_priority_mom_pct_spike > 200) AS spike_companies
FROM pct GROUP BY industry, metric_month"""

SPIKE_ALERTS_SQL = DENSE_SQL + GOLD_CTE + """
SELECT company_id, company_name, industry, metric_month, prev_priority_tickets, priority_tickets,
       high_priority_mom_pct_spike, mrr
FROM gold WHERE high_priority_mom_spike_flag"""

ROLLING_SUPPORT_LOAD_SQL = DENSE_SQL + """
SELECT company_id, metric_month,
       CAST(sum(support_load_score) OVER w AS DECIMAL(38,2)) AS load_3m,
       CAST(sum(priority_tickets) OVER w AS BIGINT) AS priority_3m
FROM dense WINDOW w AS (PARTITION BY company_id ORDER BY metric_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

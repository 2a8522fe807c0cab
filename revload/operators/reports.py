"""Reports over the gold table: who costs most to support per unit of MRR.

All ratios are ratios of sums in exact decimals; top-k reports use
``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k merged
once, never a global sort of the input.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import to_date
from revload.operators.joins import join_spread, sort_merged

RATIO_TYPE = "decimal(38,6)"
TOTAL_TYPE = "decimal(38,2)"


def billable_support_months(gold: DataFrame) -> DataFrame:
    """Company-months with non-zero MRR and non-zero support load."""
    return gold.where((F.col("mrr") != 0) & (F.col("support_load_score") != 0))


def _months(gold: DataFrame, exclude_zero_months: bool) -> DataFrame:
    return billable_support_months(gold) if exclude_zero_months else gold


def toxic_score(gold: DataFrame, exclude_zero_months: bool = True) -> DataFrame:
    """Support load as a percent of MRR per billable company-month.

    ``exclude_zero_months=False`` keeps months without revenue (score NULL) or
    without support load (score 0).

    Rounded half away from zero to decimal(10,2); a value too large for that
    type is NULL instead of an error.
    """
    pct = F.try_divide(F.col("support_load_score") * F.lit(100), F.col("mrr"))
    return _months(gold, exclude_zero_months).select(
        "company_id", "company_name", "industry", "metric_month",
        pct.try_cast("decimal(10,2)").alias("toxic_score"))


def ratio(load_sum: Column, mrr_sum: Column) -> Column:
    """load / mrr rounded to six decimals; NULL when the MRR sum is 0."""
    return F.try_divide(load_sum, mrr_sum).cast(RATIO_TYPE)


def industry_expense_ratio(gold: DataFrame, exclude_zero_months: bool = True) -> DataFrame:
    """Per stored industry label (NULL is one): sum(load) / sum(mrr) over billable or all months."""
    return (_months(gold, exclude_zero_months).groupBy("industry")
            .agg(ratio(F.sum("support_load_score"), F.sum("mrr")).alias("expense_ratio")))


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_expensive_industries(expense: DataFrame, k: int = 5) -> DataFrame:
    """The k industries with the highest expense ratio; ties by name."""
    order = [F.col("expense_ratio").desc_nulls_last(), F.col("industry").asc_nulls_last()]
    return _ranked(expense, order, k).select("rank_no", "industry", "expense_ratio")


def company_expense_ratio(gold: DataFrame, exclude_zero_months: bool = True) -> DataFrame:
    """Per company: sum(load) / sum(mrr) over its billable or all months."""
    return (_months(gold, exclude_zero_months).groupBy("company_id", "company_name", "industry")
            .agg(ratio(F.sum("support_load_score"), F.sum("mrr")).alias("expense_ratio")))


def top_expensive_companies(gold: DataFrame, k: int = 10, exclude_zero_months: bool = True) -> DataFrame:
    """The k companies with the highest expense ratio; ties by company id."""
    order = [F.col("expense_ratio").desc_nulls_last(), F.col("company_id").asc_nulls_last()]
    return _ranked(company_expense_ratio(gold, exclude_zero_months), order, k).select(
        "rank_no", "company_id", "company_name", "industry", "expense_ratio")


def _toxicity(keys: list[str], dense: DataFrame, threshold: Decimal) -> DataFrame:
    t = F.lit(Decimal(threshold))
    return (dense.groupBy(*keys)
            .agg(F.sum("mrr").alias("_mrr"), F.sum("support_load_score").alias("_load"))
            .select(*keys,
                    F.col("_mrr").cast(TOTAL_TYPE).alias("total_mrr"),
                    F.col("_load").cast(TOTAL_TYPE).alias("total_load"),
                    ratio(F.col("_load"), F.col("_mrr")).alias("load_per_mrr"),
                    (F.col("_load") > t * F.col("_mrr")).alias("is_toxic")))


def toxic_segment_flag(dense: DataFrame, threshold: Decimal = Decimal("0.30"),
                       keys: tuple[str, ...] = ("industry",)) -> DataFrame:
    """Segments whose support load exceeds ``threshold`` x their MRR, compared
    exactly before rounding; a segment with load and no revenue is toxic."""
    return _toxicity(list(keys), dense, threshold)


def toxic_companies(dense: DataFrame, threshold: Decimal = Decimal("0.30")) -> DataFrame:
    """Companies whose support load exceeds ``threshold`` x their MRR."""
    return _toxicity(["company_id", "company_name", "industry"], dense, threshold)


def _growth(cur: Column, prev: Column) -> Column:
    return F.when(prev.isNotNull() & (prev != 0),
                  (cur - prev).cast("double") / prev.cast("double"))


def industry_growth_imbalance(dense: DataFrame, factor: float = 2.0) -> DataFrame:
    """Industry-months where MRR grows and load grows at least ``factor`` x as fast.

    Aggregated to (industry, month) first; the window then runs over a few
    rows per industry.
    """
    monthly = (dense.groupBy("industry", "metric_month")
               .agg(F.sum("mrr").cast(TOTAL_TYPE).alias("mrr"),
                    F.sum("support_load_score").cast(TOTAL_TYPE).alias("support_load_score")))
    w = Window.partitionBy("industry").orderBy("metric_month")
    g = (monthly
         .withColumn("mrr_growth", _growth(F.col("mrr"), F.lag("mrr").over(w)))
         .withColumn("load_growth", _growth(F.col("support_load_score"),
                                            F.lag("support_load_score").over(w))))
    imbalanced = (F.col("mrr_growth") > 0) & (F.col("load_growth") >= F.lit(factor) * F.col("mrr_growth"))
    return g.withColumn("is_imbalanced", F.coalesce(imbalanced, F.lit(False)))


def companies_without_revenue(dense: DataFrame) -> DataFrame:
    """Companies with zero MRR in every month but some support load."""
    return (dense.groupBy("company_id", "company_name", "industry")
            .agg(F.count_if(F.col("mrr") != 0).alias("_paid"),
                 F.sum("support_load_score").cast(TOTAL_TYPE).alias("total_load"),
                 F.count_if(F.col("support_load_score") != 0).alias("ticket_months"))
            .where((F.col("_paid") == 0) & (F.col("ticket_months") > 0))
            .drop("_paid"))


def industry_monthly_summary(flagged_dense: DataFrame) -> DataFrame:
    """Per industry and month: companies, paying companies, sums and spikes."""
    return (flagged_dense.groupBy("industry", "metric_month")
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.count_if(F.col("mrr") > 0).alias("paying_companies"),
                 F.sum("mrr").cast(TOTAL_TYPE).alias("mrr"),
                 F.sum("support_load_score").cast(TOTAL_TYPE).alias("support_load_score"),
                 F.sum("priority_tickets").cast("bigint").alias("priority_tickets"),
                 F.count_if(F.col("high_priority_mom_spike_flag")).alias("spike_companies")))


def spike_alerts(gold_with_prev: DataFrame) -> DataFrame:
    """Flagged company-months with the counts before and after."""
    return (gold_with_prev.where(F.col("high_priority_mom_spike_flag"))
            .select("company_id", "company_name", "industry", "metric_month",
                    "prev_priority_tickets", "priority_tickets",
                    "high_priority_mom_pct_spike", "mrr"))


def zero_month_effect(gold: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Per industry: its expense ratio without and with the months that lack
    revenue or support load, and the load and revenue of those months."""
    mrr, load = F.col("mrr"), F.col("support_load_score")
    billable = (mrr != 0) & (load != 0)

    def total(of: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, of)), F.lit(0)).cast(TOTAL_TYPE)

    return (gold.where(F.col("metric_month") <= F.lit(to_date(as_of))).groupBy("industry")
            .agg(ratio(F.sum(F.when(billable, load)), F.sum(F.when(billable, mrr))).alias("ratio_without_zero_months"),
                 ratio(F.sum(load), F.sum(mrr)).alias("ratio_with_zero_months"),
                 total(load, mrr == 0).alias("unpaid_load"), total(mrr, load == 0).alias("quiet_mrr")))


def _year_total(value: str, last_month: _dt.date, years_back: int = 0) -> Column:
    """Sum of ``value`` over twelve months ending ``years_back`` years before ``last_month``."""
    last = F.add_months(F.lit(last_month), -12 * years_back)
    inside = (F.col("metric_month") > F.add_months(last, -12)) & (F.col("metric_month") <= last)
    return F.coalesce(F.sum(F.when(inside, F.col(value))), F.lit(0)).cast(TOTAL_TYPE)


def industry_scorecard(dense: DataFrame, as_of: _dt.date | str,
                       threshold: Decimal = Decimal("0.30")) -> DataFrame:
    """Per industry: is its revenue sustainable, or does support consume too much of it?

    Compares the twelve months up to ``as_of``'s with the twelve before.
    Labels that differ only in case and white space are one industry, shown in
    the spelling of most companies. ``kept_revenue`` is what the customers that
    paid a year ago pay now, as a share of what they paid then.
    """
    this_month = to_date(as_of).replace(day=1)
    sums = ["mrr", "mrr_last_year", "support_load", "load_last_year"]

    def in_month(month: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("metric_month") == month, F.col("mrr"))), F.lit(0))

    companies = dense.groupBy("company_id", "industry").agg(
        _year_total("mrr", this_month).alias("mrr"), _year_total("mrr", this_month, 1).alias("mrr_last_year"),
        _year_total("support_load_score", this_month).alias("support_load"),
        _year_total("support_load_score", this_month, 1).alias("load_last_year"),
        in_month(F.add_months(F.lit(this_month), -12)).alias("_then"), in_month(F.lit(this_month)).alias("_now"))
    paid = F.col("_then") > 0
    spellings = (companies.groupBy("industry")
                 .agg(F.count(F.lit(1)).alias("companies"), *[F.sum(c).alias(c) for c in sums],
                      F.sum(F.when(paid, F.col("_then"))).alias("_then"), F.sum(F.when(paid, F.col("_now"))).alias("_now"))
                 .withColumn("_label", F.lower(F.regexp_replace("industry", r"(?U)\s+", ""))))
    grown = (spellings.groupBy("_label")
             .agg(F.min(F.struct(-F.col("companies"), "industry"))["industry"].alias("industry"),
                  F.sum("companies").alias("companies"), *[F.sum(c).cast(TOTAL_TYPE).alias(c) for c in sums],
                  F.try_divide(F.sum("_now").cast("double"), F.sum("_then").cast("double")).alias("kept_revenue"))
             .withColumns({"mrr_growth": _growth(F.col("mrr"), F.col("mrr_last_year")),
                           "load_growth": _growth(F.col("support_load"), F.col("load_last_year"))}))
    imbalanced = (F.col("mrr_growth") > 0) & (F.col("load_growth") >= 2 * F.col("mrr_growth"))
    return grown.select("industry", "companies", *sums, "mrr_growth", "load_growth", "kept_revenue",
                        (F.col("support_load") > F.lit(threshold) * F.col("mrr")).alias("is_toxic"),
                        F.coalesce(imbalanced, F.lit(False)).alias("is_imbalanced"))


def support_cost_per_plan(dense: DataFrame, covered: DataFrame) -> DataFrame:
    """Support load per unit of MRR by plan (NULL is one), over billable months.

    ``covered`` has a row per subscription and month. A company-month's load is
    divided equally among the plans the company holds in it.
    """
    held = (covered.groupBy("company_id", "metric_month", "plan_name")
            .agg(F.coalesce(F.sum("monthly_amount"), F.lit(0)).alias("_amount"))
            .withColumn("_plans", F.count(F.lit(1)).over(Window.partitionBy("company_id", "metric_month"))))
    months = billable_support_months(dense).select("company_id", "metric_month", "support_load_score")
    # Loads are summed exactly before they are divided, so their order does not matter.
    return (held.join(sort_merged(months), ["company_id", "metric_month"])
            .groupBy("plan_name", "_plans")
            .agg(F.count(F.lit(1)).alias("_months"), F.sum("_amount").alias("_mrr"), F.sum("support_load_score").alias("_load"))
            .groupBy("plan_name")
            .agg(F.sum("_months").alias("company_months"), F.sum("_mrr").cast(TOTAL_TYPE).alias("mrr"),
                 F.sum(F.col("_load").cast("double") / F.col("_plans")).alias("support_load"))
            .withColumn("load_per_mrr", F.try_divide(F.col("support_load"), F.col("mrr").cast("double"))))


def renewal_worklist(subscriptions: DataFrame, companies: DataFrame, dense: DataFrame,
                     as_of: _dt.date | str, days: int = 90, threshold: Decimal = Decimal("0.30")) -> DataFrame:
    """Active subscriptions that end within ``days``, and whether to renegotiate them.

    A contract is to be renegotiated when its company's support load over the
    last twelve months exceeds ``threshold`` times its MRR. Unregistered
    companies have no figures.
    """
    as_of = to_date(as_of)
    last = as_of.replace(day=1)
    ends = F.datediff("end_date", F.lit(as_of))
    due = subscriptions.where((F.lower(F.trim("status")) == "active") & ends.between(1, days))
    totals = dense.groupBy("company_id").agg(_year_total("mrr", last).alias("company_mrr"),
                                             _year_total("support_load_score", last).alias("company_load"))
    zero = F.lit(0).cast(TOTAL_TYPE)
    accounts = companies.join(totals, "company_id", "left").select(
        "company_id", "company_name", "industry", F.coalesce("company_mrr", zero).alias("company_mrr"),
        F.coalesce("company_load", zero).alias("company_load"))
    costly = F.col("company_load") > F.lit(threshold) * F.col("company_mrr")
    return join_spread(due, accounts, "company_id", ["subscription_id"]).select(
        "subscription_id", "company_id", "company_name", "industry", "plan_name", "monthly_amount", "end_date",
        "company_mrr", "company_load", F.coalesce(costly, F.lit(False)).alias("renegotiate"))

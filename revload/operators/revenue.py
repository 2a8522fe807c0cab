"""Recurring revenue: subscription spans expanded to the months they bill.

A subscription row bills every month from its start month to the month of
``coalesce(end_date, as_of)``, inclusive, whole amounts with no proration and
status ignored. Spans are expanded with ``sequence`` + ``explode`` (a narrow
``Generate``) and summed with partial aggregation before any shuffle, so a
company with many overlapping plans costs one row per month after the
map-side combine.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import month_of, to_date
from revload.operators.joins import sort_merged
from revload.operators.timeline import bounds_scalars, month_sequence

MRR_TYPE = "decimal(20,2)"


def _span_bounds(as_of: _dt.date):
    start = month_of("start_date")
    end = month_of(F.coalesce(F.col("end_date"), F.lit(as_of)))
    return start, end


def covered_months(subscriptions: DataFrame, as_of: _dt.date | str,
                   statuses: Iterable[str] | None = None) -> DataFrame:
    """One row per subscription row and month it covers, as ``metric_month``.

    Rows with a NULL start, or a start month after the end month, cover
    nothing. ``statuses`` optionally keeps only rows with those exact statuses.
    """
    as_of = to_date(as_of)
    start, end = _span_bounds(as_of)
    subs = subscriptions
    if statuses is not None:
        subs = subs.where(F.col("status").isin(list(statuses)))
    return (subs.where(F.col("start_date").isNotNull() & (start <= end))
            .withColumn("metric_month", F.explode(month_sequence(start, end))))


def subscription_mrr_spans(subscriptions: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Amounts summed per company and raw (start_date, end_date) pair, each
    pair reported with month bounds; an open end runs to the as_of month.

    Grouping is on the stored dates, so two pairs with equal month bounds stay
    separate rows.
    """
    as_of = to_date(as_of)
    start, end = _span_bounds(as_of)
    return (subscriptions
            .groupBy("company_id", "start_date", "end_date")
            .agg(F.sum("monthly_amount").cast(MRR_TYPE).alias("mrr"))
            .select("company_id", start.alias("start_date"), end.alias("end_date"), "mrr"))


def monthly_mrr(subscriptions: DataFrame, as_of: _dt.date | str,
                statuses: Iterable[str] | None = None) -> DataFrame:
    """MRR per company and covered month; NULL amounts ignored, repeats count."""
    return (covered_months(subscriptions.where(F.col("monthly_amount").isNotNull()),
                           as_of, statuses)
            .groupBy("company_id", "metric_month")
            .agg(F.sum("monthly_amount").cast(MRR_TYPE).alias("mrr")))


def plan_mrr_by_month(subscriptions: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Per plan (NULL is one) and covered month: covering rows and their MRR."""
    return (covered_months(subscriptions, as_of)
            .groupBy("plan_name", "metric_month")
            .agg(F.count(F.lit(1)).alias("subscription_rows"),
                 F.coalesce(F.sum("monthly_amount"), F.lit(0)).cast("decimal(38,2)").alias("mrr")))


def _coverage_changes(subscriptions: DataFrame, key: str, as_of: _dt.date, name: str) -> DataFrame:
    """Per month: how many more ``key`` values are covered than in the month before.

    Spans of one key are reduced to one per start month, so that a key has at
    most as many as there are months, and overlapping ones are merged.
    """
    start, end = _span_bounds(as_of)
    spans = (subscriptions.where(F.col(key).isNotNull() & (start <= end))
             .groupBy(key, start.alias("_from")).agg(F.max(end).alias("_to")))
    earlier = Window.partitionBy(key).orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("_to").over(earlier)
    # A span adds only the months after all that its predecessors cover.
    added = (spans.withColumn("_from", F.greatest("_from", F.add_months(reached, 1)))
             .where(F.col("_from") <= F.col("_to")))
    return (added.select(F.inline(F.array(
                F.struct(F.col("_from").alias("metric_month"), F.lit(1).alias("_change")),
                F.struct(F.add_months("_to", 1).alias("metric_month"), F.lit(-1).alias("_change")))))
            .groupBy("metric_month").agg(F.sum("_change").alias(name)))


def active_subscription_counts(subscriptions: DataFrame, calendar: DataFrame,
                               as_of: _dt.date | str) -> DataFrame:
    """Per calendar month: distinct covering subscription ids and companies.

    Spans are counted where they begin and end and summed over the calendar,
    one row per month, instead of being expanded. Months that nothing covers
    have zero counts.
    """
    as_of = to_date(as_of)
    months = calendar.select(F.col("months").alias("metric_month"))
    for key, name in [("subscription_id", "subscriptions"), ("company_id", "companies")]:
        months = months.join(_coverage_changes(subscriptions, key, as_of, name), "metric_month", "left")
    so_far = Window.orderBy("metric_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("metric_month", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ["subscriptions", "companies"]])


def subscription_tenure_periods(subscriptions: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Maximal runs of consecutive covered months per company (gaps-and-islands).

    Covered months are first made distinct per company (partial aggregation),
    then each month minus its rank within the company identifies its run.
    """
    months = (covered_months(subscriptions, as_of)
              .select("company_id", "metric_month").distinct())
    w = Window.partitionBy("company_id").orderBy("metric_month")
    index = F.months_between("metric_month", F.lit(_dt.date(1970, 1, 1))).cast("int")
    runs = months.withColumn("_run", index - F.row_number().over(w))
    return (runs.groupBy("company_id", "_run")
            .agg(F.min("metric_month").alias("period_start"),
                 F.max("metric_month").alias("period_end"),
                 F.count(F.lit(1)).cast("int").alias("months"))
            .drop("_run"))


def invalid_subscription_spans(subscriptions: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """One row per subscription row and each billing rule it breaks."""
    as_of = to_date(as_of)
    start = month_of("start_date")
    end = month_of("end_date")
    rules = [
        ("null_start", F.col("start_date").isNull()),
        ("inverted", F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (end < start)),
        ("starts_after_as_of", F.col("end_date").isNull() & (start > month_of(F.lit(as_of)))),
        ("cancelled_no_end", (F.col("status") == "cancelled") & F.col("end_date").isNull()),
        ("null_amount", F.col("monthly_amount").isNull()),
        ("non_positive_amount", F.col("monthly_amount") <= 0),
    ]
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda r: r.isNotNull())
    return subscriptions.select("subscription_id", "company_id", "source_file",
                                F.explode(failed).alias("reason"))


def mrr_movements(subscriptions: DataFrame, bounds: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """The monthly MRR bridge, up to the ``as_of`` month.

    Later months are left out: open plans bill only until then, and would all
    seem to churn.

    Per company and month, this month's MRR is compared with last month's
    (0 where none): a company going from 0 to some MRR is new, from some to 0
    churned; otherwise the change is expansion or contraction. Both sides are
    the sparse per-company MRR on the same (company_id, month) key, the second
    shifted one month, so companies are compared without a dense grid. Per
    month, ending = starting + new + expansion - contraction - churned.
    """
    lo, hi = bounds_scalars(bounds)
    hi = F.least(hi, month_of(F.lit(to_date(as_of))))
    cur = monthly_mrr(subscriptions, as_of)
    prev = cur.select("company_id", F.add_months("metric_month", 1).alias("metric_month"),
                      F.col("mrr").alias("prev_mrr"))
    zero = F.lit(0).cast("decimal(20,2)")
    pairs = (cur.join(prev, ["company_id", "metric_month"], "full_outer")
             .where(F.col("metric_month") <= hi)
             .select("metric_month",
                     F.coalesce("prev_mrr", zero).alias("p"), F.coalesce("mrr", zero).alias("c")))
    both = (F.col("p") != 0) & (F.col("c") != 0)
    delta = F.col("c") - F.col("p")
    per_month = (pairs.groupBy("metric_month")
                 .agg(F.sum("p").alias("starting_mrr"),
                      F.sum(F.when((F.col("p") == 0), F.col("c"))).alias("new_mrr"),
                      F.sum(F.when(both & (delta > 0), delta)).alias("expansion_mrr"),
                      F.sum(F.when(both & (delta < 0), -delta)).alias("contraction_mrr"),
                      F.sum(F.when(F.col("c") == 0, F.col("p"))).alias("churned_mrr"),
                      F.sum("c").alias("ending_mrr"),
                      F.count_if((F.col("p") == 0) & (F.col("c") != 0)).alias("new_companies"),
                      F.count_if((F.col("c") == 0) & (F.col("p") != 0)).alias("churned_companies")))
    months = bounds.select(F.explode(month_sequence(F.col("lo"), F.col("hi"))).alias("metric_month")).where(
        F.col("metric_month") <= hi)
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)").alias(c)
    return (months.join(per_month, "metric_month", "left")
            .select("metric_month", money("starting_mrr"), money("new_mrr"), money("expansion_mrr"),
                    money("contraction_mrr"), money("churned_mrr"), money("ending_mrr"),
                    F.coalesce("new_companies", F.lit(0)).cast("bigint").alias("new_companies"),
                    F.coalesce("churned_companies", F.lit(0)).cast("bigint").alias("churned_companies")))


def revenue_retention_by_cohort(subscriptions: DataFrame, bounds: DataFrame,
                                as_of: _dt.date | str) -> DataFrame:
    """Net revenue retention per cohort of first paying month.

    A company's cohort is its first month with positive MRR; its starting MRR
    is that month's. For every cohort and every month from the cohort month
    to the last calendar month or the ``as_of`` month, whichever is earlier, ``mrr`` is what the cohort's companies bill
    then (expansion included, churned companies counting 0) and
    ``net_retention`` is that over the starting MRR. Only per-company monthly
    aggregates and one row per cohort month are joined.
    """
    _, hi = bounds_scalars(bounds)
    hi = F.least(hi, month_of(F.lit(to_date(as_of))))
    m = monthly_mrr(subscriptions, as_of).where(F.col("metric_month") <= hi)
    firsts = (m.where(F.col("mrr") > 0).groupBy("company_id")
              .agg(F.min("metric_month").alias("cohort_month")))
    tagged = m.join(firsts, "company_id").where(F.col("metric_month") >= F.col("cohort_month"))
    starts = (tagged.where(F.col("metric_month") == F.col("cohort_month"))
              .groupBy("cohort_month")
              .agg(F.count(F.lit(1)).alias("cohort_companies"),
                   F.sum("mrr").alias("starting_mrr")))
    later = (tagged.groupBy("cohort_month", "metric_month")
             .agg(F.sum("mrr").alias("mrr"), F.count_if(F.col("mrr") > 0).alias("paying_companies")))
    grid = starts.select("cohort_month", "cohort_companies", "starting_mrr",
                         F.explode(month_sequence(F.col("cohort_month"), hi)).alias("metric_month"))
    return (grid.join(later, ["cohort_month", "metric_month"], "left")
            .select("cohort_month", "metric_month",
                    F.months_between("metric_month", "cohort_month").cast("int").alias("months_since"),
                    "cohort_companies",
                    F.coalesce("paying_companies", F.lit(0)).cast("bigint").alias("paying_companies"),
                    F.col("starting_mrr").cast("decimal(38,2)").alias("starting_mrr"),
                    F.coalesce("mrr", F.lit(0)).cast("decimal(38,2)").alias("mrr"),
                    (F.coalesce("mrr", F.lit(0)).cast("double") / F.col("starting_mrr").cast("double"))
                    .alias("net_retention")))


def industry_revenue_retention(subscriptions: DataFrame, companies: DataFrame,
                               as_of: _dt.date | str, months: int = 12) -> DataFrame:
    """Net revenue retention after ``months`` months, per industry.

    Each registered company's cohort is its first month with positive MRR;
    only companies whose cohort month plus ``months`` has been reached by the
    ``as_of`` month count, so scheduled future billing never inflates the
    figure. Retention is the MRR those companies bill ``months`` later over
    their starting MRR, summed per industry label (a ratio of sums).
    Both months are picked from the company's own, without joining its months
    to each other.
    """
    as_of = to_date(as_of)
    horizon = month_of(F.lit(as_of))
    cohort = F.min(F.when(F.col("mrr") > 0, F.col("metric_month"))).over(Window.partitionBy("company_id"))
    in_month = lambda month: F.sum(F.when(F.col("metric_month") == month, F.col("mrr")))
    per_company = (monthly_mrr(subscriptions, as_of).withColumn("cohort_month", cohort)
                   .where(F.add_months("cohort_month", months) <= horizon)
                   .groupBy("company_id")
                   .agg(in_month(F.col("cohort_month")).alias("starting_mrr"),
                        in_month(F.add_months("cohort_month", months)).alias("later_mrr"))
                   .join(sort_merged(companies.select("company_id", "industry")), "company_id"))
    return (per_company.groupBy("industry")
            .agg(F.count(F.lit(1)).alias("cohort_companies"),
                 F.sum("starting_mrr").cast("decimal(38,2)").alias("starting_mrr"),
                 F.coalesce(F.sum("later_mrr"), F.lit(0)).cast("decimal(38,2)").alias("retained_mrr"))
            .withColumn("net_retention", F.col("retained_mrr").cast("double")
                        / F.col("starting_mrr").cast("double")))

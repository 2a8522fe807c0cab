"""The month calendar and the company-by-month grid.

The calendar is bounded by the subscriptions: from the earliest start month to
the latest end month, an open end counting as the ``as_of`` month. It has one
row per month, so it is small by construction (a DATE spans at most 120,000
months). The grid never joins against it: each company row generates its
months from the two bounds, read as scalar subqueries, so the grid is built
where the company rows already are, with no cross join and no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import month_of, to_date



def calendar_bounds(subscriptions: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """One row (lo, hi): first and last calendar months; NULLs when empty.

    lo is the earliest start month; hi the latest month of
    ``coalesce(end_date, as_of)`` over all rows. When hi < lo the calendar is
    empty rather than an error.
    """
    as_of = to_date(as_of)
    b = subscriptions.agg(
        F.min(month_of("start_date")).alias("lo"),
        F.max(month_of(F.coalesce(F.col("end_date"), F.lit(as_of)))).alias("hi"))
    valid = F.col("lo").isNotNull() & (F.col("lo") <= F.col("hi"))
    return b.select(F.when(valid, F.col("lo")).alias("lo"),
                    F.when(valid, F.col("hi")).alias("hi"))


def month_sequence(lo: Column, hi: Column) -> Column:
    """Array of month starts from lo to hi inclusive; NULL when a bound is NULL."""
    return F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))


def month_calendar(subscriptions: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Silver calendar: ``months`` (first day) and ``year``, one row per month."""
    return (calendar_bounds(subscriptions, as_of)
            .select(F.explode(month_sequence(F.col("lo"), F.col("hi"))).alias("months"))
            .select("months", F.year("months").alias("year")))


def bounds_scalars(bounds: DataFrame) -> tuple[Column, Column]:
    """The calendar bounds as scalar-subquery columns, usable in any row."""
    return bounds.select("lo").scalar(), bounds.select("hi").scalar()


def company_month_grid(companies: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every company crossed with every calendar month, created_at ignored.

    Generated per company row from the bounds; the plan is a ``Generate``
    over the company scan, not a nested-loop join.
    """
    lo, hi = bounds_scalars(bounds)
    return companies.select(
        "company_id", "company_name", "industry",
        F.explode(month_sequence(lo, hi)).alias("metric_month"))

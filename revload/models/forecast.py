"""Next-month support load per industry.

Each industry's monthly load is fitted with a weighted least-squares line over
all its full months; a month counts half as much as one ``half_life`` months
later. The line comes from five weighted sums, so any number of industries is
fitted in one aggregation. The forecast is the line's value at the next month,
floored at zero. A second line without the last full month predicts that month,
and its error is reported beside that of simply repeating the month before.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import to_date


def _line_sums(x: Column, y: Column, weight: Column, name: str) -> list[Column]:
    terms = {"w": weight, "x": weight * x, "y": weight * y, "xy": weight * x * y, "xx": weight * x * x}
    return [F.sum(term).alias(f"{name}_{k}") for k, term in terms.items()]


def _line(name: str) -> tuple[Column, Column]:
    """(slope, intercept) from the sums of ``_line_sums``; a single month gives a flat line."""
    w, x, y, xy, xx = [F.col(f"{name}_{k}") for k in ["w", "x", "y", "xy", "xx"]]
    spread = w * xx - x * x
    slope = F.when(spread > 1e-9 * w * w, (w * xy - x * y) / spread).otherwise(F.lit(0.0))
    return slope, (y - slope * x) / w


def support_load_forecast(dense: DataFrame, as_of: _dt.date | str, half_life: float = 6.0) -> DataFrame:
    """Per industry (NULL is one): the load expected in the month after ``as_of``'s.

    Only months that have ended by ``as_of`` are history.
    """
    as_of = to_date(as_of)
    next_month = F.add_months(F.lit(as_of.replace(day=1)), 1)
    # On a month's last day that month has ended.
    last_full = F.add_months(F.lit((as_of + _dt.timedelta(days=1)).replace(day=1)), -1)
    # Months are counted from the last full one, which is 0; earlier ones are negative.
    x = F.months_between("metric_month", last_full)
    monthly = (dense.groupBy("industry", "metric_month")
               .agg(F.sum("support_load_score").cast("double").alias("load"))
               .withColumn("x", x).where("x <= 0"))
    x, y = F.col("x"), F.col("load")
    weight = F.pow(F.lit(0.5), -x / F.lit(half_life))
    before_last = F.when(x < 0, weight)
    sums = monthly.groupBy("industry").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.max(F.when(x == 0, y)).alias("last"), F.max(F.when(x == -1, y)).alias("previous"),
        *_line_sums(x, y, weight, "all"), *_line_sums(x, y, before_last, "early"))
    slope, intercept = _line("all")
    _, early_intercept = _line("early")
    ahead = F.months_between(next_month, last_full)
    return sums.select(
        "industry", next_month.alias("forecast_month"),
        F.greatest(intercept + slope * ahead, F.lit(0.0)).cast("decimal(38,2)").alias("forecast_load"),
        F.col("last").cast("decimal(38,2)").alias("last_month_load"),
        slope.alias("monthly_trend"), "history_months",
        # Spark's greatest skips nulls, so an industry with one month needs the test.
        F.when(F.col("early_w").isNotNull(), F.abs(F.greatest(early_intercept, F.lit(0.0)) - F.col("last")))
        .alias("backtest_abs_error"),
        F.abs(F.col("previous") - F.col("last")).alias("naive_abs_error"))

"""How many tickets are in work at once, day by day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import to_date

_HOUR, _DAY = 3_600_000_000, 86_400_000_000


def support_workload_peaks(current_tickets: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Per UTC day up to ``as_of``: most tickets in work at one instant, the first such instant, and hours of work.

    A ticket is in work from ``created_at`` for ``resolution_time_hours``; tickets without
    either, or with no positive hours, never are. Starts and ends are summed up within clock
    hours, each a task's work at most; only one row per hour is then put in order as a whole.
    """
    last = (to_date(as_of) - _dt.date(1970, 1, 1)).days
    start, at = F.unix_micros("created_at"), F.col("at")
    end = start + (F.col("resolution_time_hours") * F.lit(_HOUR)).cast("long")
    changes = (current_tickets.where("created_at is not null and resolution_time_hours > 0")
               .select(F.explode(F.array(F.struct(start.alias("at"), F.lit(1).alias("change")),
                                         F.struct(end.alias("at"), F.lit(-1).alias("change")))).alias("c"))
               .where(F.col("c.at") < (last + 1) * _DAY).groupBy("c.at").agg(F.sum("c.change").alias("change"))
               .withColumn("hour", F.floor(at / _HOUR)))
    level = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    # The earliest of several equal peaks has the greatest negative time.
    hourly = (changes.withColumn("level", level).withColumn("day", F.floor(at / _DAY))
              .groupBy("day", "hour")
              .agg(F.max(F.struct("level", (-at).alias("order"))).alias("top"), F.sum("change").alias("net"),
                   F.sum(F.when(at == F.col("day") * _DAY, F.col("change")).otherwise(0)).alias("at_midnight"),
                   F.sum(F.col("change").cast("decimal(20,0)") * ((F.col("day") + 1) * _DAY - at)).alias("work")))
    before = F.coalesce(F.sum("net").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    daily = (hourly.withColumn("before", before).groupBy("day")
             .agg(F.min_by("before", "hour").alias("opening"), F.sum("net").alias("net"), F.sum("at_midnight").alias("at_midnight"),
                  F.max(F.struct((F.col("before") + F.col("top.level")).alias("tickets"), F.col("top.order").alias("order"))).alias("top"),
                  F.sum("work").alias("work")))
    # Days on which nothing starts or ends follow the day before them.
    following = F.coalesce(F.lead("day").over(Window.orderBy("day")), F.lit(last + 1).cast("long"))
    days = daily.withColumn("until", following - 1).withColumn("on", F.explode(F.sequence("day", "until")))
    own = F.col("on") == F.col("day")
    opening = F.when(own, F.col("opening")).otherwise(F.col("opening") + F.col("net"))
    midnight = F.struct((opening + F.when(own, F.col("at_midnight")).otherwise(0)).alias("tickets"), (-F.col("on") * _DAY).alias("order"))
    work = opening.cast("decimal(20,0)") * F.lit(_DAY) + F.when(own, F.col("work")).otherwise(0)
    return (days.select("on", F.greatest(midnight, F.when(own, F.col("top"))).alias("peak"), work.alias("work"))
            .select(F.date_from_unix_date(F.col("on").cast("int")).alias("work_date"), F.col("peak.tickets").alias("peak_tickets"),
                    F.timestamp_micros(-F.col("peak.order")).alias("peak_at"), (F.col("work").cast("double") / _HOUR).alias("work_hours")))

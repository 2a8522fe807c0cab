"""Company registry versions with their validity periods, and reports by the version valid at the time.

Exports repeat most companies unchanged. A version begins only where a value
differs from the export before, so the history stays about as small as the
registry itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import utc_date
from revload.operators.versions import company_export_date

HISTORY_COLUMNS = ["company_id", "company_name", "created_at", "industry", "valid_from", "valid_to", "is_current"]


def company_history(history: DataFrame | None, exports: DataFrame) -> DataFrame:
    """``history`` with the versions that ``exports`` add: one row per company and version.

    ``valid_from`` is the date of the export that began the version, ``valid_to`` the next
    version's (exclusive), NULL for the latest. Of several rows of a company in one export the
    greatest by name, industry and created_at counts. Known versions take part as
    exports of their first day, so applying exports again, all or some of them, changes
    nothing. New exports must be younger than the known ones, as a history doesn't tell which
    exports repeated a version.
    """
    values = ["company_name", "industry", "created_at"]
    seen = exports.select("company_id", company_export_date("source_file").alias("valid_from"), *values)
    if history is not None:
        seen = seen.unionByName(history.select("company_id", "valid_from", *values))
    daily = seen.groupBy("company_id", "valid_from").agg(F.max(F.struct(*values)).alias("now"))
    in_order = Window.partitionBy("company_id").orderBy("valid_from")
    begun = (daily.withColumn("first", F.row_number().over(in_order) == 1)
             .withColumn("same", F.lag("now").over(in_order).eqNullSafe(F.col("now")))
             .where(F.col("first") | ~F.col("same")))
    return (begun.withColumn("valid_to", F.lead("valid_from").over(in_order))
            .select("company_id", "now.*", "valid_from", "valid_to")
            .withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS))


def version_at(day: Column, versions: Column) -> Column:
    """The version of an array, ordered by ``valid_from``, that holds on ``day``; the first one for earlier days."""
    begun = F.size(F.filter(versions, lambda v: v["valid_from"] <= day))
    return F.element_at(versions, F.greatest(begun, F.lit(1)))


def support_load_by_past_industry(history: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets and support load per month and the industry their company had when they were created.

    ``reclassified_load`` is the part from companies that now have another industry. ``tickets`` holds
    one row per ticket. They are summed per company and day before they meet the
    history, so a company that files a large share of all tickets moves a row a day.
    """
    daily = (tickets.where(F.col("created_at").isNotNull())
             .groupBy("company_id", utc_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("tickets"), F.sum("resolution_time_hours").alias("hours")))
    versions = history.groupBy("company_id").agg(F.sort_array(F.collect_list(F.struct("valid_from", "industry"))).alias("versions"))
    then, now = version_at(F.col("day"), F.col("versions"))["industry"], F.element_at("versions", -1)["industry"]
    load = F.col("tickets") + F.coalesce("hours", F.lit(0))
    money = lambda c: F.sum(c).cast("decimal(38,2)")
    return (daily.join(versions, "company_id")
            .select(then.alias("industry"), F.trunc("day", "month").alias("metric_month"), "tickets", load.alias("load"),
                    F.when(then.eqNullSafe(now), F.lit(0)).otherwise(load).alias("moved"))
            .groupBy("industry", "metric_month")
            .agg(F.sum("tickets").alias("tickets"), money("load").alias("support_load_score"), money("moved").alias("reclassified_load")))

"""Alerts on tickets that stay unsolved too long, raised by the clock of the ticket stream.

The streaming state keeps a few numbers for every ticket. Whenever rows of any tickets move
the clock, the tickets whose deadline it has passed since are looked up by the time at which
they were opened, so an overdue ticket is reported although nothing more is heard of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revload.streaming.tickets import read_latest, resolved_rows, run_batches, upsert_batch

OVERDUE_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType()), T.StructField("company_id", T.StringType()),
    T.StructField("opened_at", T.TimestampType()), T.StructField("deadline", T.TimestampType()),
    T.StructField("solved_at", T.TimestampType())])
#: Microseconds of a ticket's first open, first solved and last row, and the company of the first.
_FOLLOWED = T.StructType([
    T.StructField("ticket_id", T.StringType()), T.StructField("company_id", T.StringType()),
    T.StructField("opened", T.LongType()), T.StructField("solved", T.LongType()), T.StructField("landed", T.LongType())])


def followed_tickets(stream: DataFrame) -> DataFrame:
    """When each ticket was first reported open and solved, for every ticket that rows arrived for.

    The streaming state holds a row per ticket for good, or a repeated row could start a settled ticket anew.
    """
    status, landed = F.lower(F.trim("status")), F.unix_micros("landed_at")
    # The greatest is the earliest row and, of several, the one with the greatest company.
    first = F.max(F.when(status == "open", F.struct((-landed).alias("before"), "company_id")))
    return (stream.groupBy("ticket_id")
            .agg(first.alias("first"), F.min(F.when(status == "solved", landed)).alias("solved"), F.max(landed).alias("landed"))
            .select("ticket_id", "first.company_id", (-F.col("first.before")).alias("opened"), "solved", "landed"))


def overdue_tickets_stream(stream: DataFrame, table: str, checkpoint: str, hours: int = 168, disorder_ms: int = 0,
                           available_now: bool = True) -> None:
    """Keep the table of overdue tickets current while rows stream in, in the order in which they landed.

    A ticket is due ``hours`` after its first open row landed. Rows may land up to ``disorder_ms``
    out of order; alerts come that much later. Each micro-batch raises the alerts that fell due
    since the one before, and completes those whose solution came late.
    """
    allowed, disorder = hours * 3_600_000_000, disorder_ms * 1000

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, f"{table}/followed", batch_id, ["ticket_id"], _FOLLOWED)
        followed = resolved_rows(batch.sparkSession, f"{table}/followed", _FOLLOWED)
        arrived = F.col("batch_id") == batch_id
        before, clock = followed.agg(F.max(F.when(~arrived, F.col("landed"))), F.max("landed")).first()
        if clock is None:
            return
        opened = F.col("opened")
        due = opened < clock - disorder - allowed
        # A ticket's first row may have turned out to be a little earlier than logged at first.
        fell_due = due if before is None else due & (opened >= before - 2 * disorder - allowed)
        latest = F.max_by(F.struct("company_id", "opened", "solved"), "batch_id")
        alerts = (followed.where(arrived).unionByName(followed.where(fell_due & ~arrived))
                  .groupBy("ticket_id").agg(latest.alias("now")).select("ticket_id", "now.*")
                  .where(due & (F.col("solved").isNull() | (F.col("solved") > opened + allowed)))
                  .select("ticket_id", "company_id", F.timestamp_micros("opened").alias("opened_at"),
                          F.timestamp_micros(opened + allowed).alias("deadline"), F.timestamp_micros("solved").alias("solved_at")))
        upsert_batch(alerts, f"{table}/alerts", batch_id, ["ticket_id"], OVERDUE_SCHEMA)

    run_batches(followed_tickets(stream), raise_alerts, checkpoint, output_mode="update", available_now=available_now)


def read_overdue_tickets(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, f"{table}/alerts", ["ticket_id"], OVERDUE_SCHEMA).select(*OVERDUE_SCHEMA.fieldNames())

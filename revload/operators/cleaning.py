"""Bronze to silver: the company dimension, subscriptions and parsed tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import month_start_instant, utc_month
from revload.functions.telemetry import is_high, parse_priority, parse_telemetry
from revload.schemas import COMPANY_COLUMNS, SUBSCRIPTION_COLUMNS


def clean_companies(raw_companies: DataFrame) -> DataFrame:
    """One row per ``company_id`` with a fixed survivor; lineage dropped.

    The survivor is the latest ``created_at`` (NULL counts as earliest), then
    the smallest name, then the smallest industry, NULLs last. Values are
    kept as stored. ``row_number() == 1`` lets Spark apply a partial
    per-key limit before the shuffle, so repeated rows do not travel.
    """
    order = Window.partitionBy("company_id").orderBy(
        F.col("created_at").desc_nulls_last(),
        F.col("company_name").asc_nulls_last(),
        F.col("industry").asc_nulls_last())
    return (raw_companies
            .select(*COMPANY_COLUMNS)
            .withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def clean_subscriptions(raw_subscriptions: DataFrame) -> DataFrame:
    """The seven business columns of every row; no filter, no deduplication."""
    return raw_subscriptions.select(*SUBSCRIPTION_COLUMNS)


def parse_ticket_telemetry(raw_tickets: DataFrame) -> DataFrame:
    """Silver tickets: browser, os and priority flattened out of the JSON
    payload, plus ``metric_month``, the first instant of the UTC month."""
    parsed = parse_telemetry("telemetry_metadata")
    return raw_tickets.select(
        "ticket_id", "company_id", "created_at", "resolution_time_hours", "status",
        parsed.getField("browser").alias("browser"),
        parsed.getField("os").alias("os"),
        parsed.getField("priority").alias("priority"),
        month_start_instant(utc_month("created_at")).alias("metric_month"))


def high_priority_indicator(raw_tickets: DataFrame) -> DataFrame:
    """Per ticket row: its parsed priority and ``is_high`` (NULL counts as high)."""
    priority = parse_priority("telemetry_metadata")
    return raw_tickets.select("ticket_id", priority.alias("priority"),
                              is_high(priority).alias("is_high"))


def ingestion_metadata(df: DataFrame, source_file: str | None = None) -> DataFrame:
    """Append the load time (one value per run) and, when given, the source.

    A ``source_file`` column already present is kept as it is.
    """
    out = df
    if source_file is not None and "source_file" not in df.columns:
        out = out.withColumn("source_file", F.lit(source_file))
    return out.withColumn("ingestion_timestamp", F.current_timestamp())

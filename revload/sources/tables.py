"""Reading the vendor's raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("raw_companies", "raw_subscriptions", "raw_support_tickets", "landing_lines",
              "subscription_events", "support_rates")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame; scans prune and push down."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_companies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_companies")


def raw_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_subscriptions")


def raw_support_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_support_tickets")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def subscription_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscription_events")


def support_rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "support_rates")

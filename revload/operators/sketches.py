"""Approximate answers from mergeable sketches.

Sketches are built per company first (partial aggregation over the raw
tickets), then merged per group, so raw ticket rows are never shuffled to
meet the company dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import utc_month

# KLL sketch size: a normalized rank error well under 1% (about 0.3%).
KLL_K = 1000


def approx_resolution_percentiles(raw_tickets: DataFrame, companies: DataFrame,
                                  k: int = KLL_K) -> DataFrame:
    """Median, p90 and p99 resolution hours of solved tickets per industry."""
    solved = raw_tickets.where((F.col("status") == "solved")
                               & F.col("resolution_time_hours").isNotNull())
    per_company = (solved.groupBy("company_id")
                   .agg(F.kll_sketch_agg_double(F.col("resolution_time_hours").cast("double"), k)
                        .alias("_sketch"),
                        F.count(F.lit(1)).alias("_n")))
    merged = (per_company.join(companies.select("company_id", "industry"), "company_id")
              .groupBy("industry")
              .agg(F.kll_merge_agg_double("_sketch", k).alias("_sketch"),
                   F.sum("_n").alias("tickets")))
    q = lambda p: F.kll_sketch_get_quantile_double("_sketch", F.lit(p))
    return merged.select("industry", "tickets", q(0.5).alias("p50"), q(0.9).alias("p90"),
                         q(0.99).alias("p99"))


def approx_distinct_ticketing_companies(raw_tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC ticket month: HyperLogLog++ estimate of distinct companies
    (relative standard deviation ``rsd``) and the exact row count."""
    return (raw_tickets.where(F.col("created_at").isNotNull() & F.col("company_id").isNotNull())
            .groupBy(utc_month("created_at").alias("ticket_month"))
            .agg(F.approx_count_distinct("company_id", rsd).alias("companies"),
                 F.count(F.lit(1)).alias("ticket_rows")))


def approx_top_support_companies(raw_tickets: DataFrame, share: float = 0.01,
                                 limit: int = 100) -> DataFrame:
    """Companies filing at least ``share`` of all ticket rows.

    Counts per company are combined map-side and are exact, so every heavy
    hitter is found with no count error; at most ``1 / share`` companies can
    qualify, and ``limit`` caps the report.
    """
    total = raw_tickets.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    counts = (raw_tickets.where(F.col("company_id").isNotNull())
              .groupBy("company_id").agg(F.count(F.lit(1)).alias("est_tickets"))
              .where(F.col("est_tickets") >= F.lit(share) * total))
    order = [F.col("est_tickets").desc(), F.col("company_id").asc()]
    top = counts.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      "company_id", "est_tickets")

"""Approximate queries within their stated error of the exact answers."""

import math

from revload import jobs
from revload.operators import cleaning, sketches
from revload.sources import tables


def test_percentiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = tables.raw_support_tickets(spark, folder)
    comps = cleaning.clean_companies(tables.raw_companies(spark, folder))
    est = {r["industry"]: r for r in sketches.approx_resolution_percentiles(raw, comps).collect()}
    pdf = (raw.where("status = 'solved' AND resolution_time_hours IS NOT NULL")
           .join(comps.select("company_id", "industry"), "company_id").toPandas())
    for industry, grp in pdf.groupby("industry", dropna=False):
        key = None if isinstance(industry, float) and math.isnan(industry) else industry
        values = sorted(float(v) for v in grp.resolution_time_hours)
        n = len(values)
        row = est[key]
        assert row["tickets"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = sum(1 for v in values if v < row[col])
            hi = sum(1 for v in values if v <= row[col])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_distinct_companies_within_five_percent(spark, data_dir):
    raw = tables.raw_support_tickets(spark, f"{data_dir}/sf0.01")
    from pyspark.sql import functions as F
    from revload.functions.dates import utc_month
    exact = {r["m"]: r["n"] for r in raw.where("company_id IS NOT NULL AND created_at IS NOT NULL")
             .groupBy(utc_month("created_at").alias("m"))
             .agg(F.count_distinct("company_id").alias("n")).collect()}
    for r in sketches.approx_distinct_ticketing_companies(raw).collect():
        assert abs(r["companies"] - exact[r["ticket_month"]]) <= 0.05 * exact[r["ticket_month"]] + 0.5


def test_heavy_hitters(spark, data_dir):
    raw = tables.raw_support_tickets(spark, f"{data_dir}/sf0.01")
    n = raw.count()
    counts = {r["company_id"]: r["count"] for r in raw.groupBy("company_id").count().collect()}
    got = {r["company_id"]: r["est_tickets"] for r in jobs.approx_top_support_companies(
        spark, f"{data_dir}/sf0.01").collect()}
    assert len(got) <= 100
    for c, k in counts.items():
        if c is not None and k >= 0.01 * n:
            assert c in got
    for c, est in got.items():
        assert counts[c] >= 0.005 * n and abs(est - counts[c]) <= 0.001 * n

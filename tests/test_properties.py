"""Properties of the model that hold for any input."""

import csv
import io
import random

from pyspark.sql import functions as F

from revload import jobs
from revload.operators import cleaning, timeline
from revload.sources import tables
from tests.conftest import AS_OF


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(jobs.company_monthly_metrics(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(jobs.company_monthly_metrics(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_dense_rows_and_total_mrr(spark, data_dir):
    folder = f"{data_dir}/odd"
    dense = jobs.company_monthly_metrics_documented(spark, folder)
    companies = cleaning.clean_companies(tables.raw_companies(spark, folder)).count()
    subs = tables.raw_subscriptions(spark, folder)
    months = timeline.month_calendar(subs, AS_OF).count()
    assert dense.count() == companies * months
    registered = cleaning.clean_companies(tables.raw_companies(spark, folder)).select("company_id")
    start = F.trunc("start_date", "month")
    end = F.trunc(F.coalesce("end_date", F.lit(AS_OF)), "month")
    covered = (F.months_between(end, start) + 1).cast("int")
    expected = (subs.join(registered, "company_id", "left_semi")
                .where(F.col("start_date").isNotNull() & (start <= end))
                .agg(F.sum(F.col("monthly_amount") * covered)).first()[0])
    assert dense.agg(F.sum("mrr")).first()[0] == expected


def test_ticket_aggregation_combines_before_the_shuffle(spark, data_dir):
    plan = jobs.support_load_score(spark, f"{data_dir}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    partial = plan.index("partial_sum")
    exchange = plan.index("Exchange hashpartitioning")
    assert exchange < partial  # the plan prints top-down: the exchange sits above the partial step


def test_months_do_not_depend_on_session_time_zone(spark, data_dir):
    folder = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc_gold = _rows(jobs.company_monthly_metrics(spark, folder))
        utc_late = _rows(jobs.late_arriving_tickets(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert _rows(jobs.company_monthly_metrics(spark, folder)) == utc_gold
        assert _rows(jobs.late_arriving_tickets(spark, folder)) == utc_late
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

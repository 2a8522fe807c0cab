"""Tickets of one very large company are spread over several tasks where joins cannot broadcast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revload.models.priority import ticket_features
from revload.operators.support import off_calendar_tickets
from tests.conftest import companies_df, tickets_df, utc


@pytest.fixture
def shuffling(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def _tickets(spark):
    return tickets_df(spark, [(f"T-{i}", "C-9", utc(2026, 1, 5), 1, "open", None) for i in range(500)])


def _tasks(df):
    assert df.count() == 500
    return df.select(F.spark_partition_id()).distinct().count()


def test_priority_features(shuffling):
    assert _tasks(ticket_features(_tickets(shuffling))) > 3


def test_off_calendar_tickets(shuffling):
    bounds = shuffling.createDataFrame([(dt.date(2026, 1, 1), dt.date(2026, 6, 1))], "lo date, hi date")
    companies = companies_df(shuffling, [("C-1", "One", utc(2026, 1, 1), "Retail")])
    assert _tasks(off_calendar_tickets(_tickets(shuffling), companies, bounds)) > 3

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

AS_OF = dt.date(2026, 6, 15)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("revload-store")
    session = (SparkSession.builder.master("local[4]")
               .appName("revload-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("revload.storageRoot", str(root))
    session.sparkContext.setCheckpointDir(str(root / "checkpoints"))
    yield session
    session.stop()


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def money(x) -> Decimal:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


TICKET_DDL = ("ticket_id string, company_id string, created_at timestamp, "
              "resolution_time_hours decimal(10,2), status string, telemetry_metadata string, "
              "source_file string, landed_at timestamp")
SUBSCRIPTION_DDL = ("subscription_id string, company_id string, plan_name string, "
                    "monthly_amount decimal(10,2), status string, start_date date, end_date date, "
                    "source_file string")
COMPANY_DDL = "company_id string, company_name string, created_at timestamp, industry string, source_file string"


def tel(priority) -> str:
    """A telemetry payload with the given priority (made up for the test)."""
    if priority is None:
        return '{"browser": "Edge", "os": "Linux"}'
    return '{"browser": "Edge", "os": "Linux", "priority": "%s"}' % priority


def tickets_df(spark, rows):
    """rows: (ticket_id, company_id, created_at, hours, status, telemetry)."""
    full = [(t, c, ts, money(h), s, j, "support/tickets/x.csv", ts or utc(2026, 1, 1))
            for t, c, ts, h, s, j in rows]
    return spark.createDataFrame(full, TICKET_DDL)


def subs_df(spark, rows):
    """rows: (subscription_id, company_id, amount, status, start, end)."""
    full = [(s, c, "Team", money(a), st, b, e, "billing/subscriptions/extract-2026-01-01.csv")
            for s, c, a, st, b, e in rows]
    return spark.createDataFrame(full, SUBSCRIPTION_DDL)


def companies_df(spark, rows):
    """rows: (company_id, name, created_at, industry)."""
    return spark.createDataFrame([r + ("crm/companies/export-2026-01-01.csv",) for r in rows],
                                 COMPANY_DDL)

"""Current-version operators against pandas brute force; checks that can fail."""

import datetime as dt

import pandas as pd

from revload import jobs
from revload.operators import versions
from revload.sources import tables
from tests.conftest import companies_df, utc


def _pandas_latest(pdf, key, order):
    pdf = pdf.copy()
    for c in order:
        pdf[c + "__null"] = pdf[c].notna()
    sort_cols = [x for c in order for x in (c + "__null", c)]
    return pdf.sort_values(sort_cols, na_position="first").groupby(key, dropna=False).tail(1)


def test_dedup_matches_brute_force(spark, data_dir):
    raw = tables.raw_support_tickets(spark, f"{data_dir}/odd")
    got = {r["ticket_id"]: tuple(r) for r in versions.dedup_support_tickets(raw).collect()}
    pdf = raw.toPandas()
    want = _pandas_latest(pdf, "ticket_id", ["landed_at", "source_file", "status",
                                              "resolution_time_hours", "telemetry_metadata"])
    assert len(got) == len(want) == pdf.ticket_id.nunique()
    for r in want.itertuples():
        g = got[r.ticket_id]
        assert (g[6], g[4]) == (r.source_file, None if pd.isna(r.status) else r.status)


def test_upsert_is_idempotent_and_order_free(spark, data_dir):
    raw = tables.raw_companies(spark, f"{data_dir}/sf0.01")
    once = versions.upsert_companies(None, raw)
    twice = versions.upsert_companies(once, raw)
    early = raw.where("source_file < 'crm/companies/export-2025'")
    late = raw.where("source_file >= 'crm/companies/export-2025'")
    staged = versions.upsert_companies(versions.upsert_companies(None, early), late)
    a = sorted(map(tuple, once.collect()))
    assert a == sorted(map(tuple, twice.collect())) == sorted(map(tuple, staged.collect()))
    assert len(a) == raw.select("company_id").distinct().count()


def test_upsert_latest_export_wins(spark):
    rows = companies_df(spark, [("C1", "New", utc(2020, 1, 1), "Retail")]).unionByName(
        spark.createDataFrame([("C1", "Zzz", None, "Media", "crm/companies/export-2024-01-01.csv")],
                              "company_id string, company_name string, created_at timestamp, industry string, source_file string"))
    r = versions.upsert_companies(None, rows).first()
    assert r["company_name"] == "New" and r["last_source_file"].endswith("2026-01-01.csv")


def test_validations_report_every_check(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert jobs.validate_sources(spark, folder).count() == 5
    assert jobs.validate_silver(spark, folder).count() == 8
    g = {r["check_name"]: r for r in jobs.validate_gold(spark, folder).collect()}
    assert len(g) == 6 and g["unique_grain"]["passed"] and g["pct_not_negative"]["passed"]

"""Cost reports with and without months that lack revenue or support load."""

import datetime as dt
from decimal import Decimal

from revload.operators import reports


def test_zero_months_are_kept_on_request(spark):
    months = [(100, 20), (0, 30), (100, 0)]
    gold = spark.createDataFrame(
        [("C-1", "One", "Retail", dt.date(2026, m, 1), Decimal(mrr), Decimal(load)) for m, (mrr, load) in enumerate(months, 1)],
        "company_id string, company_name string, industry string, metric_month date, mrr decimal(20,2), support_load_score decimal(23,2)")
    scores = {r.metric_month.month: r.toxic_score for r in reports.toxic_score(gold, exclude_zero_months=False).collect()}
    assert scores == {1: Decimal(20), 2: None, 3: Decimal(0)}
    assert [r.toxic_score for r in reports.toxic_score(gold).collect()] == [Decimal(20)]
    assert reports.industry_expense_ratio(gold).first().expense_ratio == Decimal("0.2")
    assert reports.industry_expense_ratio(gold, exclude_zero_months=False).first().expense_ratio == Decimal("0.25")

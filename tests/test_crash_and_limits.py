"""Interrupted snapshots, very long fields, text after JSON objects, and months after the reporting date."""

import datetime as dt

import pytest

from tests.conftest import AS_OF, subs_df
from revload.functions.telemetry import parse_priority, parse_telemetry, strict_priority_problem
from revload.operators import revenue, timeline

KEYS = ["company_id", "ticket_month"]


@pytest.mark.parametrize("text", ['{"priority":"High"} junk', '{"priority":"High"} {"priority":"Low"}', '{"priority":"High"},',
                                  '{"priority":"High"},{"priority":"Low"}', '{"priority":"High"}]', '[{"priority":"High"}]'])
def test_text_around_the_object_is_refused(spark, text):
    row = spark.createDataFrame([(text,)], ["t"]).select(
        parse_priority("t"), parse_telemetry("t")["priority"], strict_priority_problem("t")).first()
    assert tuple(row) == (None, None, "unparseable")


def test_running_plans_do_not_churn_after_the_reporting_month(spark):
    day = dt.date
    subs = subs_df(spark, [("S-1", "C-1", 100, "active", day(2026, 1, 5), None),
                           ("S-2", "C-2", 50, "active", day(2026, 1, 5), day(2027, 3, 1)),
                           ("S-3", "C-3", 10, "active", day(2026, 9, 1), day(2027, 3, 1))])
    bounds = timeline.calendar_bounds(subs, AS_OF)
    moves = revenue.mrr_movements(subs, bounds, AS_OF).collect()
    assert max(r.metric_month for r in moves) == day(2026, 6, 1) and len(moves) == 6
    assert sum(r.churned_companies for r in moves) == 0
    cohorts = revenue.revenue_retention_by_cohort(subs, bounds, AS_OF).collect()
    assert {(r.cohort_month, r.net_retention) for r in cohorts} == {(day(2026, 1, 1), 1.0)} and len(cohorts) == 6

"""Models: value ranges, the hold-out rule, and an exact forecast on a line."""

import datetime as dt
from decimal import Decimal

from revload import jobs
from revload.models import forecast, priority
from tests.conftest import tel, tickets_df, utc


def test_churn_scores_are_probabilities(spark, data_dir):
    scores = jobs.cancellation_risk(spark, f"{data_dir}/sf0.01").collect()
    assert scores and all(0.0 <= r["cancel_probability"] <= 1.0 for r in scores)
    assert all(r["in_holdout"] == (r["company_id"][-1] in "05") for r in scores)
    assert {r["churned"] for r in scores} <= {0, 1}


def test_forecast_continues_a_straight_line(spark):
    # Made-up monthly loads growing by exactly 10 per month.
    rows = [("C1", "n", "Retail", dt.date(2026, m, 1), Decimal("1.00"), 0, Decimal(100 + 10 * m))
            for m in range(1, 7)]
    dense = spark.createDataFrame(rows, "company_id string, company_name string, industry string, "
                                        "metric_month date, mrr decimal(20,2), priority_tickets bigint, "
                                        "support_load_score decimal(23,2)")
    r = forecast.support_load_forecast(dense, dt.date(2026, 6, 15)).first()
    assert r["forecast_month"] == dt.date(2026, 7, 1)
    assert r["forecast_load"] == Decimal("170.00")
    assert abs(r["backtest_abs_error"]) < 1e-6
    assert r["last_month_load"] == Decimal("150.00") and r["history_months"] == 5


def test_forecast_ignores_the_running_month_and_keeps_missing_industries(spark):
    # Made-up loads: the running month would bend the line.
    rows = [(None, dt.date(2026, m, 1), Decimal(99999 if m == 6 else 50)) for m in range(1, 7)]
    dense = spark.createDataFrame(rows, "industry string, metric_month date, support_load_score decimal(23,2)")
    r = forecast.support_load_forecast(dense, dt.date(2026, 6, 15)).first()
    assert (r["industry"], r["forecast_load"]) == (None, Decimal("50.00"))


def test_cancellation_risk_beats_chance_on_held_out_companies(spark, data_dir):
    jobs.cancellation_risk(spark, f"{data_dir}/sf0.1")
    assert spark.table("models.cancellation_risk_quality").first()["holdout_auc"] >= 0.65


def _shares(spark, priorities):
    """company_high_share by ticket; all tickets belong to one made-up company."""
    rows = [(t, "C-1", utc(2026, 1, 5), 1, "open", tel(p)) for t, p in priorities.items()]
    return {r.ticket_id: (r.company_high_share, r.in_holdout) for r in priority.ticket_features(tickets_df(spark, rows)).collect()}


def test_priority_features_use_no_label_they_should_predict(spark):
    labels = {f"T-{i}": "Low" for i in range(60)}
    before = _shares(spark, labels)
    held = [t for t, (_, in_holdout) in before.items() if in_holdout]
    trained = next(t for t in labels if t not in held)
    assert held
    assert _shares(spark, labels | {t: "High" for t in held}) == before
    changed = _shares(spark, labels | {trained: "High"})
    assert changed[trained] == before[trained] and changed[held[0]] > before[held[0]]


def test_priority_features_keep_texts_of_any_script(spark):
    # Made-up browser names.
    rows = [(f"T-{i}", "C-1", utc(2026, 1, 5), 1, "open", '{"browser": "%s"}' % b) for i, b in enumerate(["Браузер  9", "Edge 12"])]
    assert {r.browser for r in priority.ticket_features(tickets_df(spark, rows)).collect()} == {"браузер 9", "edge 12"}


def test_segments_and_priorities_cover_their_inputs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    seg = jobs.company_segments(spark, folder)
    assert seg.count() == jobs.clean_companies(spark, folder).count()
    inferred = jobs.priority_inference(spark, folder).collect()
    assert all(r["inferred_priority"] in ("High", "Medium", "Low") for r in inferred)
    assert len(inferred) == jobs.quarantine_bad_telemetry(spark, folder).count()

"""Edge cases of the gold model, each on a few rows built here."""

import datetime as dt
from decimal import Decimal

from revload.operators import cleaning, revenue, support, timeline
from revload.plans import gold
from revload.operators import reports
from tests.conftest import AS_OF, companies_df, subs_df, tel, tickets_df, utc

D = dt.date


def _gold(spark, companies, subs, tickets, **kw):
    return gold.company_monthly_metrics(cleaning.clean_companies(companies), subs, tickets, AS_OF, **kw)


def _one_company(spark):
    return companies_df(spark, [("C1", "Acme", utc(2020, 1, 1), "Retail")])


def _sub_all_year(spark):
    return subs_df(spark, [("S1", "C1", 100, "active", D(2026, 1, 1), D(2026, 6, 30))])


def _high_tickets(spark, counts):
    """counts: {month: number of High tickets} for company C1."""
    rows, n = [], 0
    for month, k in counts.items():
        for _ in range(k):
            n += 1
            rows.append((f"T{n}", "C1", utc(2026, month, 10), 1, "solved", tel("High")))
    return tickets_df(spark, rows)


def _by_month(df):
    return {r["metric_month"].month: r for r in df.collect()}


def test_spike_threshold_is_strictly_over_200(spark):
    g = _by_month(_gold(spark, _one_company(spark), _sub_all_year(spark),
                        _high_tickets(spark, {1: 1, 2: 3, 3: 1, 4: 4})))
    assert g[2]["high_priority_mom_pct_spike"] == 200.0 and not g[2]["high_priority_mom_spike_flag"]
    assert g[4]["high_priority_mom_pct_spike"] == 300.0 and g[4]["high_priority_mom_spike_flag"]


def test_declines_removed_after_the_change_is_computed(spark):
    g = _by_month(_gold(spark, _one_company(spark), _sub_all_year(spark),
                        _high_tickets(spark, {1: 2, 2: 1, 3: 4})))
    assert 2 not in g
    assert g[3]["high_priority_mom_pct_spike"] == 300.0
    dense = _by_month(_gold(spark, _one_company(spark), _sub_all_year(spark),
                            _high_tickets(spark, {1: 2, 2: 1, 3: 4}), drop_declines=False))
    assert dense[2]["high_priority_mom_pct_spike"] == -50.0
    assert set(dense) == {1, 2, 3, 4, 5, 6}


def test_rise_from_zero(spark):
    args = (_one_company(spark), _sub_all_year(spark), _high_tickets(spark, {2: 5}))
    g = _by_month(_gold(spark, *args))
    assert g[2]["high_priority_mom_pct_spike"] == 0.0 and not g[2]["high_priority_mom_spike_flag"]
    doc = _by_month(gold.documented_company_monthly_metrics(
        cleaning.clean_companies(args[0]), args[1], args[2], AS_OF))
    assert doc[2]["high_priority_mom_spike_flag"] and doc[2]["high_priority_mom_pct_spike"] == 0.0
    assert not doc[1]["high_priority_mom_spike_flag"]


def test_first_month_with_tickets_is_never_flagged(spark):
    doc = _by_month(gold.documented_company_monthly_metrics(
        cleaning.clean_companies(_one_company(spark)), _sub_all_year(spark),
        _high_tickets(spark, {1: 3}), AS_OF))
    assert doc[1]["priority_tickets"] == 3 and not doc[1]["high_priority_mom_spike_flag"]


def test_missing_or_malformed_priority_counts_as_high(spark):
    # Made-up telemetry payloads: valid, malformed, missing key, wrong key case.
    payloads = [tel("Low"), '{"priority": "Hi', tel(None), '{"Priority": "High"}', None, "",
                tel("high"), tel(" High")]
    rows = [(f"T{i}", "C1", utc(2026, 3, 1), 0, "solved", p) for i, p in enumerate(payloads)]
    ind = {r["ticket_id"]: r["is_high"] for r in
           cleaning.high_priority_indicator(tickets_df(spark, rows)).collect()}
    assert [ind[f"T{i}"] for i in range(len(payloads))] == [0, 1, 1, 1, 1, 1, 1, 0]
    off = support.support_load_score(tickets_df(spark, rows), null_is_high=False).first()
    assert off["priority_tickets"] == 1


def test_single_quoted_json_parses_leniently(spark):
    rows = [("T1", "C1", utc(2026, 3, 1), 0, "solved", "{'browser': 'Edge', 'os': 'iOS', 'priority': 'Low'}")]
    r = cleaning.parse_ticket_telemetry(tickets_df(spark, rows)).first()
    assert (r["browser"], r["os"], r["priority"]) == ("Edge", "iOS", "Low")
    assert r["metric_month"] == dt.datetime(2026, 3, 1) or r["metric_month"].replace(tzinfo=None) == dt.datetime(2026, 3, 1)


def test_back_to_back_plans_sum_in_one_month(spark):
    subs = subs_df(spark, [("S1", "C1", 100, "cancelled", D(2026, 1, 1), D(2026, 3, 10)),
                           ("S2", "C1", 250, "active", D(2026, 3, 11), None)])
    m = {r["metric_month"].month: r["mrr"] for r in revenue.monthly_mrr(subs, AS_OF).collect()}
    assert m[3] == Decimal("350.00") and m[2] == Decimal("100.00") and m[6] == Decimal("250.00")
    g = _gold(spark, _one_company(spark), subs, _high_tickets(spark, {}))
    assert g.count() == 6


def test_cancelled_without_end_bills_through_as_of(spark):
    subs = subs_df(spark, [("S1", "C1", 10, "cancelled", D(2026, 4, 20), None)])
    months = sorted(r["metric_month"] for r in revenue.monthly_mrr(subs, AS_OF).collect())
    assert months == [D(2026, 4, 1), D(2026, 5, 1), D(2026, 6, 1)]
    only_active = revenue.monthly_mrr(subs, AS_OF, statuses=["active"]).count()
    assert only_active == 0


def test_null_start_and_inverted_spans_bill_nothing(spark):
    subs = subs_df(spark, [("S1", "C1", 10, "active", None, None),
                           ("S2", "C1", 10, "cancelled", D(2026, 5, 1), D(2026, 3, 1)),
                           ("S3", "C1", 10, "active", D(2026, 8, 1), None),
                           ("S4", "C1", None, "active", D(2026, 1, 1), D(2026, 1, 31))])
    assert revenue.monthly_mrr(subs, AS_OF).count() == 0
    cal = [r["months"] for r in timeline.month_calendar(subs, AS_OF).collect()]
    assert cal[0] == D(2026, 1, 1) and cal[-1] == D(2026, 6, 1)


def test_no_subscriptions_gives_empty_calendar_and_gold(spark):
    subs = subs_df(spark, [])
    assert timeline.month_calendar(subs, AS_OF).count() == 0
    assert _gold(spark, _one_company(spark), subs, _high_tickets(spark, {1: 1})).count() == 0


def test_end_after_as_of_extends_calendar(spark):
    subs = subs_df(spark, [("S1", "C1", 10, "active", D(2026, 5, 2), D(2026, 9, 3))])
    cal = [r["months"] for r in timeline.month_calendar(subs, AS_OF).collect()]
    assert cal == [D(2026, m, 1) for m in range(5, 10)]


def test_tickets_without_revenue_are_not_billable(spark):
    comps = companies_df(spark, [("C1", "Acme", utc(2020, 1, 1), "Retail"),
                                 ("C2", "Beta", utc(2020, 1, 1), "Media")])
    tick = tickets_df(spark, [("T1", "C2", utc(2026, 2, 3), 2, "solved", tel("Low"))])
    g = _gold(spark, comps, _sub_all_year(spark), tick)
    row = [r for r in g.collect() if r["company_id"] == "C2" and r["metric_month"].month == 2][0]
    assert row["mrr"] == 0 and row["support_load_score"] == Decimal("3.00")
    assert reports.toxic_score(g).where("company_id = 'C2'").count() == 0


def test_off_grid_tickets_vanish(spark):
    tick = tickets_df(spark, [("T1", "C1", utc(2025, 12, 31, 23, 59, 59), 5, "solved", tel("High")),
                              ("T2", "C9", utc(2026, 2, 3), 5, "solved", tel("High")),
                              ("T3", None, utc(2026, 2, 3), 5, "solved", tel("High")),
                              ("T4", "C1", None, 5, "solved", tel("High"))])
    g = _gold(spark, _one_company(spark), _sub_all_year(spark), tick, drop_declines=False)
    assert sum(r["priority_tickets"] for r in g.collect()) == 0


def test_open_ticket_with_null_hours_adds_one(spark):
    tick = tickets_df(spark, [("T1", "C1", utc(2026, 2, 3), None, "open", tel("Low")),
                              ("T2", "C1", utc(2026, 2, 4), -1.5, "solved", tel("Low"))])
    r = support.support_load_score(tick).first()
    assert r["support_load_score"] == Decimal("0.50")


def test_duplicate_company_survivor_is_fixed(spark):
    comps = companies_df(spark, [("C1", "Old", utc(2020, 1, 1), "Retail"),
                                 ("C1", "Zed", utc(2021, 1, 1), "Media"),
                                 ("C1", "Abe", utc(2021, 1, 1), "Media"),
                                 ("C1", "Abe", utc(2021, 1, 1), None),
                                 ("C1", "Nul", None, "Media"),
                                 ("C2", "X", None, None)])
    rows = {r["company_id"]: r for r in cleaning.clean_companies(comps).collect()}
    assert (rows["C1"]["company_name"], rows["C1"]["industry"]) == ("Abe", "Media")
    assert rows["C2"]["company_name"] == "X"


def test_top_k_ties_break_alphabetically(spark):
    exp = spark.createDataFrame([("b", Decimal("0.5")), ("a", Decimal("0.5")), (None, Decimal("0.5")),
                                 ("c", None), ("d", Decimal("0.1"))], "industry string, expense_ratio decimal(38,6)")
    top = [(r["rank_no"], r["industry"]) for r in reports.top_expensive_industries(exp, k=3).collect()]
    assert sorted(top) == [(1, "a"), (2, "b"), (3, None)]


def test_toxic_score_overflow_is_null(spark):
    g = spark.createDataFrame([("C1", "n", "i", D(2026, 1, 1), Decimal("0.01"), 0, Decimal("99999.00"), 0.0, False)],
                              "company_id string, company_name string, industry string, metric_month date, "
                              "mrr decimal(20,2), priority_tickets bigint, support_load_score decimal(23,2), "
                              "high_priority_mom_pct_spike double, high_priority_mom_spike_flag boolean")
    assert reports.toxic_score(g).first()["toxic_score"] is None


def test_toxic_flag_compares_exactly(spark):
    dense = spark.createDataFrame(
        [("C1", "n", "A", D(2026, 1, 1), Decimal("100.00"), 0, Decimal("30.00")),
         ("C2", "n", "B", D(2026, 1, 1), Decimal("100.00"), 0, Decimal("30.01")),
         ("C3", "n", "C", D(2026, 1, 1), Decimal("0.00"), 0, Decimal("1.00"))],
        "company_id string, company_name string, industry string, metric_month date, "
        "mrr decimal(20,2), priority_tickets bigint, support_load_score decimal(23,2)")
    flags = {r["industry"]: (r["is_toxic"], r["load_per_mrr"]) for r in reports.toxic_segment_flag(dense).collect()}
    assert flags["A"] == (False, Decimal("0.300000"))
    assert flags["B"][0] and flags["C"] == (True, None)


def test_mrr_bridge_adds_up(spark):
    subs = subs_df(spark, [("S1", "C1", 100, "active", D(2026, 1, 1), D(2026, 3, 31)),
                           ("S2", "C1", 50, "active", D(2026, 2, 1), None),
                           ("S3", "C2", 30, "active", D(2026, 2, 1), D(2026, 2, 28))])
    rows = {r["metric_month"].month: r for r in
            revenue.mrr_movements(subs, timeline.calendar_bounds(subs, AS_OF), AS_OF).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6}
    assert rows[1]["new_mrr"] == Decimal("100.00") and rows[1]["new_companies"] == 1
    assert (rows[2]["expansion_mrr"], rows[2]["new_mrr"]) == (Decimal("50.00"), Decimal("30.00"))
    assert (rows[3]["churned_mrr"], rows[3]["churned_companies"]) == (Decimal("30.00"), 1)
    assert rows[4]["contraction_mrr"] == Decimal("100.00") and rows[4]["ending_mrr"] == Decimal("50.00")
    for r in rows.values():
        assert r["ending_mrr"] == (r["starting_mrr"] + r["new_mrr"] + r["expansion_mrr"]
                                   - r["contraction_mrr"] - r["churned_mrr"])


def test_cohort_retention_counts_churn_and_expansion(spark):
    subs = subs_df(spark, [("S1", "A", 100, "active", D(2026, 1, 1), None),
                           ("S2", "A", 50, "active", D(2026, 3, 1), None),
                           ("S3", "B", 50, "cancelled", D(2026, 1, 5), D(2026, 1, 31)),
                           ("S4", "C", 0, "active", D(2026, 1, 1), D(2026, 1, 31)),
                           ("S5", "C", 40, "active", D(2026, 2, 1), D(2026, 2, 28))])
    rows = {(r["cohort_month"].month, r["months_since"]): r for r in
            revenue.revenue_retention_by_cohort(subs, timeline.calendar_bounds(subs, AS_OF), AS_OF).collect()}
    jan = [rows[(1, k)] for k in range(6)]
    assert jan[0]["starting_mrr"] == Decimal("150.00") and jan[0]["cohort_companies"] == 2
    assert [r["mrr"] for r in jan[:3]] == [Decimal("150.00"), Decimal("100.00"), Decimal("150.00")]
    assert abs(jan[1]["net_retention"] - 2 / 3) < 1e-12 and jan[1]["paying_companies"] == 1
    assert rows[(2, 0)]["starting_mrr"] == Decimal("40.00") and rows[(2, 1)]["net_retention"] == 0.0


def test_industry_retention_uses_reached_cohorts_only(spark):
    comps = companies_df(spark, [("A", "a", utc(2020, 1, 1), "Retail"), ("B", "b", utc(2020, 1, 1), "Retail"),
                                 ("C", "c", utc(2020, 1, 1), "Media")])
    subs = subs_df(spark, [("S1", "A", 100, "active", D(2025, 1, 1), None),
                           ("S2", "A", 20, "active", D(2025, 6, 1), None),
                           ("S3", "B", 50, "cancelled", D(2025, 2, 1), D(2025, 8, 31)),
                           ("S4", "C", 70, "active", D(2025, 9, 1), None)])
    rows = {r["industry"]: r for r in
            revenue.industry_revenue_retention(subs, cleaning.clean_companies(comps), AS_OF).collect()}
    assert set(rows) == {"Retail"}  # C's twelfth month (2026-09) is after the as_of month
    r = rows["Retail"]
    assert (r["cohort_companies"], r["starting_mrr"], r["retained_mrr"]) == (2, Decimal("150.00"), Decimal("120.00"))
    assert abs(r["net_retention"] - 0.8) < 1e-12

"""Physical plans: no Python in the hot path, no cartesian products, pushdown."""

from revload import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_has_no_python_or_nested_loop(spark, data_dir):
    from revload.operators import cleaning
    from revload.plans import gold
    from revload.sources import tables
    folder = f"{data_dir}/sf0.001"
    df = gold.company_monthly_metrics(cleaning.clean_companies(tables.raw_companies(spark, folder)),
                                      tables.raw_subscriptions(spark, folder),
                                      tables.raw_support_tickets(spark, folder), "2026-06-15")
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "Generate" in plan


def test_scans_are_pruned(spark, data_dir):
    plan = _plan(jobs.monthly_mrr(spark, f"{data_dir}/sf0.001"))
    assert "plan_name" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_windows_are_partitioned(spark, data_dir):
    """Every window operator of a per-company computation has partition keys."""
    import re
    from revload.operators import cleaning
    from revload.sources import tables
    folder = f"{data_dir}/sf0.001"
    frames = [jobs.rolling_support_load(spark, folder), jobs.subscription_tenure_periods(spark, folder),
              cleaning.clean_companies(tables.raw_companies(spark, folder))]
    for df in frames:
        plan = _plan(df)
        windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
        assert windows and all(keys.strip() for keys in windows)


def test_monthly_revenue_is_never_broadcast(spark, data_dir):
    """Its size is guessed from the subscriptions, which are many times smaller."""
    assert "BroadcastHashJoin" not in _plan(jobs.industry_revenue_retention(spark, f"{data_dir}/sf0.001"))


def test_plan_months_are_never_broadcast(spark):
    from revload.operators.reports import support_cost_per_plan
    dense = spark.range(1).selectExpr("string(id) company_id", "current_date() metric_month", "1.00BD mrr", "1.00BD support_load_score")
    covered = spark.range(1).selectExpr("string(id) company_id", "current_date() metric_month", "'Team' plan_name", "1.00BD monthly_amount")
    assert "BroadcastHashJoin" not in _plan(support_cost_per_plan(dense, covered))

"""The command-line runner stores a job's result."""

from revload.__main__ import available_jobs, main


def test_runner_lists_and_runs_jobs(spark, data_dir, tmp_path):
    jobs = available_jobs()
    assert "company_monthly_metrics" in jobs and "as_of" not in jobs
    out = str(tmp_path / "top")
    assert main(["top_expensive_industries", f"{data_dir}/sf0.001", out, "--as-of", "2026-06-15"]) == 0
    rows = spark.read.parquet(out).orderBy("rank_no").collect()
    assert [r["rank_no"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 5

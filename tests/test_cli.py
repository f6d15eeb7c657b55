"""The command-line runner."""

import os
import tempfile

from tillbook.__main__ import available, main


def test_lists_only_jobs_that_need_just_a_data_folder():
    names = available()
    assert "daily_summary" in names and "kpi_display" in names
    assert "accept_attendance" not in names


def test_runs_a_job_into_a_parquet_folder(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["run", "low_stock_count", "--data", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1

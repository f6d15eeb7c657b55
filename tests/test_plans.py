"""Physical plans: no Python UDFs, pushed-down filters, pruned columns, bounded
per-key work for top-k, and joins without keys only against one-row inputs."""

import re

import pytest

from tillbook.plans import jobs

JOBS = [n for n in dir(jobs) if n.endswith("_job") and n not in {
    "daily_close_job", "backfill_daily_summaries_job", "number_documents_job",
    "stream_daily_close_job", "stream_low_stock_alerts_job", "bulk_attendance_job",
    "accept_attendance_job", "tax_templates_job", "ensure_master_rows_job",
    "onboard_items_job", "opening_stock_job", "shop_setup_job", "ingest_sources_job",
    "validate_records_job", "health_reports_job", "kpi_long_job", "report_lookup_job"}]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_in_plan(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", text)


def joins_without_keys(plan) -> list:
    """Logical joins that no equality can drive, so that Spark compares every two rows."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    found = [join for child in children for join in joins_without_keys(child)]
    if plan.nodeName() == "Join" and "=" not in re.sub("[<>]=", "", plan.condition().toString()):
        found.append(plan)
    return found


@pytest.mark.parametrize("name", JOBS)
def test_joins_without_keys_only_against_one_row_inputs(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan()
    for join in joins_without_keys(plan):
        rows = [side.maxRows() for side in (join.left(), join.right())]
        assert any(r.isDefined() and r.get() <= 1 for r in rows), join.toString()


def test_ingested_copies_are_read_without_removing_repeats(spark, small_dir, tmp_path):
    folder = str(tmp_path / "clean")
    jobs.ingest_sources_job(spark, small_dir, folder)
    raw, clean = (jobs.sales_lines_job(spark, path) for path in (small_dir, folder))
    assert "Aggregate" in plan_text(raw)
    assert "Aggregate" not in plan_text(clean)
    assert clean.exceptAll(raw).isEmpty() and raw.exceptAll(clean).isEmpty()


def test_dashboard_filters_invoices_in_the_scan(spark, small_dir):
    text = plan_text(jobs.dashboard_job(spark, small_dir))
    scans = [line for line in text.splitlines() if "FileScan" in line and "sales_invoices.parquet" in line]
    assert scans and all("posting_date" in line.split("PushedFilters")[1] for line in scans)


def test_recent_invoices_limit_rows_per_customer_before_the_shuffle(spark, small_dir):
    df = jobs.recent_invoices_job(spark, small_dir)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_daily_close_pushes_the_date_and_prunes_columns(spark, small_dir):
    from tillbook.operators import sales
    from tillbook.sources import Tables
    t = Tables(spark, small_dir)
    import datetime as dt
    df = sales.daily_summary(t.companies, t.customers, t.sales_invoices, t.sales_invoice_items,
                             dt.date(2025, 7, 7), dt.date(2025, 7, 7))
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "sales_invoices.parquet" in line]
    assert scans and all("posting_date" in s and "GreaterThanOrEqual" in s for s in scans)
    assert all("remarks" not in s and "taxes" not in s for s in scans)


def test_a_long_backfill_holds_its_lines_in_no_hash_table(spark, small_dir):
    from tillbook.operators import sales
    from tillbook.sources import Tables
    t = Tables(spark, small_dir)
    df = sales.daily_summary(t.companies, t.customers, t.sales_invoices, t.sales_invoice_items,
                             jobs.BACKFILL_FROM, jobs.BACKFILL_TO)
    assert not re.search(r"HashAggregate\(keys=\[[^]]*parent#", plan_text(df))


def test_ingest_removes_copies_in_the_shuffle_that_orders_them(spark, small_dir, monkeypatch):
    from pyspark.sql import DataFrameWriter
    plans, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        plans[path.rsplit("/", 1)[-1]] = plan_text(self._df)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    jobs.ingest_sources_job(spark, small_dir)
    for name in ("sales_invoices", "sales_invoice_items"):
        plan = plans[f"{name}.parquet"]
        assert plan.count("Exchange rangepartitioning") == 1
        assert "Exchange hashpartitioning(name#" not in plan

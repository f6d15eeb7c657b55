"""Stored jobs: first write wins, reruns add nothing, series names continue."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tillbook.operators import sales
from tillbook.plans import jobs
from tillbook.plans.stores import DailySummaryStore
from tests.builders import DAY, company, invoice, tables


def fresh_dir(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_daily_close_rerun_adds_nothing(spark, mid_dir):
    store = os.path.join(fresh_dir("close-"), "daily_summaries")
    first = jobs.daily_close_job(spark, mid_dir, store=store).collect()
    assert first and {r["date"] for r in first} == {dt.date(2025, 7, 7)}
    assert jobs.daily_close_job(spark, mid_dir, store=store).count() == 0
    assert spark.read.parquet(store).count() == len(first)


def test_backfill_over_an_overlapping_range_appends_only_missing_days(spark, mid_dir):
    store = os.path.join(fresh_dir("backfill-"), "daily_summaries")
    a = jobs.backfill_daily_summaries_job(spark, mid_dir, dt.date(2024, 1, 1),
                                          dt.date(2024, 1, 31), store=store).count()
    b = jobs.backfill_daily_summaries_job(spark, mid_dir, dt.date(2024, 1, 15),
                                          dt.date(2024, 2, 29), store=store).count()
    whole = jobs.daily_summary_job(spark, mid_dir).where(
        F.col("date").between(dt.date(2024, 1, 1), dt.date(2024, 2, 29))).count()
    assert a + b == whole == spark.read.parquet(store).count()


def test_stored_rows_are_never_rewritten(spark):
    store = DailySummaryStore(spark, os.path.join(fresh_dir("first-"), "daily_summaries"))
    t = tables(spark, companies=[company("S", "S")], sales_invoices=[invoice("A", "S", 100)])
    store.append_new(sales.daily_summary(t.companies, t.customers, t.sales_invoices,
                                         t.sales_invoice_items))
    # A back-dated invoice entered after the day was stored.
    late = tables(spark, companies=[company("S", "S")],
                  sales_invoices=[invoice("A", "S", 100), invoice("B", "S", 50)])
    assert store.append_new(sales.daily_summary(
        late.companies, late.customers, late.sales_invoices, late.sales_invoice_items)).count() == 0
    row = store.read().first()
    assert float(row["total_sales"]) == 100.0


def test_series_names_continue_after_stored_counters(spark):
    store = DailySummaryStore(spark, os.path.join(fresh_dir("series-"), "daily_summaries"))
    first = tables(spark, companies=[company("B", "B"), company("D", "D")],
                   sales_invoices=[invoice("1", "B", 1), invoice("2", "D", 1)])
    made = store.append_new(sales.daily_summary(first.companies, first.customers,
                                                 first.sales_invoices,
                                                 first.sales_invoice_items)).collect()
    assert sorted(r["name"] for r in made) == ["GDS-2025-07-07-0001", "GDS-2025-07-07-0002"]
    more = tables(spark, companies=[company("A", "A"), company("B", "B"), company("D", "D")],
                  sales_invoices=[invoice("1", "B", 1), invoice("2", "D", 1),
                                  invoice("3", "A", 1)])
    added = store.append_new(sales.daily_summary(more.companies, more.customers,
                                                 more.sales_invoices,
                                                 more.sales_invoice_items)).collect()
    assert [(r["company"], r["name"]) for r in added] == [("A", "GDS-2025-07-07-0003")]


def test_number_documents_are_unique_and_ordered_by_company(spark, mid_dir):
    rows = jobs.number_documents_job(
        spark, mid_dir, store=os.path.join(fresh_dir("numbers-"), "daily_summaries")).collect()
    assert len({r["name"] for r in rows}) == len(rows)
    by_date = {}
    for r in rows:
        by_date.setdefault(r["date"], []).append((r["name"], r["company"]))
    for day, named in by_date.items():
        named.sort()
        assert [c for _, c in named] == sorted(c for _, c in named)
        assert named[0][0] == f"GDS-{day.isoformat()}-0001"


def test_bulk_attendance_rerun_creates_nothing(spark, mid_dir):
    store = os.path.join(fresh_dir("attendance-"), "attendance")
    first = jobs.bulk_attendance_job(spark, mid_dir, store=store).count()
    assert first > 0
    assert jobs.bulk_attendance_job(spark, mid_dir, store=store).count() == 0


def test_shop_setup_rerun_writes_nothing_new(spark, mid_dir):
    folder = fresh_dir("setup-")
    first = {r["company"]: r for r in jobs.shop_setup_job(spark, mid_dir, store=folder).collect()}
    second = {r["company"]: r for r in jobs.shop_setup_job(spark, mid_dir, store=folder).collect()}
    assert first.keys() == second.keys()
    assert {c: r["tax_template"] for c, r in first.items()} == \
        {c: r["tax_template"] for c, r in second.items()}
    assert sum(r["items_created"] for r in first.values()) > 0
    assert sum(r["items_created"] + r["prices_created"] + r["stock_entries_created"]
               for r in second.values()) == 0
    assert jobs.ensure_master_rows_job(spark, mid_dir, store=folder).count() == 0
    assert jobs.tax_templates_job(spark, mid_dir, store=folder).count() == 0


def test_ingest_keeps_one_row_per_invoice(spark, small_dir):
    counts = {r["table_name"]: r for r in jobs.ingest_sources_job(
        spark, small_dir, out_dir=fresh_dir("ingest-")).collect()}
    assert len(counts) == 12
    inv = counts["sales_invoices"]
    assert inv["row_count"] == inv["distinct_first_column"]
    raw = spark.read.parquet(os.path.join(small_dir, "sales_invoices.parquet"))
    assert inv["row_count"] == raw.select("name").distinct().count()


def test_validation_rows_are_stored_not_raised(spark, mid_dir):
    store = os.path.join(fresh_dir("rejects-"), "rejects")
    rows = jobs.validate_records_job(spark, mid_dir, store=store).collect()
    assert rows and spark.read.parquet(store).count() == len(rows)
    assert {r["severity"] for r in rows} <= {"error", "warning"}


def test_day_constant_is_a_business_day():
    assert DAY.isoformat() == "2025-07-07"


def test_json_seed_files_read_with_the_declared_schema(spark):
    folder = fresh_dir("seeds-")
    with open(os.path.join(folder, "customers.json"), "w", encoding="utf-8") as f:
        f.write('{"name": "Walk-in Customer", "customer_name": "Walk-in Customer", '
                '"customer_group": "Individual", "territory": "All Territories", '
                '"disabled": false, "creation": "2024-01-01T00:00:00Z"}\n')
    from tillbook.sources import read_table
    row = read_table(spark, folder, "customers", "json").first()
    assert row["name"] == "Walk-in Customer" and row["disabled"] is False
    assert row["creation"] == dt.datetime(2024, 1, 1)


def test_scan_table_pushes_fields_filter_order_and_limit(spark, small_dir):
    from tillbook.sources import scan_table
    df = scan_table(spark, small_dir, "employees", fields=["name", "company"],
                    where="status = 'Active'", order_by=["name"], limit=3)
    rows = df.collect()
    assert len(rows) <= 3 and [r["name"] for r in rows] == sorted(r["name"] for r in rows)
    assert df.columns == ["name", "company"]


def test_ingest_fails_on_a_type_that_differs_from_the_schema(spark, small_dir):
    import pytest
    from tillbook.sources import ingest_sources
    folder = fresh_dir("drift-")
    raw = spark.read.parquet(os.path.join(small_dir, "employees.parquet"))
    # Made-up drift: the joining date arrives as text.
    raw.withColumn("date_of_joining", F.col("date_of_joining").cast("string")).write.parquet(
        os.path.join(folder, "employees.parquet"))
    with pytest.raises(Exception):
        ingest_sources(spark, folder, fresh_dir("drift-out-"), tables=("employees",)).collect()


def test_jobs_read_the_ingested_copy_like_the_exports(spark, mid_dir):
    out = fresh_dir("ingested-")
    jobs.ingest_sources_job(spark, mid_dir, out_dir=out).collect()
    for job in (jobs.daily_summary_job, jobs.dashboard_job, jobs.customer_report_job):
        raw = sorted(tuple(r) for r in job(spark, mid_dir).collect())
        clean = sorted(tuple(r) for r in job(spark, out).collect())
        assert raw == clean
    close_raw = jobs.daily_close_job(spark, mid_dir, store=os.path.join(fresh_dir("c1-"), "s"))
    close_clean = jobs.daily_close_job(spark, out, store=os.path.join(fresh_dir("c2-"), "s"))
    assert sorted(tuple(r) for r in close_raw.collect()) == \
        sorted(tuple(r) for r in close_clean.collect())


def test_one_day_close_reads_one_month_of_ingested_lines(spark, mid_dir):
    from tillbook.operators import sales
    from tillbook.sources import Tables
    out = fresh_dir("ingested-")
    jobs.ingest_sources_job(spark, mid_dir, out_dir=out).collect()
    t = Tables(spark, out)
    day = dt.date(2025, 7, 7)
    df = sales.daily_summary(t.companies, t.customers, t.sales_invoices, t.sales_invoice_items,
                             day, day)
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [ln for ln in text.splitlines()
             if "sales_invoice_items.parquet" in ln and "FileScan" in ln]
    assert scans and all("invoice_month" in ln.split("PartitionFilters")[1].split("]")[0]
                         for ln in scans)


def test_ingesting_an_ingested_folder_keeps_the_counts(spark, small_dir):
    first = fresh_dir("ingest-a-")
    a = {r["table_name"]: tuple(r) for r in jobs.ingest_sources_job(
        spark, small_dir, out_dir=first).collect()}
    b = {r["table_name"]: tuple(r) for r in jobs.ingest_sources_job(
        spark, first, out_dir=fresh_dir("ingest-b-")).collect()}
    assert a == b

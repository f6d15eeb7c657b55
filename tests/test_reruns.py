"""Stored jobs run twice into one store, and the answers for one company."""

import os
import tempfile

from pyspark.sql import functions as F

from tillbook.operators import customers, reports
from tillbook.plans import jobs
from tillbook.plans.stores import AppendStore


def test_reports_get_new_names_and_are_read_from_the_store(spark, small_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="reports-"), "health_reports")
    first = jobs.health_reports_job(spark, small_dir, store=store)
    name = first.first()["name"]
    jobs.health_reports_job(spark, small_dir, store=store)
    stored = AppendStore(spark, store, ("name",)).read()
    assert stored.count() == stored.select("name").distinct().count() == 2 * first.count()
    assert jobs.report_lookup_job(spark, small_dir, name, store).count() == 1
    assert AppendStore(spark, store, ("name",)).read().count() == 2 * first.count()


def test_rejects_and_refused_requests_are_stored_once(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="reruns-")
    rejects = os.path.join(folder, "rejects")
    assert jobs.validate_records_job(spark, small_dir, rejects).count() > 0
    assert jobs.validate_records_job(spark, small_dir, rejects).count() == 0
    staff = spark.read.parquet(os.path.join(small_dir, "employees.parquet")).orderBy("name").first()["name"]
    # Requests made up for the test, on a day that no attendance row has.
    ask = [("R1", staff, "Present"), ("R2", "nobody", "Present")]
    again = [("R3", staff, "Absent"), ("R2", "nobody", "Present")]
    written = []
    for rows in (ask, again):
        requests = spark.createDataFrame(rows, "request_id string, employee string, status string").withColumn(
            "attendance_date", F.lit("2030-01-01").cast("date"))
        written.append(jobs.accept_attendance_job(spark, small_dir, requests, folder).count())
    refused = AppendStore(spark, os.path.join(folder, "refused_requests"), ("request_id",)).read()
    assert written == [1, 0]
    assert {(r.request_id, r.refusal) for r in refused.collect()} == {("R2", "unknown employee"), ("R3", "already marked")}


def test_seeded_customer_is_complete(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="seeds-")
    missing = spark.createDataFrame([("customer", "Walk-in Customer")], "dimension string, name string")
    jobs._append_master_rows(spark, folder, missing)
    row = AppendStore(spark, os.path.join(folder, "customer_seeds"), ("name",)).read().first()
    assert (row.customer_name, row.customer_group, row.territory) == ("Walk-in Customer", "Individual", "All Territories")


def test_customers_of_other_companies_stay_with_zeros(spark, small_dir):
    people = spark.read.parquet(os.path.join(small_dir, "customers.parquet"))
    invoices = spark.read.parquet(os.path.join(small_dir, "sales_invoices.parquet"))
    shop = invoices.where("docstatus = 1 and customer is not null").first()["company"]
    found = {r.customer: r.total_invoices for r in customers.customer_report(people, invoices, shop).collect()}
    assert len(found) == people.where("not disabled").count() and 0 in found.values()
    own = {r.customer: r.n for r in invoices.where((F.col("company") == shop) & (F.col("docstatus") == 1)).groupBy("customer").agg(
        F.countDistinct("name").alias("n")).collect()}
    assert all(n == own.get(c, 0) for c, n in found.items())


def test_one_bad_override_keeps_the_others(spark, small_dir):
    from tillbook.operators import snapshots
    tables = jobs._tables(spark, small_dir)
    rows = snapshots.snapshot_structs(tables, jobs._months(tables))
    text = '{"financial": {"Revenue": "abc", "COGS": 7}}'
    given = rows.select(*reports.PERIOD_KEYS, F.lit(text).alias("overrides"))
    row = reports.with_overrides(rows, given).join(rows.select(*reports.PERIOD_KEYS, F.col("financial.Revenue").alias("before")),
                                                  list(reports.PERIOD_KEYS)).first()
    assert row.financial.COGS == 7 and row.financial.Revenue == float(row.before)
    assert row.valid and row.ignored == ["financial.Revenue"]

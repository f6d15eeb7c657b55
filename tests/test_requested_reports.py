"""Reports for any requested period: corrections by type, failures, numbering and reruns."""

import datetime as dt
import json
import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from tillbook.operators import kpis, reports
from tillbook.plans import jobs
from tillbook.plans.stores import AppendStore, numbered
from tests.builders import company, invoice, tables

JULY = (dt.date(2025, 7, 1), dt.date(2025, 7, 31))

# Correction texts made up for the test: what they leave in Revenue and COGS, what is ignored, why they fail.
TEXTS = {
    None: (100.0, 0.0, [], None),
    "": (100.0, 0.0, [], None),
    '{"financial": {"Revenue": 7, "COGS": 2.5}, "notes": [1]}': (7.0, 2.5, [], None),
    '{"financial": {"Revenue": "7", "COGS": true}}': (100.0, 0.0, ["financial.Revenue", "financial.COGS"], None),
    '{"financial": {"Revenue": null, "revenue": 5}}': (0.0, 0.0, ["financial.revenue"], None),
    '{"financial": {"Revenue": 1e999, "COGS": [3]}}': (100.0, 0.0, ["financial.Revenue", "financial.COGS"], None),
    '{"Financial": {"Revenue": 1}}': (100.0, 0.0, [], None),
    '{"financial": {}}': (100.0, 0.0, [], None),
    '{"financial": null}': (None, None, [], "financial overrides are not an object"),
    '{"marketing": {"arpu": 1}, "operating": 3}': (None, None, [], "operating overrides are not an object"),
    '{"financial": {"Revenue": 7}': (None, None, None, "overrides are not a JSON object"),
    '{} {}': (None, None, None, "overrides are not a JSON object"),
    '{}, {}': (None, None, None, "overrides are not a JSON object"),
    "[1]": (None, None, None, "overrides are not a JSON object"),
    "null": (None, None, None, "overrides are not a JSON object"),
    " ": (None, None, None, "overrides are not a JSON object"),
}


def test_corrections_count_by_their_type(spark):
    t = tables(spark, companies=[company("S", "S")], sales_invoices=[invoice("A", "S", 100)])
    asked = [(str(i), "S", *JULY, text) for i, text in enumerate(TEXTS)] + [("X", "Nobody", *JULY, None), ("R", "S", *JULY[::-1], None)]
    requests = spark.createDataFrame(asked, "request string, company string, from_date date, to_date date, overrides string")
    found = {r["request"]: r for r in reports.requested_reports(requests, t).collect()}
    assert len(found) == len(asked)
    for i, (text, (revenue, cost, ignored, problem)) in enumerate(TEXTS.items()):
        row = found[str(i)]
        assert row["error_log"] == problem and row["report_status"] == ("Error" if problem else "Complete"), text
        if problem:
            assert all(row[m] is None for m in reports.KPI_COLUMNS), text
        else:
            snapshot = json.loads(row["financial_snapshot"])
            assert (snapshot["Revenue"], snapshot["COGS"], sorted(row["ignored_overrides"])) == (revenue, cost, sorted(ignored)), text
            assert row["Status"] is not None and json.loads(row["financial_kpis"]).keys()
    assert found["X"]["error_log"] == "unknown company" and found["X"]["Current_Ratio"] is None
    backwards = json.loads(found["R"]["financial_snapshot"])
    assert backwards["Revenue"] == 0 and found["R"]["report_status"] == "Complete"
    assert json.loads(found["R"]["marketing_snapshot"])["customers_end"] == 0


def test_requests_are_stored_once_and_names_continue(spark, small_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="requested-"), "requested_reports")
    first = jobs.requested_reports_job(spark, small_dir, store=store).collect()
    again = jobs.requested_reports_job(spark, small_dir, store=store).collect()
    stored = AppendStore(spark, store, ("request",)).read()
    rows = stored.collect()
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(rows) == len(first) > 0
    years = {}
    for r in sorted(rows, key=lambda r: (r["company"], r["from_date"], r["to_date"], r["request"])):
        years.setdefault(r["from_date"].year, []).append(r["name"])
    assert all(names == [f"PC-{year}-{i:05d}" for i in range(1, len(names) + 1)] for year, names in years.items())
    assert all(r["run_duration"] >= 0 for r in rows)


def test_requested_periods_hold_the_revenue_of_their_days(spark, mid_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="requested-"), "requested_reports")
    assert jobs.requested_reports_job(spark, mid_dir, store=store).count() > 0
    rows = duckdb.sql(f"""
        SELECT r.name, coalesce((SELECT sum(i.net_total) FROM (SELECT DISTINCT name, company, posting_date, net_total
                       FROM '{mid_dir}/sales_invoices.parquet' WHERE docstatus = 1) i
                       WHERE i.company = r.company AND i.posting_date BETWEEN r.from_date AND r.to_date), 0)
        FROM '{mid_dir}/report_requests.parquet' r WHERE coalesce(r.overrides, '') = ''""").fetchall()
    stored = {r["request"]: json.loads(r["financial_snapshot"])["Revenue"]
              for r in AppendStore(spark, store, ("request",)).read().where("report_status = 'Complete'").collect()}
    assert rows and all(abs(stored[name] - float(total)) < 1e-6 for name, total in rows)


def test_whole_months_have_the_kpis_of_the_monthly_jobs(spark, mid_dir):
    months = jobs._months(jobs._tables(spark, mid_dir)).where("from_date = date'2025-03-01'")
    requests = months.select(F.concat("company", F.lit("!")).alias("request"), "*", F.lit(None).cast("string").alias("overrides"))
    t = jobs._tables(spark, mid_dir)
    found = {r["company"]: r for r in reports.requested_reports(requests, t).collect()}
    for domain, job in (("financial", jobs.financial_kpis_job), ("operating", jobs.operating_kpis_job)):
        for r in job(spark, mid_dir).where("from_date = date'2025-03-01'").collect():
            assert [found[r["company"]][m] for m in kpis.metrics(domain)] == [r[m] for m in kpis.metrics(domain)]


def test_numbers_run_on_over_tasks(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id") % 3).alias("year"), (F.col("id") * 7919 % 5000).alias("key"))
    out = numbered(rows.repartition(7), "year", ("key",))
    found = {}
    for r in sorted(out.collect(), key=lambda r: (r["year"], r["key"])):
        found.setdefault(r["year"], []).append(r["number"])
    assert all(numbers == list(range(1, len(numbers) + 1)) for numbers in found.values())
    assert sum(map(len, found.values())) == 5000
    assert numbered(rows.limit(0), "year", ("key",)).count() == 0


def test_no_requests(spark, monkeypatch):
    t = tables(spark, companies=[company("S", "S")])
    monkeypatch.setattr(jobs, "_tables", lambda *_: t)
    assert jobs.requested_reports_job(spark, "").count() == 0

"""Month-end checks of the daily close, attendance sheets and completed briefings."""

import datetime as dt
import os
import tempfile

import pytest

from tillbook.operators import reports, workforce
from tillbook.plans import jobs
from tillbook.plans.stores import DailySummaryStore, PublishedStore
from tests.builders import DAY, company, invoice, table

LATE = dt.datetime(2025, 7, 9, tzinfo=dt.timezone.utc)


def export(spark, invoices):
    folder = tempfile.mkdtemp(prefix="month-")
    for name, rows in {"companies": [company("S", "S"), company("G", "G", True)], "customers": [], "sales_invoice_items": [],
                       "sales_invoices": invoices}.items():
        table(spark, name, rows).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rolled(spark, invoices, store):
    rows = jobs.monthly_close_rollup_job(spark, export(spark, invoices), store).collect()
    return {r["company"]: (r["closed_days"], int(r["total_sales"]), r["total_invoices"], int(r["missing_sales"]), r["missing_invoices"], r["matches"]) for r in rows}


def test_late_and_cancelled_invoices_are_found_one_by_one(spark):
    store = tempfile.mkdtemp(prefix="rollup-")
    first = [invoice("A", "S", 10), invoice("A", "S", 10), invoice("B", "S", 5), invoice("L", "S", 7, created=LATE), invoice("X", "G", 9)]
    assert rolled(spark, first, store) == {"S": (1, 15, 2, 7, 1, False)}
    assert rolled(spark, first, store) == {"S": (1, 15, 2, 7, 1, False)}  # a rerun doubles nothing
    # B is cancelled later and C, of the same amount, arrives for the day that is already stored.
    changed = [invoice("A", "S", 10), invoice("B", "S", 5, docstatus=2), invoice("C", "S", 5)]
    assert rolled(spark, changed, store) == {"S": (1, 15, 2, 0, 1, False)}
    assert PublishedStore(spark, os.path.join(store, "rollup")).latest("mismatches").count() == 1


def test_a_run_that_stops_before_its_days_are_stored_counts_no_invoice(spark, monkeypatch):
    store = tempfile.mkdtemp(prefix="rollup-")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(DailySummaryStore, "append_new", stop)
        rolled(spark, [invoice("A", "S", 10)], store)
    assert rolled(spark, [invoice("A", "S", 10), invoice("B", "S", 5)], store) == {"S": (1, 15, 2, 0, 0, True)}


def test_only_late_invoices(spark):
    assert rolled(spark, [invoice("L", "S", 7, created=LATE)], None) == {"S": (0, 0, 0, 7, 1, False)}


def test_one_mark_per_day_on_the_sheet(spark):
    def mark(name, status, minute, employee="E", docstatus=1, late=False, day=DAY):
        return {"name": name, "employee": employee, "attendance_date": day, "status": status, "docstatus": docstatus,
                "late_entry": late, "creation": dt.datetime(2025, 7, 7, 9, minute, tzinfo=dt.timezone.utc), "company": "Other"}

    marks = [mark("1", "Present", 0), mark("2", "Absent", 5, late=True), mark("3", "Half Day", 5), mark("4", "Present", 9, docstatus=0),
             mark("5", "present", 0, day=dt.date(2025, 7, 1)), mark("6", "On Leave", 0, day=dt.date(2025, 6, 30)), mark("7", "Present", 0, "Gone")]
    staff = table(spark, "employees", [{"name": "E", "employee_name": "Abebe", "company": "S", "status": "Left"}])
    rows = {(r["employee"], r["month"].month): r for r in workforce.attendance_sheet(table(spark, "attendance", marks), staff).collect()}
    july = rows["E", 7]
    assert (july["half_day"], july["absent"], july["present"], july["late"], july["marked"], july["company"]) == (1, 0, 0, 0, 2, "S")
    assert rows["E", 6]["on_leave"] == 1 and (rows["Gone", 7]["employee_name"], rows["Gone", 7]["present"]) == (None, 1)


def test_latest_text_per_adviser_even_if_null(spark):
    # Adviser texts made up for the test.
    june, at = dt.date(2025, 6, 1), [dt.datetime(2025, 7, i, tzinfo=dt.timezone.utc) for i in (1, 2, 3)]

    def text(name, role, body, when, owner="S"):
        return {"name": name, "company": owner, "from_date": june, "role": role, "body": body, "creation": when}

    texts = [text("1", "CFO", "old", at[0]), text("2", "CFO", None, at[1]), text("3", "CMO", " kept ", at[1]), text("4", "CMO", "smaller name", at[1]),
             text("5", "Market", "  brief \n", at[0]), text("6", "cfo", "other case", at[2]), text("7", "Market", " ", at[0], "T")]
    texts[3]["name"] = "29"
    inputs = spark.createDataFrame([(c, june, june, r, "{}") for c in "STU" for r in ("CFO", "Consultant")],
                                   "company string, from_date date, to_date date, role string, payload string")
    rows = {(r["company"], r["role"]): tuple(r)[5:] for r in reports.complete_briefings(inputs, table(spark, "adviser_texts", texts)).collect()}
    assert rows["S", "Consultant"] == ("brief", "No response.", " kept ", "No response.")
    assert rows["S", "CFO"] == ("brief", None, None, None)
    assert rows["T", "CFO"][0] == rows["U", "CFO"][0] == "No market intelligence gathered."
    assert rows["U", "Consultant"][1:] == ("No response.",) * 3


def test_payloads_stay_as_they_are(spark, small_dir):
    keys = ["company", "from_date", "to_date", "role", "payload"]
    plain = {tuple(r) for r in jobs.briefing_inputs_job(spark, small_dir).select(*keys).collect()}
    assert {tuple(r) for r in jobs.complete_briefings_job(spark, small_dir).select(*keys).collect()} == plain


def test_typed_attendance_is_recorded_once(spark, small_dir):
    store = tempfile.mkdtemp(prefix="typed-")
    first = {r["request"]: tuple(r) for r in jobs.import_attendance_job(spark, small_dir, store).collect()}
    again = {r["request"]: tuple(r) for r in jobs.import_attendance_job(spark, small_dir, store).collect()}
    drafts = PublishedStore(spark, store).every("attendance")
    assert first == again and drafts.count() == sum(r[-1] == "accepted" for r in first.values()) > 0
    assert drafts.select("employee", "attendance_date").distinct().count() == drafts.count()


def test_a_refused_request_does_not_block_the_next(spark):
    def ask(name, employee, status, minute, day=DAY):
        return {"name": name, "employee": employee, "status": status, "attendance_date": day, "company": " ",
                "creation": dt.datetime(2025, 7, 8, 9, minute, tzinfo=dt.timezone.utc)}

    # Requests made up for the test.
    asked = [ask("1", "E", "present", 0), ask("3", "E", " ", 1), ask("2", "E", "Absent", 1), ask("4", "E", None, 0, None), ask("5", None, "Absent", 0)]
    staff = table(spark, "employees", [{"name": "E", "employee_name": "Abebe", "company": "S", "status": "Left"}])
    rows = {r["request"]: r for r in workforce.import_attendance(table(spark, "attendance_requests", asked), staff, table(spark, "attendance", [])).collect()}
    assert {k: r["outcome"] for k, r in rows.items()} == {"1": "invalid status", "2": "accepted", "3": "repeated", "4": "accepted", "5": "unknown employee"}
    assert (rows["4"]["attendance_date"], rows["4"]["status"], rows["4"]["company"]) == (dt.date(2025, 7, 8), "Present", "S")

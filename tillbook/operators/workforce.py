"""Employees and attendance: active staff, history, bulk and single marking,
and filling missing companies on records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import blank_or_null, utc_date

ACTIVE = "Active"
# Statuses the bulk marker accepts.
BULK_STATUSES = ("Present", "Absent", "Half Day")
CANCELLED = 2
SUBMITTED = 1
DRAFT = 0


def active_employees(employees: DataFrame) -> DataFrame:
    """Employees whose status is exactly 'Active'."""
    return employees.where(F.col("status") == F.lit(ACTIVE)).select(
        "name", "employee_name", "company")


def headcount(companies: DataFrame, employees: DataFrame) -> DataFrame:
    """Active employees per company, 0 for companies without any."""
    counts = active_employees(employees).groupBy("company").agg(
        F.count(F.lit(1)).alias("employees"))
    return companies.select(F.col("name").alias("company")).join(
        counts, "company", "left").select(
        "company", F.coalesce("employees", F.lit(0)).cast("long").alias("employees"))


def attendance_history(employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Every attendance record of active employees, in any document state."""
    active = active_employees(employees).select(F.col("name").alias("employee"))
    return attendance.join(active, "employee", "left_semi").select(
        "name", "employee", "attendance_date", "status", "docstatus", "company")


def marked(attendance: DataFrame) -> DataFrame:
    """(employee, attendance_date) pairs already marked: any record not cancelled."""
    return attendance.where(F.col("docstatus") != F.lit(CANCELLED)).select(
        "employee", "attendance_date")


def bulk_attendance(employees: DataFrame, attendance: DataFrame, day, status: str) -> DataFrame:
    """One submitted record per active employee not yet marked on ``day``.

    Drafts block a new record, cancelled records do not.  An invalid status is
    rejected before anything is computed or written.
    """
    if status not in BULK_STATUSES:
        raise ValueError(f"status must be one of {', '.join(BULK_STATUSES)}, got {status!r}")
    active = active_employees(employees)
    blocked = marked(attendance).where(F.col("attendance_date") == F.lit(day))
    fresh = active.join(blocked, active["name"] == blocked["employee"], "left_anti")
    return fresh.select(
        F.col("name").alias("employee"), "employee_name", "company",
        F.lit(day).cast("date").alias("attendance_date"), F.lit(status).alias("status"),
        F.lit(SUBMITTED).cast("int").alias("docstatus"))


def review_attendance_requests(requests: DataFrame, employees: DataFrame,
                               attendance: DataFrame) -> DataFrame:
    """Decide single attendance requests: one per employee and date.

    ``requests`` has request_id, employee, status and attendance_date.  The
    request with the smallest id wins per employee and date; it is refused
    when the employee is unknown or already marked that date.  Returns the
    winning requests with the employee's name and company and a ``refusal``
    reason (null when accepted).
    """
    chosen = requests.groupBy("employee", "attendance_date").agg(
        F.min(F.struct("request_id", "status")).alias("r"))
    staff = employees.select(F.col("name").alias("employee"), "employee_name", "company",
                             F.lit(True).alias("known"))
    taken = marked(attendance).distinct().withColumn("taken", F.lit(True))
    decided = (chosen.join(staff, "employee", "left")
               .join(taken, ["employee", "attendance_date"], "left"))
    refusal = (F.when(F.col("known").isNull(), F.lit("unknown employee"))
               .when(F.col("taken").isNotNull(), F.lit("already marked")))
    return decided.select(
        F.col("r.request_id").alias("request_id"), "employee", "employee_name", "company",
        "attendance_date", F.col("r.status").alias("status"), refusal.alias("refusal"))


def accept_attendance(requests: DataFrame, employees: DataFrame,
                      attendance: DataFrame) -> DataFrame:
    """Draft records for the accepted attendance requests."""
    decided = review_attendance_requests(requests, employees, attendance)
    return decided.where(F.col("refusal").isNull()).select(
        "employee", "employee_name", "company", "attendance_date", "status",
        F.lit(DRAFT).cast("int").alias("docstatus"))


def default_records(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Attendance company, filled from the employee where blank or null."""
    staff = employees.select(F.col("name").alias("employee"),
                             F.col("company").alias("employee_company"))
    rows = attendance.select("name", "employee", "company").join(staff, "employee", "left")
    return rows.select(
        "name", F.when(blank_or_null("company"), F.col("employee_company"))
        .otherwise(F.col("company")).alias("company"))


# Attendance statuses and their columns on the monthly sheet.
SHEET_COLUMNS = {"Present": "present", "Absent": "absent", "Half Day": "half_day",
                 "On Leave": "on_leave", "Work From Home": "work_from_home"}


def attendance_sheet(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Days per employee, month and status, from one submitted mark per day.

    Of several marks of a day the latest created counts, then the one with the largest name.
    Other statuses count as ``marked`` only.  Unknown employees stay, without name and company.
    """
    mark = F.max(F.struct("creation", "name", "status", "late_entry")).alias("mark")
    days = attendance.where(F.col("docstatus") == SUBMITTED).groupBy("employee", "attendance_date").agg(mark)
    sheet = days.groupBy("employee", F.trunc("attendance_date", "month").alias("month")).agg(
        *[F.count_if(F.col("mark.status") == status).alias(column) for status, column in SHEET_COLUMNS.items()],
        F.count_if("mark.late_entry").alias("late"), F.count(F.lit(1)).alias("marked"))
    staff = employees.select(F.col("name").alias("employee"), "employee_name", "company")
    return sheet.join(staff, "employee", "left").select(
        "employee", "month", "employee_name", "company", *SHEET_COLUMNS.values(), "late", "marked")


def import_attendance(requests: DataFrame, employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Attendance as staff typed it, with gaps filled and an ``outcome`` per request.

    The day defaults to that of entry (UTC), the status to 'Present' and the company to the employee's.
    Of several usable requests for one employee and day the first entered is accepted.
    """
    staff = employees.select(F.col("name").alias("employee"), "employee_name",
                             F.col("company").alias("_own"), F.lit(True).alias("_known"))
    day = ["employee", "attendance_date"]
    taken = marked(attendance).distinct().withColumn("_taken", F.lit(True))
    rows = requests.withColumnRenamed("name", "request").withColumns({
        "attendance_date": F.coalesce("attendance_date", utc_date("creation")),
        "status": F.when(blank_or_null("status"), F.lit("Present")).otherwise(F.col("status"))})
    rows = rows.join(staff, "employee", "left").join(taken, day, "left")
    refusal = (F.when(F.col("_known").isNull(), F.lit("unknown employee"))
               .when(~F.col("status").isin(*SHEET_COLUMNS), F.lit("invalid status"))
               .when(F.col("_taken"), F.lit("already marked")))
    rows = rows.withColumn("_refusal", refusal)
    first = rows.where("_refusal is null").groupBy(*day).agg(F.min(F.struct("creation", "request")).alias("_first"))
    repeated = F.when(F.col("request") != F.col("_first.request"), F.lit("repeated"))
    company = F.when(blank_or_null("company"), F.col("_own")).otherwise(F.col("company"))
    return rows.join(first, day, "left").select(
        "request", "employee", "employee_name", "attendance_date", "status", company.alias("company"),
        F.coalesce("_refusal", repeated, F.lit("accepted")).alias("outcome"))

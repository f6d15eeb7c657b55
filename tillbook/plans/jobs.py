"""Jobs over one data folder of operational exports.

Each function takes ``(spark, base_dir)`` plus keyword parameters with the
defaults a nightly or monthly run uses, reads the tables it needs with their
declared schemas, and returns the result as a lazy DataFrame.  Jobs that store
tables (the daily close, onboarding, attendance) write into a fresh folder
under the session's shared checkpoint folder unless a ``store`` is given, and
return the rows that run wrote.
"""

from __future__ import annotations

import os
import time
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import new_workspace, stored
from tillbook.operators import (
    baskets, customers, dashboard, forecasts, inventory, invoicing, kpis, ledger, onboarding,
    periods, quality, reports, sales, snapshots, tax_returns, workforce,
)
from tillbook.operators.periods import PERIOD_KEYS
from tillbook.plans.stores import (
    RUN_COLUMN, AppendStore, DailySummaryStore, PublishedStore, name_reports, new_run_id,
)
from tillbook.schemas import DAILY_SUMMARY_COLUMNS, DAILY_SUMMARY_DDL
from tillbook.sources import Tables, ingest_sources
from tillbook.streaming.daily_close import DailyCloseStream
from tillbook.streaming.low_stock_alerts import LowStockAlertStream

# Default business calendar of a run: the close of the last business day and
# the monthly analysis window used by snapshots and KPIs.
AS_OF = date(2025, 7, 7)
RUN_DATE = date(2025, 7, 8)
BACKFILL_FROM = date(2023, 7, 8)
BACKFILL_TO = date(2025, 7, 7)
FIRST_MONTH = date(2023, 7, 1)
LAST_MONTH = date(2025, 7, 1)
ATTENDANCE_DATE = date(2025, 6, 30)
YEAR_FROM = date(2024, 7, 8)
SALES_PACE_FROM = date(2025, 6, 8)
FORECAST_CUT_OFF = date(2025, 6, 7)
# The shop whose customers are reported unless another one is named.
REPORT_SHOP = "Lemlem Mini Market PLC"


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# -- sales -------------------------------------------------------------------

def submitted_invoices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.submitted_invoices(_tables(spark, base_dir).sales_invoices)


def sales_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.sales_lines(t.sales_invoices, t.sales_invoice_items)


def daily_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.daily_sales(_tables(spark, base_dir).sales_invoices)


def monthly_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.monthly_sales(_tables(spark, base_dir).sales_invoices)


def payment_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.payment_breakdown(_tables(spark, base_dir).sales_invoices)


def payment_breakdown_aliased_job(spark: SparkSession, base_dir: str,
                                  aliases=None) -> DataFrame:
    return sales.payment_breakdown(_tables(spark, base_dir).sales_invoices,
                                   aliases or sales.MOBILE_MONEY_ALIASES)


def item_quantities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.item_quantities(t.sales_invoices, t.sales_invoice_items)


def top_selling_item_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.top_selling_item(t.sales_invoices, t.sales_invoice_items)


def daily_new_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.daily_new_customers(_tables(spark, base_dir).customers)


def daily_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return sales.daily_summary(t.companies, t.customers, t.sales_invoices,
                               t.sales_invoice_items)


def items_bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of items that share baskets; the item sets are stored once for pairs and single items."""
    t = _tables(spark, base_dir)
    return baskets.items_bought_together(stored(baskets.item_sets(t.sales_invoices, t.sales_invoice_items), "item-sets"))


def sales_tax_return_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Store the monthly tax returns and the invoices that lack tax, as of this run, and return the returns."""
    t = _tables(spark, base_dir)
    target = PublishedStore(spark, store or new_workspace(spark, "tax-returns"))
    run = new_run_id()
    target.write("returns", tax_returns.sales_tax_return(t.companies, t.sales_invoices), run)
    target.write("untaxed_invoices", tax_returns.untaxed_invoices(t.companies, t.sales_invoices), run)
    target.publish(run)
    return target.latest("returns")


# -- customers -----------------------------------------------------------------

def customer_credit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return customers.customer_credit(t.customers, t.sales_invoices)


def customer_credit_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return customers.customer_credit_status(t.customers, t.sales_invoices)


def customer_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return customers.customer_totals(t.customers, t.sales_invoices)


def customer_report_job(spark: SparkSession, base_dir: str, company: str | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    return customers.customer_report(t.customers, t.sales_invoices, company)


def shop_customer_report_job(spark: SparkSession, base_dir: str, company: str = REPORT_SHOP) -> DataFrame:
    """What each enabled customer bought and owes at one shop."""
    return customer_report_job(spark, base_dir, company)


def customer_report_total_job(spark: SparkSession, base_dir: str, company: str | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    return customers.customer_report_total(t.customers, t.sales_invoices, company)


def recent_invoices_job(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    return customers.recent_invoices(_tables(spark, base_dir).sales_invoices, limit)


def top_customers_job(spark: SparkSession, base_dir: str, search: str = "be",
                      limit: int = 100, company: str | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    return customers.top_customers(t.customers, t.sales_invoices, search, limit, company)


def _months(t: Tables, first=FIRST_MONTH, last=LAST_MONTH) -> DataFrame:
    return periods.month_periods(t.companies, first, last)


def customer_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return customers.customer_growth(_months(t), t.sales_invoices)


def credit_ageing_job(spark: SparkSession, base_dir: str, as_of: date = AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return customers.credit_ageing(t.customers, t.sales_invoices, as_of)


def customer_retention_job(spark: SparkSession, base_dir: str, first_month: date = FIRST_MONTH,
                           last_month: date = LAST_MONTH) -> DataFrame:
    return customers.customer_retention(_tables(spark, base_dir).sales_invoices, first_month, last_month)


# -- ledger and balances ---------------------------------------------------------

def ledger_postings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ledger.ledger_postings(t.gl_entries, t.accounts)


def receivables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ledger.receivables(t.companies, t.sales_invoices)


def payables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ledger.payables(t.companies, t.purchase_invoices)


def cash_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ledger.cash_balance(t.companies, t.gl_entries, t.accounts)


def period_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ledger.period_revenue(_months(t), t.sales_invoices)


def period_cogs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ledger.period_cogs(_months(t), t.sales_invoices, t.sales_invoice_items)


def operating_expenses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ledger.operating_expenses(_months(t), t.gl_entries, t.accounts)


def trial_balance_job(spark: SparkSession, base_dir: str, date_from: date = YEAR_FROM,
                      date_to: date = AS_OF) -> DataFrame:
    """Opening, movements and closing of every account over a business year."""
    t = _tables(spark, base_dir)
    return ledger.trial_balance(t.accounts, t.gl_entries, date_from, date_to)


# -- snapshots, KPIs and reports -------------------------------------------------------

def financial_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return snapshots.financial_snapshot(t, _months(t))


def marketing_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return snapshots.marketing_snapshot(t, _months(t))


def operating_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return snapshots.operating_snapshot(t, _months(t))


def financial_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.financial_kpis(financial_snapshot_job(spark, base_dir))


def marketing_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.marketing_kpis(marketing_snapshot_job(spark, base_dir))


def operating_kpis_job(spark: SparkSession, base_dir: str, days: int = 365) -> DataFrame:
    return kpis.operating_kpis(operating_snapshot_job(spark, base_dir), days)


def kpi_display_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return kpis.kpi_display(snapshots.snapshot_structs(t, _months(t)))


def _report_store(spark: SparkSession, store: str | None) -> AppendStore:
    return AppendStore(spark, store or os.path.join(new_workspace(spark, "health-reports"),
                                                    "health_reports"), ("name",))


def health_reports_job(spark: SparkSession, base_dir: str, overrides: DataFrame | None = None,
                       store: str | None = None, created_at=None) -> DataFrame:
    """Build the health report of every company and month and append it to a store."""
    t = _tables(spark, base_dir)
    target = _report_store(spark, store)
    built = reports.health_reports(snapshots.snapshot_structs(t, _months(t)), t.companies,
                                   overrides, created_at)
    return _append_reports(target, built, PERIOD_KEYS)


def _append_reports(target: AppendStore, built: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Name the reports and append them with the seconds that the run took to build them."""
    started = time.monotonic()
    named = name_reports(built, target.read(), order)  # computes and stages the reports
    seconds = round(time.monotonic() - started, 3)
    return target.append(named.withColumn("run_duration", F.lit(seconds)))


def requested_reports_job(spark: SparkSession, base_dir: str, store: str | None = None,
                          created_at=None) -> DataFrame:
    """Run every requested report that the store does not hold yet.

    Failed requests are stored as well, with their error.  Returns the stored outcome
    of all requests at hand: their KPIs, or none where they failed.
    """
    t = _tables(spark, base_dir)
    target = AppendStore(spark, store or os.path.join(new_workspace(spark, "requested-reports"),
                                                      "requested_reports"), ("request",))
    requests = t.report_requests.withColumnRenamed("name", "request")
    added = _append_reports(target, reports.requested_reports(target.new_rows(requests), t, created_at),
                            ("company", "from_date", "to_date", "request"))
    return target.read_like(added).join(requests.select("request"), "request", "left_semi").select(
        "request", *PERIOD_KEYS, "report_status", *reports.KPI_COLUMNS, "run_duration", "error_log")


def kpi_long_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_long(health_reports_job(spark, base_dir))


def report_lookup_job(spark: SparkSession, base_dir: str, name: str | None = None,
                      store: str | None = None) -> DataFrame:
    """Look a report up by name; by default the first company's June 2025 report.

    An existing ``store`` is read as it is; reports are built only where there is none.
    """
    stored = _report_store(spark, store).read() if store else None
    if stored is None:
        stored = health_reports_job(spark, base_dir, store=store)
    if name is None:
        first = (stored.where(F.col("from_date") == F.lit(date(2025, 6, 1)))
                 .orderBy("company").select("name").limit(1).collect())
        name = first[0]["name"] if first else ""
    return reports.report_lookup(stored, name)


def briefing_inputs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.briefing_inputs(snapshots.snapshot_structs(t, _months(t)), t.companies)


def complete_briefings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each adviser's briefing with the texts that others wrote for its month."""
    return reports.complete_briefings(briefing_inputs_job(spark, base_dir),
                                      _tables(spark, base_dir).adviser_texts)


# -- dashboard -----------------------------------------------------------------

def dashboard_job(spark: SparkSession, base_dir: str, as_of: date = AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return dashboard.dashboard(t.companies, t.sales_invoices, t.sales_invoice_items, t.bins,
                               t.item_catalog, t.employees, as_of)


def shop_activity_flags_job(spark: SparkSession, base_dir: str, as_of: date = AS_OF) -> DataFrame:
    return dashboard.shop_activity_flags(dashboard_job(spark, base_dir, as_of))


def headcount_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return workforce.headcount(t.companies, t.employees)


# -- stock -------------------------------------------------------------------------

def low_stock_bins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return inventory.low_stock_bins(t.bins, t.item_catalog)


def low_stock_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return inventory.low_stock_count(t.bins, t.item_catalog)


def low_stock_report_job(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    t = _tables(spark, base_dir)
    return inventory.low_stock_report(t.bins, t.item_catalog, limit)


def low_stock_digest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return inventory.low_stock_digest(t.bins, t.item_catalog)


def stock_valuation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return inventory.stock_valuation(t.bins, t.item_catalog)


def item_markup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.item_markup(_tables(spark, base_dir).item_catalog)


def goods_received_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory.goods_received(_tables(spark, base_dir).purchase_invoices)


def receive_stock_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Book new purchase receipts into stock, and return every bin before and after.

    The store holds the current ``bins``, the ``receipts`` booked so far, completed, and the entries
    ``set_aside`` with their reason.  A run publishes all three at once, so a receipt is booked once, wherever an
    earlier run stopped.  The exported bins are only the start of a new store.
    """
    t = _tables(spark, base_dir)
    target = PublishedStore(spark, store or new_workspace(spark, "stock"))
    current, booked = target.latest("bins"), target.every("receipts")
    current = t.bins if current is None else current
    fresh = t.purchase_receipts
    if booked is not None:
        fresh = fresh.join(booked.select("name"), "name", "left_anti")
    run = new_run_id()
    completed = stored(inventory.complete_receipts(fresh, t.companies, t.warehouses), "receipts")
    entries = inventory.receipt_entries(completed, t.item_catalog, t.warehouses)
    changes = stored(inventory.received_stock(current, entries), "received")
    target.write("bins", inventory.updated_bins(current, changes, F.current_timestamp()), run)
    target.write("receipts", completed, run)
    target.write("set_aside", entries.where("reason is not null"), run)
    target.publish(run)
    return changes


def restock_list_job(spark: SparkSession, base_dir: str, sold_from: date = SALES_PACE_FROM,
                     sold_to: date = AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return inventory.restock_list(t.bins, t.item_catalog, t.warehouses, t.sales_invoices,
                                  t.sales_invoice_items, t.purchase_invoices, sold_from, sold_to)


def demand_forecast_job(spark: SparkSession, base_dir: str, cut_off: date = FORECAST_CUT_OFF,
                        store: str | None = None) -> DataFrame:
    """Store the forecast after ``cut_off`` and, in ``errors``, how far off it was on the days since exported."""
    t = _tables(spark, base_dir)
    target = PublishedStore(spark, store or new_workspace(spark, "forecast"))
    run = new_run_id()
    sold = forecasts.sold_quantities(t.sales_invoices, t.sales_invoice_items, last=cut_off)
    forecast = stored(forecasts.demand_forecast(sold, cut_off), "forecast")
    after = forecasts.sold_quantities(t.sales_invoices, t.sales_invoice_items, cut_off + timedelta(days=1),
                                      cut_off + timedelta(days=forecasts.SPAN_DAYS))
    target.write("forecasts", forecast, run)
    target.write("errors", forecasts.forecast_error(forecast, after), run)
    target.publish(run)
    return forecast


# -- staff ---------------------------------------------------------------------------

def active_employees_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return workforce.active_employees(_tables(spark, base_dir).employees)


def attendance_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return workforce.attendance_history(t.employees, t.attendance)


def attendance_sheet_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's month in days, one mark per day."""
    t = _tables(spark, base_dir)
    return workforce.attendance_sheet(t.attendance, t.employees)


def default_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return workforce.default_records(t.attendance, t.employees)


def bulk_attendance_job(spark: SparkSession, base_dir: str, day: date = ATTENDANCE_DATE,
                        status: str = "Present", store: str | None = None) -> DataFrame:
    """Mark ``status`` for every unmarked active employee and append the records.

    Records created by earlier runs into the same ``store`` count as marks, so
    a second run creates nothing.  Returns the records this run created.
    """
    t = _tables(spark, base_dir)
    target = AppendStore(spark, store or os.path.join(new_workspace(spark, "attendance"),
                                                      "attendance"),
                         ("employee", "attendance_date"))
    existing = t.attendance.select("employee", "attendance_date", "docstatus")
    created = target.read()
    if created is not None:
        existing = existing.unionByName(created.select("employee", "attendance_date",
                                                       "docstatus"))
    records = workforce.bulk_attendance(t.employees, existing, day, status)
    return target.append(records)


def accept_attendance_job(spark: SparkSession, base_dir: str, requests: DataFrame,
                          store: str | None = None) -> DataFrame:
    """Write draft records for accepted requests; refused ones go to a rejects folder."""
    t = _tables(spark, base_dir)
    folder = store or new_workspace(spark, "attendance-requests")
    target = AppendStore(spark, os.path.join(folder, "attendance"), ("employee", "attendance_date"))
    marks = t.attendance.select("employee", "attendance_date", "docstatus")
    stored = target.read()
    if stored is not None:  # drafts of earlier runs are marks too
        marks = marks.unionByName(stored.select(*marks.columns))
    decided = workforce.review_attendance_requests(requests, t.employees, marks)
    AppendStore(spark, os.path.join(folder, "refused_requests"), ("request_id",)).append_new(
        decided.where(F.col("refusal").isNotNull()))
    drafts = decided.where(F.col("refusal").isNull()).select(
        "employee", "employee_name", "company", "attendance_date", "status",
        F.lit(workforce.DRAFT).cast("int").alias("docstatus"))
    return target.append_new(drafts)


def import_attendance_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Record the attendance requests not judged yet, and return the outcome of all at hand.

    The store keeps accepted requests as drafts in ``attendance`` and every outcome in ``decisions``.
    Both are published in one step, and earlier drafts count as marks.
    """
    t = _tables(spark, base_dir)
    target = PublishedStore(spark, store or new_workspace(spark, "attendance-import"))
    drafts, decided = target.every("attendance"), target.every("decisions")
    marks, asked = t.attendance.select("employee", "attendance_date", "docstatus"), t.attendance_requests
    if drafts is not None:
        marks = marks.unionByName(drafts.select(*marks.columns))
    fresh = asked if decided is None else asked.join(decided.select(F.col("request").alias("name")), "name", "left_anti")
    judged = stored(workforce.import_attendance(fresh, t.employees, marks), "attendance-requests")
    run = new_run_id()
    target.write("attendance", judged.where("outcome = 'accepted'").select(
        F.col("request").alias("name"), "employee", "employee_name", "company", "attendance_date", "status",
        F.lit(workforce.DRAFT).alias("docstatus")), run)
    target.write("decisions", judged, run)
    target.publish(run)
    if decided is None:
        return judged
    return judged.unionByName(decided.join(asked.select(F.col("name").alias("request")), "request", "left_semi"))


# -- setup and invoicing -----------------------------------------------------------------

def normalize_shops_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return onboarding.normalize_shops(_tables(spark, base_dir).companies)


def resolve_tax_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return onboarding.resolve_tax_accounts(t.companies, t.accounts)


def default_warehouses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return onboarding.default_warehouses(t.companies, t.warehouses)


def onboard_prices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return onboarding.onboard_prices(_tables(spark, base_dir).companies)


def default_invoices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return invoicing.default_invoices(t.sales_invoices, t.companies, t.accounts)


def invoice_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return invoicing.invoice_totals(t.sales_invoices, t.sales_invoice_items, t.companies,
                                    t.accounts)


def receipts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return invoicing.receipts(t.sales_invoices, t.sales_invoice_items, t.companies)


def validate_records_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Write rule violations to a rejects table and return them."""
    t = _tables(spark, base_dir)
    found = quality.validate_records(t.companies, t.sales_invoices, t.item_catalog)
    target = AppendStore(spark, store or os.path.join(new_workspace(spark, "rejects"),
                                                      "rejects"),
                         ("table_name", "record", "rule"))
    return target.append_new(found)


# -- daily close ---------------------------------------------------------------------

def _summary_store(spark: SparkSession, store: str | None) -> DailySummaryStore:
    return DailySummaryStore(spark, store or os.path.join(
        new_workspace(spark, "daily-close"), "daily_summaries"))


def close_days(spark: SparkSession, base_dir: str, date_from: date, date_to: date,
               store: str | None = None) -> DataFrame:
    """Close every day in [date_from, date_to] for every trading company.

    Rows whose (company, date) is already stored are skipped: the first write
    wins and a rerun over an overlapping range appends only missing keys.
    Returns the rows this run appended, with their series names.
    """
    t = _tables(spark, base_dir)
    rows = sales.daily_summary(t.companies, t.customers, t.sales_invoices,
                               t.sales_invoice_items, date_from, date_to)
    return _summary_store(spark, store).append_new(rows)


def daily_close_job(spark: SparkSession, base_dir: str, run_date: date = RUN_DATE,
                    store: str | None = None) -> DataFrame:
    """The nightly close: store yesterday's summary of every trading company."""
    closed = run_date - timedelta(days=1)
    return close_days(spark, base_dir, closed, closed, store).select(*DAILY_SUMMARY_COLUMNS)


def backfill_daily_summaries_job(spark: SparkSession, base_dir: str,
                                 date_from: date = BACKFILL_FROM, date_to: date = BACKFILL_TO,
                                 store: str | None = None) -> DataFrame:
    """Close every past day of a range, first write wins."""
    return close_days(spark, base_dir, date_from, date_to, store).select(*DAILY_SUMMARY_COLUMNS)


def number_documents_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Store the summaries of all days and return their series names."""
    t = _tables(spark, base_dir)
    rows = sales.daily_summary(t.companies, t.customers, t.sales_invoices, t.sales_invoice_items)
    return _summary_store(spark, store).append_new(rows).select("name", "company", "date")


def monthly_close_rollup_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Close all days that are still open, then roll the stored days up by month and check them.

    Only invoices entered in time count for a day.  Their names are stored before the day is, under
    the same run, so names of a run that stopped before it stored its days count for nothing.
    The folder also keeps the rollup and the months that do not match, as of the last run.
    """
    t = _tables(spark, base_dir)
    folder = store or new_workspace(spark, "monthly-close")
    days = _summary_store(spark, os.path.join(folder, "daily_summaries"))
    names = AppendStore(spark, os.path.join(folder, "counted_invoices"), ("name",))
    run, in_time = new_run_id(), sales.entered_in_time(t.sales_invoices)
    open_heads = sales.submitted_invoices(in_time, ("name", "company", "posting_date")).withColumnRenamed(
        "posting_date", "date")
    if (closed := days.read()) is not None:
        open_heads = open_heads.join(closed.select("company", "date"), ["company", "date"], "left_anti")
    names.append(open_heads, run)
    closed = days.read_like(days.append_new(
        sales.daily_summary(t.companies, t.customers, in_time, t.sales_invoice_items), run))
    counted = names.read_like(open_heads).join(closed.select("company", "date", RUN_COLUMN), ["company", "date", RUN_COLUMN], "left_semi")
    rollup = stored(sales.monthly_close_rollup(t.companies, t.sales_invoices, closed, counted), "rollup")
    target = PublishedStore(spark, os.path.join(folder, "rollup"))
    target.write("months", rollup, run)
    target.write("mismatches", rollup.where(~F.col("matches")), run)
    target.publish(run)
    return rollup


# -- shop setup ------------------------------------------------------------------------

def _setup_store(spark: SparkSession, folder: str, table: str, keys) -> AppendStore:
    return AppendStore(spark, os.path.join(folder, table), tuple(keys))


def tax_templates_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Append each shop's sales tax template unless its title is stored already."""
    t = _tables(spark, base_dir)
    folder = store or new_workspace(spark, "setup")
    return _setup_store(spark, folder, "tax_templates", ("title",)).append_new(
        onboarding.tax_templates(t.companies, t.accounts))


def _append_master_rows(spark: SparkSession, folder: str, missing: DataFrame) -> DataFrame:
    """Append each missing seed to its own dimension table (customer,
    customer_group, territory) and return the rows appended by this run."""
    from functools import reduce

    written = []
    for dimension, _ in onboarding.MASTER_SEEDS:
        target = _setup_store(spark, folder, f"{dimension}_seeds", ("name",))
        rows = missing.where(F.col("dimension") == F.lit(dimension)).select("name")
        if dimension == "customer":
            rows = onboarding.customer_rows(rows)
        written.append(target.append_new(rows).select(F.lit(dimension).alias("dimension"),
                                                      "name"))
    return reduce(DataFrame.unionByName, written)


def ensure_master_rows_job(spark: SparkSession, base_dir: str,
                           store: str | None = None) -> DataFrame:
    """Append the walk-in customer, its group and the root territory where missing.

    Seeds appended by an earlier run into the same store count as present.
    """
    t = _tables(spark, base_dir)
    folder = store or new_workspace(spark, "setup")
    return _append_master_rows(spark, folder, onboarding.missing_master_rows(t.customers))


def onboard_items_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    folder = store or new_workspace(spark, "setup")
    return _setup_store(spark, folder, "items", ("company", "item_name")).append_new(
        onboarding.onboard_items(t.companies))


def opening_stock_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    folder = store or new_workspace(spark, "setup")
    return _setup_store(spark, folder, "stock_entries", ("company", "slot")).append_new(
        onboarding.opening_stock(t.companies, t.warehouses))


def _append_changed_settings(settings: AppendStore, current: DataFrame) -> None:
    """Append the settings that are new or differ from the last ones stored for their shop."""
    stored = settings.read()
    if stored is not None:
        last = stored.groupBy("company").agg(
            F.max_by(F.struct(*current.columns), "stored_at").alias("last")).select("last.*")
        current = current.exceptAll(last)
    settings.append(current.withColumn("stored_at", F.current_timestamp()))


def shop_setup_job(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Complete setup of every shop and report what each step created for it.

    Changed settings are stored again, and a shop's latest row holds; templates, master rows,
    items, prices and stock entries are appended only where missing, so a
    second run into the same store writes nothing new.
    """
    t = _tables(spark, base_dir)
    folder = store or new_workspace(spark, "setup")
    _append_changed_settings(_setup_store(spark, folder, "shop_settings", ("company",)),
                             onboarding.normalize_shops(t.companies))
    templates = _setup_store(spark, folder, "tax_templates", ("title",))
    templates.append_new(onboarding.tax_templates(t.companies, t.accounts))
    _append_master_rows(spark, folder, onboarding.missing_master_rows(t.customers))
    items = _setup_store(spark, folder, "items", ("company", "item_name")).append_new(
        onboarding.onboard_items(t.companies))
    prices = _setup_store(spark, folder, "item_prices", ("company", "item_name")).append_new(
        onboarding.onboard_prices(t.companies))
    stock = _setup_store(spark, folder, "stock_entries", ("company", "slot")).append_new(
        onboarding.opening_stock(t.companies, t.warehouses))

    def created(rows: DataFrame, column: str) -> DataFrame:
        return rows.groupBy("company").agg(F.count(F.lit(1)).alias(column))

    shop_rows = onboarding.shops(t.companies).select(F.col("name").alias("company"))
    stored = templates.read()
    if stored is None:
        stored = onboarding.tax_templates(t.companies, t.accounts).limit(0)
    # A shop that changed its tax type has several stored templates; the current one is reported.
    current = onboarding.tax_templates(t.companies, t.accounts).select("company", "title")
    stored_templates = stored.select("company", "title").join(
        current, ["company", "title"], "left_semi").withColumnRenamed("title", "tax_template")
    report = (shop_rows
              .join(stored_templates, "company", "left")
              .join(onboarding.default_warehouses(t.companies, t.warehouses).withColumnRenamed(
                  "warehouse", "default_warehouse"), "company", "left")
              .join(created(items, "items_created"), "company", "left")
              .join(created(prices, "prices_created"), "company", "left")
              .join(created(stock, "stock_entries_created"), "company", "left"))
    return report.select(
        "company", "tax_template", "default_warehouse",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("items_created", "prices_created", "stock_entries_created")])


def ingest_sources_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store typed, replay-free copies of the twelve tables and report row counts."""
    return ingest_sources(spark, base_dir, out_dir or new_workspace(spark, "ingest"))


# -- streams ----------------------------------------------------------------------------

def stream_daily_close_job(spark: SparkSession, base_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Run the invoice feed through the continuous close until it is drained,
    close days, and return the stored summaries.

    With a ``work_dir`` a later run goes on from there, so days stay open until an
    invoice entered on a later day arrives.  Without one, every day is closed."""
    stream = DailyCloseStream(spark, base_dir, work_dir or new_workspace(spark, "stream-close"))
    query = stream.start()
    query.awaitTermination()
    if work_dir:
        stream.close_ready()
    else:
        stream.close_all()
    stored = stream.summaries()
    if stored is None:  # no day is over yet
        return spark.createDataFrame([], DAILY_SUMMARY_DDL)
    return stored.select(*DAILY_SUMMARY_COLUMNS)


def stream_low_stock_alerts_job(spark: SparkSession, base_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Run the invoice feed through the alert stream and return all alerts."""
    stream = LowStockAlertStream(spark, base_dir,
                                 work_dir or new_workspace(spark, "stream-alerts"))
    stream.start().awaitTermination()
    return stream.alerts().drop("batch_id", "entry_date")

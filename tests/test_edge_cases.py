"""Edge cases on small hand-built tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillbook.operators import (
    customers, dashboard, inventory, ledger, periods, reports, sales, snapshots,
    workforce,
)
from tests.builders import DAY, D, company, customer, invoice, line, table, tables


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_only_submitted_invoices_count(spark):
    inv = table(spark, "sales_invoices", [
        invoice("A", "Shop", 100, docstatus=0), invoice("B", "Shop", 100),
        invoice("C", "Shop", 100, docstatus=2)])
    row = one(sales.daily_sales(inv))
    assert row["total_sales"] == D("100.00") and row["invoice_count"] == 1


def test_replayed_invoice_rows_count_once(spark):
    inv = table(spark, "sales_invoices", [invoice("A", "Shop", 100)] * 3)
    row = one(sales.daily_sales(inv))
    assert row["total_sales"] == D("100.00") and row["invoice_count"] == 1


def test_replayed_lines_count_once_in_ranges_of_any_length(spark):
    t = tables(spark, companies=[company("Shop", "S")], sales_invoices=[invoice("A", "Shop", 10)] * 2,
               sales_invoice_items=[line("L1", "A", "X", 2)] * 3 + [line("L2", "A", "X", 2)])
    for days in (0, 31, 32, 700):
        row = one(sales.daily_summary(t.companies, t.customers, t.sales_invoices, t.sales_invoice_items,
                                      DAY - dt.timedelta(days=days), DAY))
        assert row["total_items_sold"] == 4 and row["total_invoices"] == 1


def test_payment_labels_compare_exactly(spark):
    inv = table(spark, "sales_invoices", [
        invoice("A", "Shop", 100, method=None), invoice("B", "Shop", 100, method=""),
        invoice("C", "Shop", 100, method="Mobile Money (Telebirr / CBE Birr)"),
        invoice("D", "Shop", 100, method="Mobile Money")])
    row = one(sales.payment_breakdown(inv))
    assert row["cash_collected"] == D("300.00") and row["mobile_money_collected"] == D("100.00")
    aliased = one(sales.payment_breakdown(inv, sales.MOBILE_MONEY_ALIASES))
    assert aliased["cash_collected"] == D("200.00")
    assert aliased["mobile_money_collected"] == D("200.00")


def test_items_sold_truncate_toward_zero(spark):
    t = tables(spark, companies=[company("Shop", "S")],
               sales_invoices=[invoice("A", "Shop", 10), invoice("B", "Other", 10)],
               sales_invoice_items=[line("L1", "A", "X", "1.5"), line("L2", "A", "Y", "1.4"),
                                    line("L3", "B", "X", "-2.9")])
    t2 = tables(spark, companies=[company("Other", "O")],
                sales_invoices=[invoice("B", "Other", 10)],
                sales_invoice_items=[line("L3", "B", "X", "-2.9")])
    a = one(sales.daily_summary(t.companies, t.customers, t.sales_invoices,
                                t.sales_invoice_items))
    b = one(sales.daily_summary(t2.companies, t2.customers, t2.sales_invoices,
                                t2.sales_invoice_items))
    assert a["total_items_sold"] == 2 and b["total_items_sold"] == -2


def test_top_item_ties_go_to_the_smaller_code_and_names_never_merge(spark):
    inv = table(spark, "sales_invoices", [invoice("A", "Shop", 10)])
    lines = table(spark, "sales_invoice_items", [
        line("L1", "A", "ITEM-2", 3, item_name="Salt"), line("L2", "A", "ITEM-1", 3,
                                                             item_name="Salt"),
        line("L3", "A", "ITEM-3", 2, item_name="Sugar"), line("L4", "A", "ITEM-3", 2,
                                                              item_name="Sugar")])
    quantities = sales.item_quantities(inv, lines)
    assert quantities.count() == 3
    top = one(sales.top_selling_item(inv, lines))
    assert top["item_code"] == "ITEM-3" and top["total_quantity"] == D("4.000")
    tie = table(spark, "sales_invoice_items", [
        line("L1", "A", "ITEM-2", 3, item_name="B"), line("L2", "A", "ITEM-1", 3, item_name="A")])
    assert one(sales.top_selling_item(inv, tie))["item_code"] == "ITEM-1"


def test_days_without_lines_have_no_top_item(spark):
    t = tables(spark, companies=[company("Shop", "S")],
               sales_invoices=[invoice("A", "Shop", 10)])
    row = one(sales.daily_summary(t.companies, t.customers, t.sales_invoices,
                                  t.sales_invoice_items))
    assert row["top_selling_item"] is None and row["total_items_sold"] == 0


def test_group_companies_and_idle_days_have_no_summary(spark):
    t = tables(spark, companies=[company("Shop", "S"), company("Group", "G", is_group=True),
                                 company("Idle", "I")],
               sales_invoices=[invoice("A", "Shop", 10), invoice("B", "Group", 10)])
    rows = sales.daily_summary(t.companies, t.customers, t.sales_invoices,
                               t.sales_invoice_items).collect()
    assert [r["company"] for r in rows] == ["Shop"]


def test_dashboard_month_counts_later_days_and_keeps_idle_companies(spark):
    later = DAY + dt.timedelta(days=10)
    t = tables(spark, companies=[company("Shop", "S"), company("Idle", "I")],
               sales_invoices=[invoice("A", "Shop", 100), invoice("B", "Shop", 50, day=later),
                               invoice("C", "Shop", 30, outstanding=100),
                               invoice("D", "Shop", 30, outstanding=-30)],
               employees=[{"name": "E1", "employee_name": "E", "company": "Shop",
                           "status": "Active", "date_of_joining": DAY},
                          {"name": "E2", "employee_name": "F", "company": "Shop",
                           "status": "active", "date_of_joining": DAY}])
    rows = {r["company"]: r for r in dashboard.dashboard(
        t.companies, t.sales_invoices, t.sales_invoice_items, t.bins, t.item_catalog,
        t.employees, DAY).collect()}
    shop, idle = rows["Shop"], rows["Idle"]
    assert shop["todays_sales"] == D("160.00") and shop["monthly_sales"] == D("210.00")
    assert shop["invoices_today"] == 3 and shop["outstanding_credit"] == D("100.00")
    assert shop["employee_count"] == 1 and shop["low_stock_count"] == 0
    assert idle["todays_sales"] == 0 and idle["top_item"] is None
    flags = {r["company"]: r for r in dashboard.shop_activity_flags(
        dashboard.dashboard(t.companies, t.sales_invoices, t.sales_invoice_items, t.bins,
                            t.item_catalog, t.employees, DAY)).collect()}
    assert flags["Idle"]["fresh_shop"] and not flags["Shop"]["fresh_shop"]


def test_customer_views_net_negative_balances(spark):
    people = table(spark, "customers", [customer("CUST-1"), customer("CUST-2")])
    inv = table(spark, "sales_invoices", [
        invoice("A", "Shop", 100, outstanding=100), invoice("B", "Shop", 100, outstanding=-30)])
    rows = {r["customer"]: r for r in customers.customer_credit(people, inv).collect()}
    assert rows["CUST-1"]["outstanding"] == D("70.00") and rows["CUST-1"]["invoice_count"] == 2
    assert rows["CUST-2"]["invoice_count"] == 0 and rows["CUST-2"]["last_purchase"] is None
    status = {r["customer"]: r["credit_status"]
              for r in customers.customer_credit_status(people, inv).collect()}
    assert status == {"CUST-1": "owing", "CUST-2": "none"}
    comps = table(spark, "companies", [company("Shop", "S")])
    assert one(ledger.receivables(comps, inv))["accounts_receivable"] == D("100.00")


def test_idle_customers_keep_a_row_with_null_company(spark):
    people = table(spark, "customers", [customer("CUST-1"), customer("CUST-2")])
    inv = table(spark, "sales_invoices", [invoice("A", "Other", 10, customer="CUST-1")])
    rows = {(r["customer"], r["company"]): r
            for r in customers.customer_totals(people, inv).collect()}
    assert set(rows) == {("CUST-1", "Other"), ("CUST-2", None)}
    assert rows[("CUST-2", None)]["total_purchases"] == 0


def test_report_total_equals_column_sums(spark):
    people = table(spark, "customers", [customer("C1"), customer("C2"),
                                        customer("C3", disabled=True)])
    inv = table(spark, "sales_invoices", [
        invoice("A", "S", 10, customer="C1", outstanding=5),
        invoice("B", "S", 20, customer="C2"), invoice("C", "S", 40, customer="C3")])
    rows = customers.customer_report_total(people, inv).collect()
    total = [r for r in rows if r["is_total"]]
    detail = [r for r in rows if not r["is_total"]]
    assert len(total) == 1 and len(detail) == 2
    assert total[0]["total_purchases"] == sum(r["total_purchases"] for r in detail)
    assert total[0]["total_invoices"] == 2 and total[0]["customer"] is None


def test_recent_invoices_rank_by_date_then_creation(spark):
    inv = table(spark, "sales_invoices", [
        invoice(f"I{i}", "S", 1, day=DAY - dt.timedelta(days=i % 3),
                created=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i))
        for i in range(60)])
    rows = customers.recent_invoices(inv).orderBy("rank").collect()
    assert len(rows) == 50 and rows[0]["name"] == "I57" and rows[-1]["rank"] == 50


def test_low_stock_is_judged_per_bin(spark):
    cat = table(spark, "item_catalog", [
        {"name": "X", "item_name": "Salt", "item_group": "P", "stock_uom": "Nos",
         "is_stock_item": True, "disabled": False, "reorder_point": 5,
         "standard_rate": D("1"), "creation": dt.datetime(2024, 1, 1)}])
    bins = table(spark, "bins", [
        {"item_code": "X", "warehouse": w, "actual_qty": D(q), "reserved_qty": D("0"),
         "modified": dt.datetime(2024, 1, 1)} for w, q in (("A", "5"), ("B", "2"), ("C", "100"))])
    assert inventory.low_stock_bins(bins, cat).count() == 2
    assert one(inventory.low_stock_count(bins, cat))["low_stock_count"] == 1
    digest = one(inventory.low_stock_digest(bins, cat))
    assert [i["warehouse"] for i in digest["first_items"]] == ["B", "A"]
    assert digest["more_count"] == 0
    empty = table(spark, "bins", [])
    assert inventory.low_stock_digest(empty, cat).count() == 0
    assert one(inventory.low_stock_count(empty, cat))["low_stock_count"] == 0


def test_operating_expenses_keep_blank_types_and_drop_null_types(spark):
    accounts = table(spark, "accounts", [
        {"name": "N - S", "account_name": "N", "company": "S", "root_type": "Expense",
         "account_type": None, "is_group": False},
        {"name": "B - S", "account_name": "B", "company": "S", "root_type": "Expense",
         "account_type": "", "is_group": False}])
    gl = table(spark, "gl_entries", [
        {"name": f"G{i}", "company": "S", "account": acc, "posting_date": DAY,
         "debit": D("10"), "credit": D("0"), "is_cancelled": False, "voucher_type": "JV",
         "voucher_no": "V", "creation": dt.datetime(2025, 1, 1)}
        for i, acc in enumerate(("N - S", "B - S"))])
    months = periods.month_periods(table(spark, "companies", [company("S", "S")]), DAY, DAY)
    assert one(ledger.operating_expenses(months, gl, accounts))["operating_expenses"] == D("10")


def test_markup_divides_by_cost_and_keeps_stored_values(spark):
    cat = table(spark, "item_catalog", [
        {"name": n, "item_name": n, "item_group": "P", "stock_uom": "Nos", "is_stock_item": True,
         "disabled": False, "standard_rate": D(p), "valuation_rate": None if c is None else D(c),
         "profit_margin": m, "creation": dt.datetime(2024, 1, 1)}
        for n, p, c, m in (("A", "150", "100", 1.0), ("B", "150", "0", 7.5),
                           ("C", "0", "10", None), ("D", "1", "3", None))])
    got = {r["item_code"]: r["profit_margin"] for r in inventory.item_markup(cat).collect()}
    assert got == {"A": 50.0, "B": 7.5, "C": None, "D": -66.67}


def test_bulk_attendance_skips_drafts_but_not_cancelled(spark):
    staff = table(spark, "employees", [
        {"name": e, "employee_name": e, "company": "S", "status": s, "date_of_joining": DAY}
        for e, s in (("E1", "Active"), ("E2", "Active"), ("E3", "Active"), ("E4", "Left"))])
    marks = table(spark, "attendance", [
        {"name": "A1", "employee": "E1", "employee_name": "E1", "attendance_date": DAY,
         "status": "Present", "docstatus": 0, "late_entry": False,
         "creation": dt.datetime(2025, 1, 1)},
        {"name": "A2", "employee": "E2", "employee_name": "E2", "attendance_date": DAY,
         "status": "Present", "docstatus": 2, "late_entry": False,
         "creation": dt.datetime(2025, 1, 1)}])
    made = workforce.bulk_attendance(staff, marks, DAY, "Absent").collect()
    assert sorted(r["employee"] for r in made) == ["E2", "E3"]
    assert {r["docstatus"] for r in made} == {1}


def test_bulk_attendance_rejects_an_invalid_status(spark):
    staff = table(spark, "employees", [])
    try:
        workforce.bulk_attendance(staff, table(spark, "attendance", []), DAY, "On Leave")
    except ValueError:
        return
    raise AssertionError("invalid status accepted")


def test_single_requests_take_the_smallest_id_and_skip_marked_days(spark):
    staff = table(spark, "employees", [
        {"name": e, "employee_name": e, "company": "S", "status": "Left", "date_of_joining": DAY}
        for e in ("E1", "E2")])
    marks = table(spark, "attendance", [
        {"name": "A1", "employee": "E2", "employee_name": "E2", "attendance_date": DAY,
         "status": "Present", "docstatus": 1, "late_entry": False,
         "creation": dt.datetime(2025, 1, 1)}])
    requests = spark.createDataFrame(
        [("E1-2", "E1", "Absent", DAY), ("E1-1", "E1", "Present", DAY),
         ("E2-1", "E2", "Present", DAY), ("X-1", "X", "Present", DAY)],
        "request_id string, employee string, status string, attendance_date date")
    accepted = workforce.accept_attendance(requests, staff, marks).collect()
    assert [(r["employee"], r["status"], r["docstatus"]) for r in accepted] == \
        [("E1", "Present", 0)]
    refused = workforce.review_attendance_requests(requests, staff, marks).where(
        F.col("refusal").isNotNull()).count()
    assert refused == 2


def test_blank_attendance_company_is_filled_from_the_employee(spark):
    staff = table(spark, "employees", [{"name": "E1", "employee_name": "E", "company": "S",
                                        "status": "Active", "date_of_joining": DAY}])
    # Made-up blank and white-space company values for the test.
    marks = table(spark, "attendance", [
        {"name": f"A{i}", "employee": emp, "employee_name": "E", "company": comp,
         "attendance_date": DAY, "status": "Present", "docstatus": 1, "late_entry": False,
         "creation": dt.datetime(2025, 1, 1)}
        for i, (emp, comp) in enumerate((("E1", None), ("E1", "  \t"), ("E1", "T"),
                                         ("X", "")))])
    got = {r["name"]: r["company"] for r in workforce.default_records(marks, staff).collect()}
    assert got == {"A0": "S", "A1": "S", "A2": "T", "A3": None}


def test_overrides_replace_named_fields_only(spark):
    t = tables(spark, companies=[company("S", "S")],
               sales_invoices=[invoice("A", "S", 115, net=100)])
    months = periods.month_periods(t.companies, DAY, DAY)
    snaps = snapshots.snapshot_structs(t, months)
    texts = spark.createDataFrame(
        [("S", dt.date(2025, 7, 1), dt.date(2025, 7, 31),
          '{"financial": {"Revenue": 1, "bogus": 5}, "marketing": {"customers_start": null}}')],
        "company string, from_date date, to_date date, overrides string")
    rows = {(r["domain"], r["field"]): r for r in reports.apply_overrides(snaps, texts).collect()}
    assert rows[("financial", "Revenue")]["value"] == 1.0
    assert rows[("financial", "Gross_Profit")]["value"] == 100.0
    assert rows[("marketing", "revenue")]["value"] == 100.0
    assert rows[("marketing", "customers_start")]["value"] is None
    assert ("financial", "bogus") not in rows
    # Deliberately truncated JSON, made up for the test.
    bad = texts.withColumn("overrides", F.lit('{"operating": '))
    rows = reports.apply_overrides(snaps, bad).collect()
    assert {r["valid"] for r in rows} == {False}
    assert {r["value"] for r in rows if r["field"] == "Revenue" and r["domain"] == "financial"} \
        == {100.0}


def test_kpi_long_skips_invalid_sets_and_non_object_categories(spark):
    # Made-up stored KPI sets: one valid, one truncated JSON text, one missing.
    stored = spark.createDataFrame(
        [("S", dt.date(2025, 1, 1), dt.date(2025, 1, 31),
          '{"Liquidity": {"Current_Ratio": "3.33"}, "Solvency": {}, "Market": "x"}',
          '{"Acquisition": ', None)],
        "company string, from_date date, to_date date, financial_kpis string, "
        "marketing_kpis string, operating_kpis string")
    rows = reports.kpi_long(stored).collect()
    assert [(r["domain"], r["category"], r["metric"], r["value"]) for r in rows] == \
        [("Financial", "Liquidity", "Current Ratio", "3.33")]


def test_company_without_activity_gets_a_zero_snapshot(spark):
    t = tables(spark, companies=[company("S", "S"), company("Idle", "I")],
               sales_invoices=[invoice("A", "S", 115, net=100)])
    months = periods.month_periods(t.companies, DAY, DAY)
    rows = {r["company"]: r for r in snapshots.financial_snapshot(t, months).collect()}
    assert rows["Idle"]["Revenue"] == 0.0 and rows["S"]["Revenue"] == 100.0
    assert rows["S"]["Gross_Profit"] == 100.0


def test_empty_far_future_period_has_all_fields(spark):
    t = tables(spark, companies=[company("S", "S")])
    months = periods.month_periods(t.companies, dt.date(2099, 1, 1), dt.date(2099, 1, 1))
    row = one(snapshots.financial_snapshot(t, months))
    assert all(isinstance(row[f], float) for f in snapshots.FINANCIAL_FIELDS)
    assert Decimal(0) == Decimal(str(row["Revenue"]))


def test_tax_account_priority(spark):
    from tillbook.operators import onboarding
    comps = table(spark, "companies", [company("A", "A1"), company("B", "B1"), company("C", "C1")])

    def acct(name, comp, kind, group=False):
        return {"name": name, "account_name": name, "company": comp, "root_type": "Liability",
                "account_type": kind, "is_group": group}

    accts = table(spark, "accounts", [
        acct("Creditors - A1", "A", "Payable"), acct("Duty - A1", "A", "Tax"),
        acct("Zeta - B1", "B", "Tax"), acct("Beta - B1", "B", "Tax"),
        acct("Alpha - B1", "B", "Tax", group=True), acct("Other - C1", "C", "Cash")])
    got = {r["company"]: r["account"]
           for r in onboarding.resolve_tax_accounts(comps, accts).collect()}
    assert got == {"A": "Creditors - A1", "B": "Beta - B1", "C": None}


def test_search_wildcards_and_case(spark):
    people = table(spark, "customers", [customer("C1", customer_name="Abebe"),
                                        customer("C2", customer_name="ALEMU"),
                                        customer("C3", customer_name="Kebede", disabled=True)])
    inv = table(spark, "sales_invoices", [invoice("A", "S", 10, customer="C3")])
    names = [r["customer"] for r in customers.top_customers(people, inv, "BE").collect()]
    assert names == ["C3", "C1"]
    assert [r["customer"] for r in customers.top_customers(people, inv, "a%u").collect()] == \
        ["C2"]


def test_report_total_exists_without_enabled_customers(spark):
    people = table(spark, "customers", [customer("C1", disabled=True)])
    inv = table(spark, "sales_invoices", [invoice("A", "S", 10, customer="C1")])
    rows = customers.customer_report_total(people, inv).collect()
    assert len(rows) == 1 and rows[0]["is_total"] and rows[0]["total_invoices"] == 0
    assert rows[0]["total_purchases"] == 0 and rows[0]["currency"] == "ETB"

"""Declared schemas of the operational exports, of what users hand in, and of stored outputs.

Tables are always read with these schemas, never inferred, so a type that
drifts in an export fails the read instead of silently changing a result.
Money is DECIMAL(18,2), quantities DECIMAL(18,3), timestamps are UTC.
"""

from __future__ import annotations

_SLOTS = ", ".join(
    f"item_{k}_name STRING, item_{k}_price DECIMAL(18,2), item_{k}_qty INT" for k in range(1, 6))

TABLE_DDL = {
    "companies": (
        "name STRING, abbr STRING, is_group BOOLEAN, parent_company STRING, "
        "default_currency STRING, country STRING, creation TIMESTAMP, shop_name STRING, "
        "shop_type STRING, owner_name STRING, owner_phone STRING, location STRING, "
        f"currency STRING, tax_type STRING, vat_tin STRING, {_SLOTS}, "
        "setup_completed_at TIMESTAMP"),
    "warehouses": (
        "name STRING, warehouse_name STRING, company STRING, parent_warehouse STRING, "
        "is_group BOOLEAN, disabled BOOLEAN"),
    "accounts": (
        "name STRING, account_name STRING, company STRING, parent_account STRING, "
        "root_type STRING, account_type STRING, is_group BOOLEAN"),
    "customers": (
        "name STRING, customer_name STRING, customer_group STRING, territory STRING, "
        "mobile_no STRING, disabled BOOLEAN, creation TIMESTAMP"),
    "item_catalog": (
        "name STRING, item_name STRING, item_group STRING, stock_uom STRING, category STRING, "
        "is_stock_item BOOLEAN, disabled BOOLEAN, reorder_point INT, "
        "valuation_rate DECIMAL(18,2), standard_rate DECIMAL(18,2), profit_margin DOUBLE, "
        "creation TIMESTAMP"),
    "bins": (
        "item_code STRING, warehouse STRING, actual_qty DECIMAL(18,3), "
        "reserved_qty DECIMAL(18,3), valuation_rate DECIMAL(18,2), modified TIMESTAMP"),
    "sales_invoices": (
        "name STRING, company STRING, customer STRING, posting_date DATE, creation TIMESTAMP, "
        "docstatus INT, status STRING, is_return BOOLEAN, currency STRING, "
        "net_total DECIMAL(18,2), total_taxes_and_charges DECIMAL(18,2), "
        "grand_total DECIMAL(18,2), outstanding_amount DECIMAL(18,2), payment_method STRING, "
        "taxes_and_charges STRING, "
        "taxes ARRAY<STRUCT<description: STRING, rate: DECIMAL(5,2), tax_amount: DECIMAL(18,2)>>, "
        "remarks STRING"),
    "sales_invoice_items": (
        "name STRING, parent STRING, idx INT, item_code STRING, item_name STRING, "
        "qty DECIMAL(18,3), uom STRING, rate DECIMAL(18,2), amount DECIMAL(18,2), "
        "valuation_rate DECIMAL(18,2), warehouse STRING"),
    "gl_entries": (
        "name STRING, company STRING, account STRING, posting_date DATE, "
        "debit DECIMAL(18,2), credit DECIMAL(18,2), is_cancelled BOOLEAN, voucher_type STRING, "
        "voucher_no STRING, party_type STRING, party STRING, remarks STRING, creation TIMESTAMP"),
    "purchase_invoices": (
        "name STRING, company STRING, supplier STRING, posting_date DATE, docstatus INT, "
        "is_return BOOLEAN, update_stock BOOLEAN, grand_total DECIMAL(18,2), "
        "outstanding_amount DECIMAL(18,2), "
        "items ARRAY<STRUCT<item_code: STRING, qty: DECIMAL(18,3), rate: DECIMAL(18,2)>>, "
        "creation TIMESTAMP"),
    "employees": (
        "name STRING, employee_name STRING, company STRING, status STRING, "
        "date_of_joining DATE, cell_number STRING"),
    "attendance": (
        "name STRING, employee STRING, employee_name STRING, company STRING, "
        "attendance_date DATE, status STRING, docstatus INT, late_entry BOOLEAN, "
        "creation TIMESTAMP"),
}

# The exports that the ingest job copies.
TABLES = tuple(TABLE_DDL)

# Documents that users hand in between two exports; jobs take them in and store the outcome.
TABLE_DDL |= {
    "purchase_receipts": (
        "name STRING, company STRING, supplier STRING, warehouse STRING, posting_date DATE, "
        "docstatus INT, is_return BOOLEAN, "
        "items ARRAY<STRUCT<item_code: STRING, qty: DECIMAL(18,3), rate: DECIMAL(18,2)>>, "
        "creation TIMESTAMP"),
    "report_requests": (
        "name STRING, company STRING, from_date DATE, to_date DATE, overrides STRING, "
        "creation TIMESTAMP"),
    "attendance_requests": (
        "name STRING, employee STRING, attendance_date DATE, status STRING, company STRING, "
        "creation TIMESTAMP"),
    "adviser_texts": (
        "name STRING, company STRING, from_date DATE, role STRING, body STRING, "
        "creation TIMESTAMP"),
}

# Folder partition column of invoice lines in ingested copies: the first day of
# the month of the line's invoice (null for lines without an invoice).
LINE_MONTH = "invoice_month"

# Tables whose feed may replay rows: rows sharing a name are identical copies.
REPLAYED_TABLES = ("sales_invoices", "sales_invoice_items")

# Metadata of a table's name column that says that no row is repeated.
UNIQUE = "unique"


def table_schema(name: str) -> str:
    """The declared schema of an operational table, as a DDL string."""
    return TABLE_DDL[name]


DAILY_SUMMARY_DDL = (
    "date DATE, company STRING, total_sales DECIMAL(28,2), total_invoices BIGINT, "
    "total_items_sold BIGINT, top_selling_item STRING, new_customers BIGINT, "
    "cash_collected DECIMAL(28,2), mobile_money_collected DECIMAL(28,2), "
    "bank_collected DECIMAL(28,2), credit_given DECIMAL(28,2)")

DAILY_SUMMARY_COLUMNS = (
    "date", "company", "total_sales", "total_invoices", "total_items_sold", "top_selling_item",
    "new_customers", "cash_collected", "mobile_money_collected", "bank_collected",
    "credit_given")

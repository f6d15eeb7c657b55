"""Financial, marketing and operating snapshots per company and period.

Every measure is computed once as a small per-period (or per-company) table;
snapshots join them to the period list, so a company without activity still
gets a row of zeros.  Balances (cash, receivables, payables, stock, staff)
ignore the period: past periods show current balances.  Stock value is one
global figure repeated on every row, joined as a one-row input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.customers import customer_growth_of, first_purchases_of
from tillbook.operators.inventory import stock_valuation
from tillbook.operators.ledger import (
    CASH_ACCOUNT_TYPES, NON_OPERATING_EXPENSE_TYPES, ledger_postings, payables, period_cogs_of,
)
from tillbook.operators.periods import PERIOD_KEYS, sum_over_periods
from tillbook.operators.sales import submitted_invoices
from tillbook.operators.workforce import headcount

FINANCIAL_MEASURES = ("revenue", "cogs", "opex", "cash", "receivables", "payables", "stock")
MARKETING_MEASURES = ("revenue", "cogs", "growth")
OPERATING_MEASURES = ("revenue", "cogs", "receivables", "payables", "stock", "staff")
ALL_MEASURES = tuple(dict.fromkeys(FINANCIAL_MEASURES + MARKETING_MEASURES + OPERATING_MEASURES))


HEAD_COLUMNS = ("name", "company", "customer", "posting_date", "net_total",
                "outstanding_amount")


def sales_days_of(heads: DataFrame) -> DataFrame:
    """Per company and day from distinct submitted invoice headers."""
    owed = F.col("outstanding_amount")
    return heads.groupBy("company", "posting_date").agg(
        F.sum("net_total").alias("revenue"), F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(owed > 0, owed)).alias("receivable"))


def ledger_days(gl_entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Counted postings per company and day: operating expenses and cash movement."""
    postings = ledger_postings(gl_entries, accounts)
    kind = F.col("account_type")
    is_opex = ((F.col("root_type") == F.lit("Expense")) & kind.isNotNull()
               & ~kind.isin(*NON_OPERATING_EXPENSE_TYPES))
    is_cash = kind.isin(*CASH_ACCOUNT_TYPES)
    return postings.where(is_opex | is_cash).groupBy("company", "posting_date").agg(
        F.sum(F.when(is_opex, F.col("amount"))).alias("opex"),
        F.sum(F.when(is_cash, F.col("amount"))).alias("cash"))


def period_measures(tables, periods: DataFrame, include=ALL_MEASURES) -> DataFrame:
    """Raw measures of each period: only those named in ``include`` are computed.

    Revenue, orders, receivables, cost of goods and buyer counts come from the
    invoice headers, operating expenses and cash from the ledger, and payables,
    staff and stock value from their own tables.
    """
    keys = list(PERIOD_KEYS)
    out = periods.select(*keys)
    heads = submitted_invoices(tables.sales_invoices, HEAD_COLUMNS)
    in_period, all_days = {}, {}
    if "revenue" in include:
        in_period.update(revenue="revenue", order_count="orders")
    if "receivables" in include:
        all_days.update(accounts_receivable="receivable")
    if in_period or all_days:
        out = out.join(sum_over_periods(periods, sales_days_of(heads), "posting_date",
                                        in_period, all_days), keys, "left")
    in_period, all_days = {}, {}
    if "opex" in include:
        in_period.update(operating_expenses="opex")
    if "cash" in include:
        all_days.update(cash_equivalents="cash")
    if in_period or all_days:
        out = out.join(sum_over_periods(
            periods, ledger_days(tables.gl_entries, tables.accounts), "posting_date",
            in_period, all_days), keys, "left")
    if "cogs" in include:
        out = out.join(period_cogs_of(periods, heads, tables.sales_invoice_items), keys, "left")
    if "growth" in include:
        out = out.join(customer_growth_of(periods, first_purchases_of(heads)), keys, "left")
    if "payables" in include:
        out = out.join(payables(tables.companies, tables.purchase_invoices), "company", "left")
    if "staff" in include:
        out = out.join(headcount(tables.companies, tables.employees), "company", "left")
    if "stock" in include:
        out = out.crossJoin(stock_valuation(tables.bins, tables.item_catalog))
    return out


def _d(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("double")


def _n(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


FINANCIAL_FIELDS = (
    "Revenue", "COGS", "Gross_Profit", "operating_expenses", "EBIT", "EBITDA",
    "Interest_Expense", "Net_Income", "cash_equivalents", "accounts_receivable", "inventory",
    "accounts_payable", "accrued_expenses", "fixed_assets_ppe", "intangible_assets",
    "shareholders_equity", "long_term_debt", "stock_price", "shares_outstanding")
MARKETING_FIELDS = (
    "revenue", "gross_profit", "gross_margin", "marketing_spend", "customers_start",
    "customers_end", "new_customers", "arpu", "expansion_revenue")
OPERATING_FIELDS = (
    "Revenue", "COGS", "Net_Income", "inventory", "accounts_receivable", "accounts_payable",
    "employees", "units_produced", "total_capacity", "defective_units", "orders_on_time",
    "orders_total")


def financial_columns() -> list[Column]:
    """Financial snapshot fields from raw measures, derived in doubles in order."""
    revenue, cogs, opex = _d("revenue"), _d("cogs"), _d("operating_expenses")
    cash, stock, ap = _d("cash_equivalents"), _d("inventory"), _d("accounts_payable")
    gross = revenue - cogs
    income = gross - opex
    zero = F.lit(0.0)
    values = {
        "Revenue": revenue, "COGS": cogs, "Gross_Profit": gross, "operating_expenses": opex,
        "EBIT": income, "EBITDA": income, "Interest_Expense": zero, "Net_Income": income,
        "cash_equivalents": cash, "accounts_receivable": _d("accounts_receivable"),
        "inventory": stock, "accounts_payable": ap, "accrued_expenses": zero,
        "fixed_assets_ppe": zero, "intangible_assets": zero,
        "shareholders_equity": cash + stock - ap, "long_term_debt": zero, "stock_price": zero,
        "shares_outstanding": zero,
    }
    return [values[f].alias(f) for f in FINANCIAL_FIELDS]


def marketing_columns() -> list[Column]:
    """Marketing snapshot fields: margin and revenue per customer are not rounded."""
    revenue = _d("revenue")
    gross = revenue - _d("cogs")
    end = _n("customers_end")
    zero = F.lit(0.0)
    values = {
        "revenue": revenue, "gross_profit": gross,
        "gross_margin": F.when(revenue > 0, F.try_divide(gross, revenue)).otherwise(zero),
        "marketing_spend": zero, "customers_start": _n("customers_start"),
        "customers_end": end, "new_customers": _n("new_customers"),
        "arpu": F.when(end > 0, F.try_divide(revenue, end.cast("double"))).otherwise(revenue),
        "expansion_revenue": zero,
    }
    return [values[f].alias(f) for f in MARKETING_FIELDS]


def operating_columns() -> list[Column]:
    """Operating snapshot fields: profit here does not subtract operating expenses."""
    revenue, cogs = _d("revenue"), _d("cogs")
    units, orders = _n("units_sold"), _n("order_count")
    values = {
        "Revenue": revenue, "COGS": cogs, "Net_Income": revenue - cogs,
        "inventory": _d("inventory"), "accounts_receivable": _d("accounts_receivable"),
        "accounts_payable": _d("accounts_payable"), "employees": _n("employees"),
        "units_produced": units, "total_capacity": units,
        "defective_units": F.lit(0).cast("long"), "orders_on_time": orders,
        "orders_total": orders,
    }
    return [values[f].alias(f) for f in OPERATING_FIELDS]


def financial_snapshot(tables, periods: DataFrame) -> DataFrame:
    m = period_measures(tables, periods, FINANCIAL_MEASURES)
    return m.select(*PERIOD_KEYS, *financial_columns())


def marketing_snapshot(tables, periods: DataFrame) -> DataFrame:
    m = period_measures(tables, periods, MARKETING_MEASURES)
    return m.select(*PERIOD_KEYS, *marketing_columns())


def operating_snapshot(tables, periods: DataFrame) -> DataFrame:
    m = period_measures(tables, periods, OPERATING_MEASURES)
    return m.select(*PERIOD_KEYS, *operating_columns())


def snapshot_structs(tables, periods: DataFrame) -> DataFrame:
    """All three snapshots per period as structs ``financial``, ``marketing``,
    ``operating``, from one shared set of measures.

    Field names differ only by case across snapshots (Revenue, revenue) and
    Spark resolves names without regard to case, so each snapshot stays in
    its own struct.
    """
    m = period_measures(tables, periods, ALL_MEASURES)
    return m.select(*PERIOD_KEYS,
                    F.struct(*financial_columns()).alias("financial"),
                    F.struct(*marketing_columns()).alias("marketing"),
                    F.struct(*operating_columns()).alias("operating"))

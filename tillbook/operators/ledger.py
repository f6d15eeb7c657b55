"""Ledger and balance measures: postings, expenses, cash, receivables, payables,
period revenue and cost of goods sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import trunc_to_long
from tillbook.operators.hierarchy import ancestors
from tillbook.operators.periods import sum_over_periods
from tillbook.operators.sales import MONEY, attach_lines, submitted_invoices

# Account types excluded from operating expenses (cost of sales and stock moves).
NON_OPERATING_EXPENSE_TYPES = ("Cost of Goods Sold", "Stock Adjustment")
CASH_ACCOUNT_TYPES = ("Cash", "Bank")


def ledger_postings(gl_entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Postings that count: not cancelled, on non-group known accounts, net amount."""
    postings = gl_entries.where(~F.col("is_cancelled")).select(
        "name", "company", "account", "posting_date",
        (F.col("debit") - F.col("credit")).alias("amount"))
    accts = accounts.where(~F.col("is_group")).select(
        F.col("name").alias("account"), "root_type", "account_type")
    return postings.join(accts, "account", "inner").select(
        "name", "company", "account", "posting_date", "amount", "root_type", "account_type")


def operating_expense_postings(gl_entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Expense postings other than cost of goods and stock adjustments.

    ``NOT IN`` semantics: an expense account with a null type is dropped, one
    with a blank type is kept.
    """
    return ledger_postings(gl_entries, accounts).where(
        (F.col("root_type") == F.lit("Expense")) & F.col("account_type").isNotNull()
        & ~F.col("account_type").isin(*NON_OPERATING_EXPENSE_TYPES))


def operating_expenses(periods: DataFrame, gl_entries: DataFrame,
                       accounts: DataFrame) -> DataFrame:
    """Operating expenses (debit - credit) per company and period."""
    daily = operating_expense_postings(gl_entries, accounts).groupBy(
        "company", "posting_date").agg(F.sum("amount").alias("amount"))
    out = sum_over_periods(periods, daily, "posting_date", {"operating_expenses": "amount"})
    return out.select("company", "from_date", "to_date",
                      F.col("operating_expenses").cast("decimal(38,2)"))


def _per_company(companies: DataFrame, values: DataFrame, column: str, dtype: str) -> DataFrame:
    keys = companies.select(F.col("name").alias("company"))
    return keys.join(values, "company", "left").select(
        "company", F.coalesce(F.col(column), F.lit(0)).cast(dtype).alias(column))


def cash_balance(companies: DataFrame, gl_entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cash and bank balance per company over the whole ledger."""
    values = ledger_postings(gl_entries, accounts).where(
        F.col("account_type").isin(*CASH_ACCOUNT_TYPES)).groupBy("company").agg(
        F.sum("amount").alias("cash_equivalents"))
    return _per_company(companies, values, "cash_equivalents", "decimal(38,2)")


def receivables(companies: DataFrame, invoices: DataFrame) -> DataFrame:
    """Positive outstanding balances of submitted sales invoices per company, all dates."""
    heads = submitted_invoices(invoices, ("name", "company", "outstanding_amount"),
                               F.col("outstanding_amount") > 0)
    values = heads.groupBy("company").agg(F.sum("outstanding_amount").alias("accounts_receivable"))
    return _per_company(companies, values, "accounts_receivable", MONEY)


def payables(companies: DataFrame, purchase_invoices: DataFrame) -> DataFrame:
    """Positive outstanding balances of submitted purchase invoices per company."""
    values = purchase_invoices.where(
        (F.col("docstatus") == 1) & (F.col("outstanding_amount") > 0)).groupBy("company").agg(
        F.sum("outstanding_amount").alias("accounts_payable"))
    return _per_company(companies, values, "accounts_payable", MONEY)


def period_revenue(periods: DataFrame, invoices: DataFrame) -> DataFrame:
    """Revenue before tax (net_total) and order count per company and period."""
    heads = submitted_invoices(invoices, ("name", "company", "posting_date", "net_total"))
    daily = heads.groupBy("company", "posting_date").agg(
        F.sum("net_total").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    out = sum_over_periods(periods, daily, "posting_date",
                           {"revenue": "revenue", "order_count": "orders"})
    return out.select("company", "from_date", "to_date", F.col("revenue").cast(MONEY),
                      F.col("order_count").cast("long"))


def period_cogs(periods: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Cost of goods sold (line cost * qty) and units sold per company and period."""
    heads = submitted_invoices(invoices, ("name", "company", "posting_date"))
    return period_cogs_of(periods, heads, lines)


def period_cogs_of(periods: DataFrame, heads: DataFrame, lines: DataFrame) -> DataFrame:
    """Cost of goods sold and units sold from distinct submitted invoice headers."""
    sold = attach_lines(heads.select("name", "company", "posting_date"), lines,
                        ("qty", "valuation_rate"))
    daily = sold.groupBy("company", "posting_date").agg(
        F.sum(F.col("valuation_rate") * F.col("qty")).alias("cogs"),
        F.sum("qty").alias("qty"))
    out = sum_over_periods(periods, daily, "posting_date", {"cogs": "cogs", "qty": "qty"})
    return out.select("company", "from_date", "to_date",
                      F.col("cogs").cast("decimal(38,5)"),
                      trunc_to_long(F.col("qty")).alias("units_sold"))


BALANCE_FIGURES = ("opening", "debit", "credit")


def account_movements(gl_entries: DataFrame, date_from, date_to) -> DataFrame:
    """Per account, from postings that are not cancelled: the net amount before a
    period and the debits and credits within it (both days included)."""
    before = F.col("posting_date") < F.lit(date_from)
    rows = gl_entries.where(~F.col("is_cancelled") & (F.col("posting_date") <= F.lit(date_to)))
    return rows.groupBy("account").agg(
        F.sum(F.when(before, F.col("debit") - F.col("credit"))).alias("opening"),
        F.sum(F.when(~before, F.col("debit"))).alias("debit"),
        F.sum(F.when(~before, F.col("credit"))).alias("credit"))


def trial_balance(accounts: DataFrame, gl_entries: DataFrame, date_from, date_to) -> DataFrame:
    """Opening balance, movements and closing balance of every account.

    Postings are reduced to one row per account first.  A group account shows the
    totals of all non-group accounts below it at any depth, each counted once even where
    parents form a loop; postings made on a group account itself do not count.
    """
    own = accounts.where(~F.col("is_group")).select(F.col("name").alias("account")).join(
        account_movements(gl_entries, date_from, date_to), "account")
    above = ancestors(accounts.select("name", "parent_account"), "name", "parent_account")
    groups = accounts.where("is_group").select(F.col("name").alias("ancestor"))
    below = own.join(above.withColumnRenamed("name", "account"), "account").join(
        groups, "ancestor", "left_semi").groupBy(F.col("ancestor").alias("account")).agg(
        *[F.sum(f).alias(f) for f in BALANCE_FIGURES])
    figures = own.unionByName(below)
    rows = accounts.select(F.col("name").alias("account"), "company", "root_type", "is_group").join(
        figures, "account", "left").select(
        "account", "company", "root_type", "is_group",
        *[F.coalesce(f, F.lit(0)).cast("decimal(38,2)").alias(f) for f in BALANCE_FIGURES])
    closing = F.col("opening") + F.col("debit") - F.col("credit")
    return rows.withColumn("closing", closing.cast("decimal(38,2)"))

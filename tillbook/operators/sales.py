"""Sales measures: submitted invoices, lines, daily and monthly totals, payment
buckets, item quantities, the top item and the daily close figures.

Invoice feeds replay rows, so every measure starts from ``submitted_invoices``
(one row per invoice name) and never sums a header amount after joining lines:
headers and lines are aggregated separately and joined afterwards.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import trunc_to_long, utc_date
from tillbook.schemas import LINE_MONTH, UNIQUE

WALK_IN_CUSTOMER = "Walk-in Customer"

INVOICE_COLUMNS = ("name", "company", "customer", "posting_date", "net_total", "grand_total",
                   "outstanding_amount", "payment_method")

LINE_COLUMNS = ("item_code", "item_name", "qty", "valuation_rate", "amount")

# Payment labels that have their own bucket in the daily close; every other
# label (including null, blank and other spellings) is counted as cash.
PAYMENT_BUCKETS = {
    "Mobile Money": "mobile_money_collected",
    "Bank Transfer": "bank_collected",
    "Credit": "credit_given",
}
CASH_BUCKET = "cash_collected"
BUCKET_COLUMNS = (CASH_BUCKET, "mobile_money_collected", "bank_collected", "credit_given")

# Optional correction: the long mobile-money label offered by the invoice form.
MOBILE_MONEY_ALIASES = {"Mobile Money (Telebirr / CBE Birr)": "Mobile Money"}

MONEY = "decimal(28,2)"

# Up to this length, a range of days is small enough to pick its lines before anything else.
SHORT_RANGE = timedelta(days=31)


def submitted_invoices(invoices: DataFrame, columns=INVOICE_COLUMNS,
                       condition: Column | None = None) -> DataFrame:
    """Submitted (docstatus 1) invoices, one row per name, with ``columns``.

    Replayed copies are identical, so the projection and any ``condition`` are
    applied before de-duplication: only the needed columns are shuffled, and
    date predicates reach the Parquet scan.
    """
    rows = invoices.where(F.col("docstatus") == F.lit(1))
    if condition is not None:
        rows = rows.where(condition)
    return distinct_copies(rows.select(*columns))


def distinct_copies(rows: DataFrame) -> DataFrame:
    """Drop replayed rows of a projection that includes the row's name.

    Rows sharing a name are identical copies, so removing exact duplicates of
    the projection keeps one row per name.  ``distinct`` plans as a hash
    aggregate with a map-side pass: every task collapses the copies it reads
    before the shuffle, so even a group of copies holding a large share of all
    rows sends one row per task instead of landing on a single reducer.
    Tables marked as free of repeats (ingested copies) pass without that shuffle.
    """
    return rows if rows.schema["name"].metadata.get(UNIQUE) else rows.distinct()


def attach_grouped_lines(heads: DataFrame, lines: DataFrame, line_columns, group: tuple[str, ...],
                         months: tuple | None = None) -> DataFrame:
    """Like ``attach_lines``, for long ranges of days whose lines are then aggregated by ``group``.

    Copies of a line share its group, so they are removed where the groups come together.  One
    sort serves that and the aggregation, and no task holds its lines in hash tables as well.
    """
    head_cols = [c for c in heads.columns if c != "name"]
    picked = _lines_of_months(lines, months).select("name", "parent", *line_columns)
    joined = picked.join(heads.withColumnRenamed("name", "parent"), "parent", "inner")
    if not picked.schema["name"].metadata.get(UNIQUE):
        joined = joined.repartition(*group).dropDuplicates([*group, "parent", "name"])
    return joined.select("name", "parent", *head_cols, *line_columns)


def _lines_of_months(lines: DataFrame, months: tuple | None) -> DataFrame:
    if months is not None and LINE_MONTH in lines.columns:
        first, last = months
        if first is not None:
            lines = lines.where(F.col(LINE_MONTH) >= F.trunc(F.lit(first), "month"))
        if last is not None:
            lines = lines.where(F.col(LINE_MONTH) <= F.trunc(F.lit(last), "month"))
    return lines


def attach_lines(heads: DataFrame, lines: DataFrame, line_columns=LINE_COLUMNS,
                 selective: bool = False, months: tuple | None = None) -> DataFrame:
    """Lines of the given (already distinct) invoices, one row per line name.

    Replayed line copies are removed before the join, so the join and every
    later aggregate see each line once.  When ``heads`` is a selection of days,
    ``selective`` first keeps only lines whose
    parent is among them (a semi-join, broadcast by Spark when the selection
    is small), so de-duplication shuffles that selection's lines instead of
    the whole table.  ``months`` (first and last day of the selection, None where open) prunes
    lines stored by invoice month, as the ingest job lays them out.
    """
    head_cols = [c for c in heads.columns if c != "name"]
    keyed = heads.withColumnRenamed("name", "parent")
    picked = _lines_of_months(lines, months).select("name", "parent", *line_columns)
    if selective:
        picked = picked.join(keyed.select("parent"), "parent", "left_semi")
    picked = distinct_copies(picked)
    joined = picked.join(keyed, "parent", "inner")
    return joined.select("name", "parent", *head_cols, *line_columns)


def sales_lines(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Each distinct line of a submitted invoice with the invoice's company and date."""
    heads = submitted_invoices(invoices, ("name", "company", "posting_date"))
    return attach_lines(heads, lines).select(
        "name", "parent", "company", "posting_date", "item_code", "item_name", "qty",
        "valuation_rate", "amount")


def daily_sales(invoices: DataFrame) -> DataFrame:
    """Sales including tax and invoice count per company and posting day."""
    heads = submitted_invoices(invoices, ("name", "company", "posting_date", "grand_total"))
    return heads.groupBy("company", "posting_date").agg(
        F.sum("grand_total").cast(MONEY).alias("total_sales"),
        F.count(F.lit(1)).alias("invoice_count"))


def monthly_sales(invoices: DataFrame) -> DataFrame:
    """Sales including tax per company and calendar month, every day of the month counted."""
    heads = submitted_invoices(invoices, ("name", "company", "posting_date", "grand_total"))
    return heads.groupBy("company", F.trunc("posting_date", "month").alias("month")).agg(
        F.sum("grand_total").cast(MONEY).alias("monthly_sales"),
        F.count(F.lit(1)).alias("invoice_count"))


def payment_label(method: Column, aliases: dict[str, str] | None = None) -> Column:
    """The payment label after exact-match aliasing (no trimming or case folding)."""
    if not aliases:
        return method
    mapped = None
    for source, target in aliases.items():
        mapped = (F.when(method == F.lit(source), F.lit(target)) if mapped is None
                  else mapped.when(method == F.lit(source), F.lit(target)))
    return mapped.otherwise(method)


def payment_bucket_sums(amount: str = "grand_total", method: str = "payment_method",
                        aliases: dict[str, str] | None = None) -> list[Column]:
    """Four aggregate expressions splitting ``amount`` by exact payment label."""
    label = payment_label(F.col(method), aliases)
    exprs = []
    for bucket in BUCKET_COLUMNS:
        if bucket == CASH_BUCKET:
            hit = ~F.coalesce(label.isin(list(PAYMENT_BUCKETS)), F.lit(False))
        else:
            source = next(k for k, v in PAYMENT_BUCKETS.items() if v == bucket)
            hit = F.coalesce(label == F.lit(source), F.lit(False))
        exprs.append(F.coalesce(F.sum(F.when(hit, F.col(amount))), F.lit(0))
                     .cast(MONEY).alias(bucket))
    return exprs


def payment_breakdown(invoices: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Each company-day's sales split into cash, mobile money, bank and credit."""
    heads = submitted_invoices(
        invoices, ("name", "company", "posting_date", "grand_total", "payment_method"))
    return heads.groupBy("company", "posting_date").agg(*payment_bucket_sums(aliases=aliases))


def item_quantities_of(lines_with_heads: DataFrame) -> DataFrame:
    """Quantity, smallest name and line count per company, day and item code."""
    return lines_with_heads.groupBy("company", "posting_date", "item_code").agg(
        F.sum("qty").cast("decimal(28,3)").alias("quantity"),
        F.min("item_name").alias("item_name"),
        F.count(F.lit(1)).alias("line_count"))


def item_quantities(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Quantity sold per company, day and item code on submitted invoices."""
    return item_quantities_of(sales_lines(invoices, lines)).select(
        "company", "posting_date", "item_code", "item_name", "quantity", "line_count")


def _top_struct() -> Column:
    # Smallest (-quantity, item_code) is the highest quantity, smallest code on ties.
    return F.min(F.struct((-F.col("quantity")).alias("neg_quantity"), F.col("item_code"),
                          F.col("item_name"), F.col("quantity"))).alias("top")


def top_selling_item_of(quantities: DataFrame) -> DataFrame:
    """The top item per company and day from per-item quantities."""
    return quantities.groupBy("company", "posting_date").agg(_top_struct()).select(
        "company", "posting_date", F.col("top.item_code").alias("item_code"),
        F.col("top.item_name").alias("item_name"),
        F.col("top.quantity").alias("total_quantity"))


def top_selling_item(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Name the item with the largest quantity sold per company and day."""
    return top_selling_item_of(item_quantities_of(sales_lines(invoices, lines)))


def daily_new_customers(customers: DataFrame) -> DataFrame:
    """Customers created per UTC calendar day, all shops together."""
    return customers.groupBy(utc_date("creation").alias("creation_date")).agg(
        F.count(F.lit(1)).alias("new_customers"))


def daily_summary(companies: DataFrame, customers: DataFrame, invoices: DataFrame,
                  lines: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Daily close figures per trading company and posting day.

    One row per non-group company and day with a submitted invoice: totals,
    payment buckets, items sold (exact sum truncated toward zero), the top item
    and the customers created that day across all shops.  ``date_from`` and
    ``date_to`` (inclusive) restrict the days and are pushed to the scan.
    """
    condition = None
    if date_from is not None:
        condition = F.col("posting_date") >= F.lit(date_from)
    if date_to is not None:
        upper = F.col("posting_date") <= F.lit(date_to)
        condition = upper if condition is None else condition & upper
    heads = submitted_invoices(
        invoices, ("name", "company", "posting_date", "grand_total", "payment_method"),
        condition)
    trading = companies.where(~F.col("is_group")).select(F.col("name").alias("company"))
    heads = heads.join(trading, "company", "left_semi")

    totals = heads.groupBy("company", "posting_date").agg(
        F.sum("grand_total").cast(MONEY).alias("total_sales"),
        F.count(F.lit(1)).alias("total_invoices"),
        *payment_bucket_sums())

    sold, columns = heads.select("name", "company", "posting_date"), ("item_code", "item_name", "qty")
    months = (date_from, date_to)
    if None not in months and date_to - date_from > SHORT_RANGE:
        sold = attach_grouped_lines(sold, lines, columns, ("company", "posting_date", "item_code"),
                                    months)
    else:
        sold = attach_lines(sold, lines, columns, selective=condition is not None, months=months)
    quantities = item_quantities_of(sold)
    items = quantities.groupBy("company", "posting_date").agg(
        trunc_to_long(F.sum("quantity")).alias("total_items_sold"), _top_struct())

    new_customers = daily_new_customers(customers).withColumnRenamed(
        "creation_date", "posting_date")

    joined = (totals.join(items, ["company", "posting_date"], "left")
              .join(new_customers, "posting_date", "left"))
    return joined.select(
        F.col("posting_date").alias("date"), "company", "total_sales", "total_invoices",
        F.coalesce("total_items_sold", F.lit(0)).cast("long").alias("total_items_sold"),
        F.col("top.item_name").alias("top_selling_item"),
        F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
        *BUCKET_COLUMNS)


def entered_in_time(invoices: DataFrame) -> DataFrame:
    """Invoices entered no later than their posting day (UTC)."""
    return invoices.where(utc_date("creation") <= F.col("posting_date"))


ROLLED_UP = ("total_sales", "total_invoices", "total_items_sold", "new_customers", *BUCKET_COLUMNS)


def monthly_close_rollup(companies: DataFrame, invoices: DataFrame, summaries: DataFrame,
                         counted: DataFrame) -> DataFrame:
    """Stored daily summaries per trading company and month, checked against all submitted invoices.

    ``counted`` names the invoices that the summaries hold, so the check goes invoice by invoice:
    a late one is missing even where a cancelled one keeps the number the same.
    """
    keys = ["company", "month"]
    trading = companies.where(~F.col("is_group")).select(F.col("name").alias("company"))
    heads = submitted_invoices(invoices, ("name", "company", "posting_date", "grand_total"))
    heads = heads.join(trading, "company", "left_semi").join(
        counted.select("name", F.lit(True).alias("counted")), "name", "left")
    sold = heads.groupBy("company", F.trunc("posting_date", "month").alias("month")).agg(
        F.sum("grand_total").cast(MONEY).alias("monthly_sales"),
        F.count_if(F.col("counted").isNull()).alias("missing_invoices"))
    closed = summaries.groupBy("company", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("closed_days"), *[F.sum(c).alias(c) for c in ROLLED_UP])
    counts = {"closed_days", "total_invoices", "total_items_sold", "new_customers"}
    rows = sold.join(closed, keys, "left").select(*keys, *[
        F.coalesce(c, F.lit(0)).cast("long" if c in counts else "decimal(38,2)").alias(c)
        for c in ("closed_days", *ROLLED_UP)], "monthly_sales", "missing_invoices")
    missing = (F.col("monthly_sales") - F.col("total_sales")).cast("decimal(38,2)")
    return rows.select(*keys, "closed_days", *ROLLED_UP, "monthly_sales", missing.alias("missing_sales"),
                       "missing_invoices", ((missing == 0) & (F.col("missing_invoices") == 0)).alias("matches"))

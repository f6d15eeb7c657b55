"""Stock: low-stock bins, counts, reports and digests, stock value, item markup
and received goods.

A bin is judged on its own quantity, never on the item's total over
warehouses, and items without a bin never appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import blank_or_null
from tillbook.operators.onboarding import default_warehouses
from tillbook.operators.sales import attach_lines, submitted_invoices

ITEM_FIELDS = ("item_code", "item_name", "actual_qty", "reorder_point", "warehouse")


def stocked_items(catalog: DataFrame) -> DataFrame:
    """Enabled stock items of the catalogue."""
    return catalog.where(F.col("is_stock_item") & ~F.col("disabled"))


def low_stock_bins(bins: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every bin at or below its item's positive reorder point."""
    items = stocked_items(catalog).where(F.col("reorder_point") > 0).select(
        F.col("name").alias("item_code"), "item_name", "reorder_point")
    stock = bins.select("item_code", "warehouse", "actual_qty")
    return stock.join(items, "item_code", "inner").where(
        F.col("actual_qty") <= F.col("reorder_point")).select(
        "item_code", "warehouse", "item_name", "actual_qty", "reorder_point")


def low_stock_count(bins: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exactly one row: distinct items with at least one low bin, no limit."""
    return low_stock_bins(bins, catalog).agg(
        F.count_distinct("item_code").cast("long").alias("low_stock_count"))


def low_stock_report(bins: DataFrame, catalog: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` low bins furthest below their reorder point, ranked from 1."""
    order = [(F.col("actual_qty") - F.col("reorder_point")).asc(), F.col("item_code").asc(),
             F.col("warehouse").asc()]
    top = low_stock_bins(bins, catalog).orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "item_code", "item_name", "actual_qty", "reorder_point",
                         "warehouse")


def digest_of(report: DataFrame, shown: int = 5) -> DataFrame:
    """First ``shown`` report rows and how many more follow; no row for an empty report."""
    collected = report.agg(
        F.sort_array(F.collect_list(F.struct("rank", *ITEM_FIELDS))).alias("rows"),
        F.count(F.lit(1)).alias("n"))
    first = F.transform(F.slice("rows", 1, shown),
                        lambda r: F.struct(*[r[f].alias(f) for f in ITEM_FIELDS]))
    return collected.where(F.col("n") > 0).select(
        first.alias("first_items"),
        F.greatest(F.col("n") - F.lit(shown), F.lit(0)).cast("long").alias("more_count"))


def low_stock_digest(bins: DataFrame, catalog: DataFrame, limit: int = 50,
                     shown: int = 5) -> DataFrame:
    """Short alert: the first bins of the low-stock report and the count of the rest."""
    return digest_of(low_stock_report(bins, catalog, limit), shown)


def stock_valuation(bins: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row: stock on hand valued at the catalogue's (not the bin's) rate."""
    items = stocked_items(catalog).select(F.col("name").alias("item_code"),
                                          F.col("valuation_rate").alias("item_rate"))
    valued = bins.select("item_code", "actual_qty").join(items, "item_code", "inner")
    return valued.agg(F.coalesce(F.sum(F.col("actual_qty") * F.col("item_rate")), F.lit(0))
                      .cast("decimal(38,5)").alias("inventory"))


def item_markup(catalog: DataFrame) -> DataFrame:
    """Markup percent over cost, rounded to 2 places with ties toward +infinity.

    Computed only where selling price and cost are both positive; elsewhere the
    stored value is kept, null included.
    """
    price = F.col("standard_rate").cast("double")
    cost = F.col("valuation_rate").cast("double")
    markup = (price - cost) / cost * F.lit(100.0)
    rounded = F.floor(markup * F.lit(100.0) + F.lit(0.5)).cast("double") / F.lit(100.0)
    ok = (F.col("standard_rate") > 0) & (F.col("valuation_rate") > 0)
    return catalog.select(
        F.col("name").alias("item_code"),
        F.when(F.coalesce(ok, F.lit(False)), rounded).otherwise(F.col("profit_margin"))
        .alias("profit_margin"))


def goods_received(purchase_invoices: DataFrame) -> DataFrame:
    """Line count and total received quantity (null counted as 0) per purchase invoice."""
    zero = F.lit(0).cast("decimal(28,3)")
    total = F.aggregate(
        "items", zero,
        lambda acc, x: (acc + F.coalesce(x["qty"], F.lit(0))).cast("decimal(28,3)"))
    return purchase_invoices.select(
        "name",
        F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size("items")).cast("long")
        .alias("line_count"),
        F.coalesce(total, zero).alias("total_qty"))


def complete_receipts(receipts: DataFrame, companies: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Submitted purchase receipts with missing companies and warehouses filled in.

    Null and white space count as missing.  The company comes from the receipt's warehouse, the
    warehouse from the company's default one; what neither gives stays null.
    """
    def given(name: str):
        return F.when(~blank_or_null(name), F.col(name))

    owners = warehouses.select(F.col("name").alias("warehouse"), F.col("company").alias("_owner"))
    defaults = default_warehouses(companies, warehouses).withColumnRenamed("warehouse", "_default")
    rows = receipts.where(F.col("docstatus") == 1).withColumns({c: given(c) for c in ("company", "warehouse")})
    rows = rows.join(owners, "warehouse", "left").withColumn("company", F.coalesce("company", "_owner"))
    rows = rows.join(defaults, "company", "left").withColumn("warehouse", F.coalesce("warehouse", "_default"))
    return rows.select(*receipts.columns)


def receipt_entries(receipts: DataFrame, catalog: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Each item entry of completed receipts, with the ``reason`` why it cannot be booked (null if it can)."""
    entries = receipts.select(F.col("name").alias("receipt"), "warehouse", F.posexplode("items").alias("position", "item"))
    entries = entries.select("receipt", "position", "warehouse", "item.item_code",
                             F.coalesce("item.qty", F.lit(0)).cast("decimal(18,3)").alias("qty"))
    items = catalog.select(F.col("name").alias("item_code"), "is_stock_item")
    places = warehouses.select(F.col("name").alias("warehouse"), "is_group")
    rows = entries.join(items, "item_code", "left").join(places, "warehouse", "left")
    reason = (F.when(F.col("is_stock_item").isNull(), F.lit("unknown item"))
              .when(~F.col("is_stock_item"), F.lit("not a stock item"))
              .when(F.col("warehouse").isNull(), F.lit("no warehouse"))
              .when(F.col("is_group").isNull(), F.lit("unknown warehouse"))
              .when(F.col("is_group"), F.lit("group warehouse")))
    return rows.select("receipt", "position", "item_code", "warehouse", "qty", reason.alias("reason"))


def received_stock(bins: DataFrame, entries: DataFrame) -> DataFrame:
    """Every bin before and after booking entries; items new to a warehouse get a bin.

    Entries are summed per item and warehouse first, so a staple item bought everywhere meets its bins once.
    """
    received = entries.where("reason is null").groupBy("item_code", "warehouse").agg(F.sum("qty").alias("received_qty"))
    rows = bins.select("item_code", "warehouse", F.col("actual_qty").alias("previous_qty")).join(
        received, ["item_code", "warehouse"], "full")
    previous = F.coalesce("previous_qty", F.lit(0)).cast("decimal(18,3)")
    booked = F.coalesce("received_qty", F.lit(0)).cast("decimal(28,3)")
    return rows.select("item_code", "warehouse", previous.alias("previous_qty"), booked.alias("received_qty"),
                       (previous + booked).cast("decimal(29,3)").alias("actual_qty"))


def updated_bins(bins: DataFrame, changes: DataFrame, modified) -> DataFrame:
    """The bins table after ``received_stock``; bins that received nothing stay as they are."""
    keys = ["item_code", "warehouse"]
    rows = changes.select(*keys, "received_qty", F.col("actual_qty").alias("_new")).join(bins, keys, "left")
    same = (F.col("received_qty") == 0) & F.col("modified").isNotNull()
    return rows.select(
        *keys, F.col("_new").cast("decimal(18,3)").alias("actual_qty"),
        F.coalesce("reserved_qty", F.lit(0)).cast("decimal(18,3)").alias("reserved_qty"), "valuation_rate",
        F.when(same, F.col("modified")).otherwise(modified).alias("modified"))


def last_purchases(purchase_invoices: DataFrame) -> DataFrame:
    """Supplier, rate and date of each item's last purchase in any shop, returns left out.

    The latest posting date counts, then the largest invoice name, then the last entry of the invoice.
    """
    bought = purchase_invoices.where((F.col("docstatus") == 1) & ~F.col("is_return"))
    entries = bought.select("posting_date", "name", "supplier", F.posexplode("items").alias("position", "item"))
    last = F.max(F.struct("posting_date", "name", "position", "supplier", F.col("item.rate").alias("rate")))
    return entries.groupBy("item.item_code").agg(last.alias("last")).select(
        "item_code", F.col("last.supplier").alias("last_supplier"), F.col("last.rate").alias("last_rate"),
        F.col("last.posting_date").alias("last_purchase"))


def restock_list(bins: DataFrame, catalog: DataFrame, warehouses: DataFrame, invoices: DataFrame,
                 lines: DataFrame, purchase_invoices: DataFrame, sold_from, sold_to) -> DataFrame:
    """What every low bin lacks, what it sold in a span of days, and the item's last purchase."""
    heads = submitted_invoices(invoices, ("name", "posting_date"), F.col("posting_date").between(sold_from, sold_to))
    sold = attach_lines(heads, lines, ("item_code", "warehouse", "qty"), selective=True, months=(sold_from, sold_to))
    sold = sold.groupBy("item_code", "warehouse").agg(F.sum("qty").alias("sold"))
    places = warehouses.select(F.col("name").alias("warehouse"), "company")
    rows = low_stock_bins(bins, catalog).join(places, "warehouse", "left").join(
        sold, ["item_code", "warehouse"], "left").join(last_purchases(purchase_invoices), "item_code", "left")
    return rows.select(
        "item_code", "warehouse", "item_name", "company",
        (F.col("reorder_point") - F.col("actual_qty")).cast("decimal(19,3)").alias("shortage"),
        F.coalesce("sold", F.lit(0)).cast("decimal(28,3)").alias("sold_30_days"),
        "last_supplier", "last_rate", "last_purchase")

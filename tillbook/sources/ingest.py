"""Ingest: typed copies of the raw exports, with replayed invoice rows removed.

The stored folder is laid out for the daily jobs that read it afterwards
(``Tables(spark, out_dir)`` reads it like the raw exports):

* invoices and ledger postings are range-partitioned and sorted by posting
  date, so each file covers a short span of days and a date predicate skips
  whole files and row groups by their min/max statistics;
* invoice lines, which carry no date of their own, are stored in folders by the
  month of their invoice (``invoice_month``, null for lines without an
  invoice), so a one-day close reads one month of lines instead of all of them.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schemas import LINE_MONTH, REPLAYED_TABLES, TABLES
from tillbook.sources.tables import read_table


# Columns the stored copies are range-partitioned and sorted by.  The name comes
# last so that even one busy shop-day can be split between several tasks.
_DATE_ORDER = {
    "sales_invoices": ("posting_date", "company", "name"),
    "gl_entries": ("posting_date", "company", "name"),
    "attendance": ("attendance_date", "name"),
}


def in_order(rows: DataFrame, keys: tuple[str, ...], replayed: bool = False) -> DataFrame:
    """The rows range-partitioned and sorted by ``keys``; copies of a ``replayed`` feed dropped.

    Rows of a replayed feed that share a name are identical, so keeping one
    row per name removes exactly the repeated rows.  Copies also share the keys and so
    fall into the same range: removing them there needs no shuffle of its own.  Nothing else
    changes: blanks, white space, nulls and out-of-domain values stay as delivered.
    """
    rows = rows.repartitionByRange(*keys)
    if replayed:
        rows = rows.dropDuplicates(list(dict.fromkeys([*keys, "name"])))
    return rows.sortWithinPartitions(*keys)


def with_invoice_month(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """The lines with the month of their invoice; ``invoices`` has one row per name."""
    # An already ingested folder carries the month; it is recomputed, not doubled.
    lines = lines.drop(LINE_MONTH)
    months = invoices.select(F.col("name").alias("parent"),
                             F.trunc("posting_date", "month").alias(LINE_MONTH))
    return lines.join(months, "parent", "left").select(*lines.columns, LINE_MONTH)


def ingest_sources(spark: SparkSession, base_dir: str, out_dir: str,
                   tables=TABLES) -> DataFrame:
    """Store typed tables as ``<out_dir>/<name>.parquet`` and report row counts.

    A type that differs from the declared schema fails the read of that table.
    Returns one row per table: table_name, row_count (rows stored) and
    distinct_first_column (distinct values of its first column), both counted
    from the stored copy.
    """
    counts = []
    stored_invoices = None
    order = list(tables)
    if "sales_invoices" in order and "sales_invoice_items" in order:
        # Invoices first: lines take their month from the stored invoices.
        order.remove("sales_invoices")
        order.insert(0, "sales_invoices")
    for name in order:
        target = os.path.join(out_dir, f"{name}.parquet")
        df = read_table(spark, base_dir, name)
        writer = None
        if name in _DATE_ORDER:
            df = in_order(df, _DATE_ORDER[name], name in REPLAYED_TABLES)
        if name == "sales_invoice_items":
            invoices = stored_invoices if stored_invoices is not None else read_table(
                spark, base_dir, "sales_invoices").dropDuplicates(["name"])
            # Range partitions over (month, invoice) keep each task within one
            # or two month folders while splitting a busy month between tasks.
            df = in_order(with_invoice_month(df, invoices), (LINE_MONTH, "parent"), True)
            writer = df.write.partitionBy(LINE_MONTH)
        (writer or df.write).mode("errorifexists").parquet(target)
        stored = read_table(spark, out_dir, name)
        if name == "sales_invoices":
            stored_invoices = stored
        first = stored.columns[0]
        counts.append(stored.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col(first)).alias("distinct_first_column")))
    return reduce(DataFrame.unionByName, counts)

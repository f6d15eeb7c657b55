"""The shop dashboard for every company on one day, and its activity flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.inventory import low_stock_count
from tillbook.operators.sales import (
    MONEY, attach_lines, item_quantities_of, submitted_invoices, top_selling_item_of,
)
from tillbook.operators.workforce import headcount


def _month_bounds(day: dt.date) -> tuple[dt.date, dt.date]:
    first = day.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def dashboard(companies: DataFrame, invoices: DataFrame, lines: DataFrame, bins: DataFrame,
              catalog: DataFrame, employees: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per company: day and month sales, invoices today, low stock,
    outstanding credit, active staff and the day's top item.

    The four invoice measures share one conditional aggregate.  The month
    counts every day of the calendar month, later days included.  Low stock
    is one global count repeated on every row (joined as a one-row input).
    """
    first, last = _month_bounds(as_of)
    today = F.col("posting_date") == F.lit(as_of)
    in_month = F.col("posting_date").between(F.lit(first), F.lit(last))
    heads = submitted_invoices(invoices, ("name", "company", "posting_date", "grand_total",
                                          "outstanding_amount"),
                               in_month | (F.col("outstanding_amount") > 0))
    measures = heads.groupBy("company").agg(
        F.sum(F.when(today, F.col("grand_total"))).alias("todays_sales"),
        F.sum(F.when(in_month, F.col("grand_total"))).alias("monthly_sales"),
        F.count(F.when(today, F.lit(1))).alias("invoices_today"),
        F.sum(F.when(F.col("outstanding_amount") > 0, F.col("outstanding_amount")))
        .alias("outstanding_credit"))

    day_heads = submitted_invoices(invoices, ("name", "company", "posting_date"), today)
    top = top_selling_item_of(item_quantities_of(
        attach_lines(day_heads, lines, ("item_code", "item_name", "qty"), selective=True,
                     months=(as_of, as_of)))).select(
        "company", F.col("item_name").alias("top_item"))

    staff = headcount(companies, employees)
    low = low_stock_count(bins, catalog)
    rows = (companies.select(F.col("name").alias("company"))
            .join(measures, "company", "left")
            .join(top, "company", "left")
            .join(staff, "company", "left")
            .crossJoin(low))
    zero = F.lit(0)
    return rows.select(
        "company",
        F.coalesce("todays_sales", zero).cast(MONEY).alias("todays_sales"),
        F.coalesce("monthly_sales", zero).cast(MONEY).alias("monthly_sales"),
        F.coalesce("invoices_today", zero).cast("long").alias("invoices_today"),
        F.col("low_stock_count").cast("long"),
        F.coalesce("outstanding_credit", zero).cast(MONEY).alias("outstanding_credit"),
        F.coalesce("employees", zero).cast("long").alias("employee_count"),
        "top_item")


def shop_activity_flags(dash: DataFrame) -> DataFrame:
    """Restock needed when any item is low; fresh shop when there are no sales yet."""
    fresh = ((F.col("todays_sales") == 0) & (F.col("monthly_sales") == 0)
             & (F.col("invoices_today") == 0))
    return dash.select("company", (F.col("low_stock_count") > 0).alias("restock_needed"),
                       fresh.alias("fresh_shop"))

"""Monthly sales tax returns: what shops charged against what their tax type asks for."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import strip_ws
from tillbook.operators.onboarding import TAX_KINDS, tax_kind
from tillbook.operators.sales import submitted_invoices

TOTAL = "decimal(38,2)"


def tax_rate(tax_type: Column) -> Column:
    """The share of net sales due as tax; 0 for shops without a tax type."""
    kind, rate = tax_kind(tax_type), F.lit(Decimal("0.00"))
    for name, (percent, *_) in TAX_KINDS.items():
        rate = F.when(kind == F.lit(name), F.lit(Decimal(percent) / 100)).otherwise(rate)
    return rate.cast("decimal(3,2)")


def taxed_invoices(invoices: DataFrame) -> DataFrame:
    """Each submitted invoice once, with the ``tax`` that its tax rows add up to."""
    zero = F.lit(0).cast("decimal(28,2)")
    tax = F.aggregate("taxes", zero, lambda total, row: (total + F.coalesce(row["tax_amount"], F.lit(0))).cast("decimal(28,2)"))
    rows = invoices.withColumn("tax", F.coalesce(tax, zero))
    return submitted_invoices(rows, ("name", "company", "posting_date", "net_total", "tax"))


def sales_tax_return(companies: DataFrame, invoices: DataFrame) -> DataFrame:
    """Taxed and untaxed sales, tax charged and tax due per company and calendar month."""
    taxed = F.col("tax") != 0

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)

    months = taxed_invoices(invoices).groupBy("company", F.trunc("posting_date", "month").alias("month")).agg(
        total(F.when(taxed, F.col("net_total"))).alias("taxed_sales"),
        total(F.when(~taxed, F.col("net_total"))).alias("untaxed_sales"),
        total(F.col("tax")).alias("tax_charged"), F.sum("net_total").alias("net"))
    tin = strip_ws("vat_tin")
    shops = companies.select(F.col("name").alias("company"), "tax_type", F.when(tin != "", tin).alias("tin"))
    due = (F.col("net") * tax_rate(F.col("tax_type"))).cast("decimal(38,4)")
    return months.join(shops, "company", "left").select(
        "company", "month", "tax_type", "tin", "taxed_sales", "untaxed_sales", "tax_charged",
        due.alias("expected_tax"), (F.col("tax_charged") - due).cast("decimal(38,4)").alias("difference"))


def untaxed_invoices(companies: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoices without tax of the shops that have to charge it."""
    liable = companies.where(tax_rate(F.col("tax_type")) > 0).select(F.col("name").alias("company"))
    rows = taxed_invoices(invoices).where("tax = 0").join(liable, "company", "left_semi")
    return rows.select("name", "company", "posting_date", "net_total")

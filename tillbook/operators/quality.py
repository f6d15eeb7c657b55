"""Record validation: rule violations as rows, never as failures of the batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import blank_or_null
from tillbook.operators.onboarding import shops
from tillbook.operators.sales import distinct_copies

# Allowed values of the coded fields.
SHOP_TYPES = ("Grocery", "Electronics", "Clothing", "Hardware", "Pharmacy", "Restaurant",
              "General")
TAX_TYPES = ("VAT", "TOT", "None")
PAYMENT_METHODS = ("Cash", "Mobile Money (Telebirr / CBE Birr)", "Bank Transfer", "Credit")
ITEM_CATEGORIES = ("Food", "Electronics", "Clothing", "Household", "Medicine", "Other")

ERROR = "error"
WARNING = "warning"


def _violations(rows: DataFrame, table: str, record: str,
                rules: list[tuple[str, str, Column]]) -> DataFrame:
    broken = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(sev).alias("severity")))
        for rule, sev, cond in rules]))
    return rows.select(F.lit(table).alias("table_name"), F.col(record).alias("record"),
                       F.inline(broken))


def _outside(c: Column, allowed) -> Column:
    return ~F.coalesce(c.isin(*allowed), F.lit(False))


def validate_records(companies: DataFrame, invoices: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per record and broken rule: table_name, record, rule, severity."""
    shop_rules = [
        ("shop_name_required", ERROR, blank_or_null("shop_name")),
        ("shop_type_domain", ERROR, _outside(F.col("shop_type"), SHOP_TYPES)),
        ("tax_type_domain", ERROR, _outside(F.col("tax_type"), TAX_TYPES)),
        ("vat_without_tin", WARNING,
         F.coalesce(F.col("tax_type") == F.lit("VAT"), F.lit(False)) & blank_or_null("vat_tin")),
    ]
    method = F.col("payment_method")
    invoice_rules = [
        ("payment_method_domain", ERROR,
         method.isNotNull() & (method != F.lit("")) & _outside(method, PAYMENT_METHODS)),
    ]
    category = F.col("category")
    item_rules = [
        ("category_domain", ERROR,
         category.isNotNull() & (category != F.lit("")) & _outside(category, ITEM_CATEGORIES)),
    ]
    parts = [
        _violations(shops(companies), "companies", "name", shop_rules),
        _violations(distinct_copies(invoices.select("name", "payment_method")),
                    "sales_invoices", "name", invoice_rules),
        _violations(catalog, "item_catalog", "name", item_rules),
    ]
    return reduce(DataFrame.unionByName, parts)

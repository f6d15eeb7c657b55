"""Shop onboarding from each company's setup form: settings, tax accounts and
templates, default warehouses, master rows, starter items, prices and stock.

The form is one wide row per company with five starter-product slots; slots are
turned into rows with ``inline`` so every step is a plain DataFrame job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import strip_ws
from tillbook.operators.sales import WALK_IN_CUSTOMER

DEFAULT_SHOP_TYPE = "General"
DEFAULT_TAX_TYPE = "None"
SHOP_CURRENCY = "ETB"
FISCAL_YEAR_START = "July (Ethiopian)"

# Candidate tax account names, in priority order; each is suffixed ' - <abbr>'.
TAX_ACCOUNT_CANDIDATES = ("Output Tax", "VAT", "Tax Payable", "Sales Tax", "Creditors")

# The two sales tax templates a shop can get: kind -> (rate, title prefix, description).
TAX_KINDS = {
    "VAT": (15, "Ethiopian VAT 15%", "VAT @ 15%"),
    "TOT": (2, "Ethiopian TOT 2%", "TOT (Turnover Tax) @ 2%"),
}
CHARGE_TYPE = "On Net Total"

# Item category by shop type; any other shop type gets 'Other'.
CATEGORY_BY_SHOP_TYPE = {
    "Grocery": "Food",
    "Restaurant": "Food",
    "Hardware": "Household",
    "Pharmacy": "Medicine",
    "Electronics": "Electronics",
    "Clothing": "Clothing",
}
OTHER_CATEGORY = "Other"
STARTER_ITEM_GROUP = "Products"
STARTER_UOM = "Nos"
SELLING_PRICE_LIST = "Standard Selling"
OPENING_STOCK_TYPE = "Material Receipt"
STARTER_SLOTS = 5

# Rows every customer list needs: (dimension, name).
MASTER_SEEDS = (
    ("customer", WALK_IN_CUSTOMER),
    ("customer_group", "Individual"),
    ("territory", "All Territories"),
)
WAREHOUSE_PREFIXES = ("Stores", "Main")


def shops(companies: DataFrame) -> DataFrame:
    """Companies whose setup form was completed."""
    return companies.where(F.col("setup_completed_at").isNotNull())


def _empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def normalize_shops(companies: DataFrame) -> DataFrame:
    """Stored shop settings from the raw setup form, defaults filled."""
    name = strip_ws("shop_name")
    trimmed = {c: F.coalesce(strip_ws(c), F.lit("")).alias(c)
               for c in ("owner_name", "owner_phone", "location", "vat_tin")}
    return shops(companies).select(
        F.col("name").alias("company"),
        F.when(_empty(name), F.col("name")).otherwise(name).alias("shop_name"),
        F.when(_empty(F.col("shop_type")), F.lit(DEFAULT_SHOP_TYPE))
        .otherwise(F.col("shop_type")).alias("shop_type"),
        trimmed["owner_name"], trimmed["owner_phone"], trimmed["location"],
        F.lit(SHOP_CURRENCY).alias("currency"),
        F.when(_empty(F.col("tax_type")), F.lit(DEFAULT_TAX_TYPE))
        .otherwise(F.col("tax_type")).alias("tax_type"),
        trimmed["vat_tin"],
        F.lit(FISCAL_YEAR_START).alias("fiscal_year_start"),
        F.lit(True).alias("setup_complete"))


def resolve_tax_accounts(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """The account sales tax posts to, per company, or null.

    First the named candidates in priority order, matched exactly against all
    account names; else the company's smallest non-group account typed 'Tax'.
    """
    candidates = companies.select(
        F.col("name").alias("company"), "abbr",
        F.posexplode(F.array(*[F.lit(n) for n in TAX_ACCOUNT_CANDIDATES])).alias("rank", "base"))
    candidates = candidates.select(
        "company", "rank", F.concat("base", F.lit(" - "), "abbr").alias("account"))
    names = accounts.select(F.col("name").alias("account")).distinct()
    named = candidates.join(names, "account", "inner").groupBy("company").agg(
        F.min(F.struct("rank", "account"))["account"].alias("named"))
    typed = accounts.where(~F.col("is_group") & (F.col("account_type") == F.lit("Tax"))).groupBy(
        "company").agg(F.min("name").alias("typed"))
    return (companies.select(F.col("name").alias("company"))
            .join(named, "company", "left").join(typed, "company", "left")
            .select("company", F.coalesce("named", "typed").alias("account")))


def tax_kind(tax_type: Column) -> Column:
    """'VAT' for exactly VAT, null for null/''/'None', 'TOT' for anything else."""
    return (F.when(_empty(tax_type) | (tax_type == F.lit("None")), F.lit(None).cast("string"))
            .when(tax_type == F.lit("VAT"), F.lit("VAT"))
            .otherwise(F.lit("TOT")))


def _kind_lookup(kind: Column, index: int):
    expr = F.lit(None)
    for k, spec in TAX_KINDS.items():
        expr = F.when(kind == F.lit(k), F.lit(spec[index])).otherwise(expr)
    return expr


def tax_templates(companies: DataFrame, accounts: DataFrame) -> DataFrame:
    """One sales tax template per shop with a tax kind and a tax account."""
    kinds = shops(companies).select(F.col("name").alias("company"), "abbr",
                                    tax_kind(F.col("tax_type")).alias("kind"))
    with_account = kinds.where(F.col("kind").isNotNull()).join(
        resolve_tax_accounts(companies, accounts), "company", "inner").where(
        F.col("account").isNotNull())
    kind = F.col("kind")
    return with_account.select(
        F.concat(_kind_lookup(kind, 1), F.lit(" - "), F.col("abbr")).alias("title"),
        "company", F.lit(CHARGE_TYPE).alias("charge_type"),
        F.col("account").alias("account_head"),
        _kind_lookup(kind, 0).cast("decimal(5,2)").alias("rate"),
        _kind_lookup(kind, 2).cast("string").alias("description"))


def default_warehouses(companies: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Each company's smallest enabled, non-group 'Stores…' or 'Main…' warehouse."""
    named = F.lit(False)
    for prefix in WAREHOUSE_PREFIXES:
        named = named | F.lower(F.col("warehouse_name")).startswith(prefix.lower())
    picked = warehouses.where(~F.col("is_group") & ~F.col("disabled") & named).groupBy(
        "company").agg(F.min("name").alias("warehouse"))
    return companies.select(F.col("name").alias("company")).join(
        picked, "company", "left").select("company", "warehouse")


def missing_master_rows(customers: DataFrame) -> DataFrame:
    """Seed rows (dimension, name) not yet present among the customers' values."""
    seeds = customers.sparkSession.createDataFrame(list(MASTER_SEEDS),
                                                   "dimension string, name string")
    present = (customers.select(F.lit("customer").alias("dimension"), "name")
               .unionByName(customers.select(F.lit("customer_group").alias("dimension"),
                                             F.col("customer_group").alias("name")))
               .unionByName(customers.select(F.lit("territory").alias("dimension"),
                                             F.col("territory").alias("name"))))
    # Keep only existing values that are seeds (a three-row broadcast), then subtract.
    found = present.join(F.broadcast(seeds), ["dimension", "name"], "left_semi").distinct()
    return seeds.join(found, ["dimension", "name"], "left_anti")


def customer_rows(names: DataFrame) -> DataFrame:
    """Complete customer rows for seeded customers: name, shown name, group and territory."""
    seeds = dict(MASTER_SEEDS)
    return names.select("name", F.col("name").alias("customer_name"),
                        F.lit(seeds["customer_group"]).alias("customer_group"),
                        F.lit(seeds["territory"]).alias("territory"))


def starter_slots(companies: DataFrame) -> DataFrame:
    """One row per shop and filled starter slot: trimmed name, price, quantity."""
    slots = F.array(*[F.struct(F.lit(k).alias("slot"),
                               strip_ws(f"item_{k}_name").alias("item_name"),
                               F.col(f"item_{k}_price").alias("price"),
                               F.col(f"item_{k}_qty").alias("qty"))
                      for k in range(1, STARTER_SLOTS + 1)])
    rows = shops(companies).select(F.col("name").alias("company"), "shop_type",
                                   F.inline(slots))
    return rows.where(F.col("item_name").isNotNull() & (F.col("item_name") != F.lit("")))


def category_for(shop_type: Column) -> Column:
    expr = None
    for kind, category in CATEGORY_BY_SHOP_TYPE.items():
        cond = shop_type == F.lit(kind)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(OTHER_CATEGORY))


def onboard_items(companies: DataFrame) -> DataFrame:
    """One catalogue item per shop and distinct starter name, from its first slot."""
    firsts = starter_slots(companies).groupBy("company", "item_name").agg(
        F.min("slot").alias("slot"), F.first("shop_type").alias("shop_type"))
    return firsts.select(
        "company", "item_name", F.col("slot").cast("int"),
        F.lit(STARTER_ITEM_GROUP).alias("item_group"), F.lit(STARTER_UOM).alias("stock_uom"),
        F.lit(True).alias("is_stock_item"), category_for(F.col("shop_type")).alias("category"))


def onboard_prices(companies: DataFrame) -> DataFrame:
    """A selling price per shop and starter name, from its first slot priced above 0."""
    priced = starter_slots(companies).where(F.coalesce(F.col("price"), F.lit(0)) > 0)
    firsts = priced.groupBy("company", "item_name").agg(
        F.min(F.struct("slot", "price"))["price"].alias("price"))
    return firsts.select(
        "company", "item_name", F.lit(SELLING_PRICE_LIST).alias("price_list"),
        F.lit(SHOP_CURRENCY).alias("currency"), F.lit(True).alias("selling"),
        F.col("price").cast("decimal(18,2)").alias("price_list_rate"))


def opening_stock(companies: DataFrame, warehouses: DataFrame) -> DataFrame:
    """A material receipt per starter slot with a positive quantity and a warehouse."""
    stocked = starter_slots(companies).where(F.coalesce(F.col("qty"), F.lit(0)) > 0)
    targets = default_warehouses(companies, warehouses).where(F.col("warehouse").isNotNull())
    return stocked.join(targets, "company", "inner").select(
        "company", F.col("slot").cast("int"), "item_name",
        F.lit(OPENING_STOCK_TYPE).alias("stock_entry_type"),
        F.col("warehouse").alias("t_warehouse"), F.col("qty").cast("decimal(18,3)"),
        F.lit(0).cast("decimal(18,2)").alias("basic_rate"))

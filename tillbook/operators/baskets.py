"""Items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.sales import attach_lines, submitted_invoices


def item_sets(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """The different sets of items that a shop's sales hold, with the number of ``baskets`` of each."""
    heads = submitted_invoices(invoices, ("name", "company"), ~F.col("is_return"))
    baskets = attach_lines(heads, lines, ("item_code",)).groupBy("company", "parent").agg(
        F.sort_array(F.collect_set("item_code")).alias("items"))
    return baskets.groupBy("company", "items").agg(F.count(F.lit(1)).alias("baskets"))


def items_bought_together(sets: DataFrame) -> DataFrame:
    """Every pair of items that share a basket of a shop, with its lift over chance, from ``item_sets``.

    Pairs are formed once per different set of items, not once per sale.
    """
    shops = sets.groupBy("company").agg(F.sum("baskets").alias("all_baskets"))
    singles = sets.select("company", "baskets", F.explode("items").alias("item")).groupBy("company", "item").agg(
        F.sum("baskets").alias("n"))
    firsts = sets.select("company", "baskets", "items", F.posexplode("items").alias("at", "item_a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    pairs = firsts.select("company", "baskets", "item_a", F.explode(later).alias("item_b"))
    pairs = pairs.groupBy("company", "item_a", "item_b").agg(F.sum("baskets").alias("baskets_both"))
    for side in ("a", "b"):
        counts = singles.select("company", F.col("item").alias(f"item_{side}"), F.col("n").alias(f"baskets_{side}"))
        pairs = pairs.join(counts, ["company", f"item_{side}"])
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.join(shops, "company").select(
        "company", "item_a", "item_b", "baskets_both", "baskets_a", "baskets_b",
        (F.col("baskets_both").cast("double") * F.col("all_baskets") / by_chance).alias("lift"))

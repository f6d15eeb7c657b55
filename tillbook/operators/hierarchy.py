"""Trees stored as rows that name their parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import stored


def ancestors(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """``key, ancestor`` for every row above a row, at any depth, each pair once.

    The distance covered doubles with every pass, so a chain of a thousand rows
    takes ten.  A row in a loop of parents is its own ancestor, and an unknown or
    null parent ends a chain.  Passes are stored, and the last one adds nothing.
    """
    known = nodes.select(F.col(key).alias("above")).distinct()
    jumps = nodes.select(F.col(key).alias("node"), F.col(parent).alias("above")).join(
        known, "above", "left_semi").select("node", "above")
    jumps = found = stored(jumps.distinct(), "ancestors")
    count, before = found.count(), 0
    while count > before:
        onward = jumps.withColumnRenamed("above", "via")
        reached = onward.join(found.withColumnRenamed("node", "via"), "via").select("node", "above")
        found = stored(found.union(reached).distinct(), "ancestors")
        jumps = stored(onward.join(jumps.withColumnRenamed("node", "via"), "via").select("node", "above"), "ancestors")
        count, before = found.count(), count
    return found.select(F.col("node").alias(key), F.col("above").alias("ancestor"))

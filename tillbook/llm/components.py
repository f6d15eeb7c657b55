"""Connected components and the splitting of large candidate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import new_workspace, stored


class Versions:
    """Successive versions of one table in the shared folder; a new one replaces the last."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._label = label
        self._path: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """The rows, written and read back.  Then the version before, which nothing needs any more, is deleted."""
        path = new_workspace(self._spark, self._label)
        rows.write.parquet(path)
        if self._path:
            old = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
            old.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(old, True)
        self._path = path
        return self._spark.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`node, component` for every node of the undirected links: the smallest node it reaches.

    Alternates two steps until every link leads straight to a component's smallest node: larger
    neighbours move to each node's smallest neighbour, then smaller ones do.  Each step keeps at
    most one row per link and is stored.  Nulls and self-links are ignored.
    """
    links = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links = stored(links.distinct(), "links")
    while not _only_stars(links):
        both = links.select(F.col("hi").alias("n"), F.col("lo").alias("m")).union(links.select(F.col("lo").alias("n"), F.col("hi").alias("m")))
        small = stored(_to_smallest(both).where("m > n").select(F.col("m").alias("n"), F.col("least").alias("m")), "links")
        moved = _to_smallest(small)
        links = moved.where("m != least").select(F.col("m").alias("hi"), F.col("least").alias("lo")).union(moved.select(F.col("n").alias("hi"), F.col("least").alias("lo")))
        links = stored(links.distinct(), "links")
    roots = links.select(F.col("lo").alias("node")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def split_groups(rows: DataFrame, keys: list[str], member: str, block_rows: int) -> DataFrame:
    """Rows with `part`, `own` and `other`, so that every two rows of a group meet in exactly one part.

    A group of at most `block_rows` rows stays whole (own = other = 0).  A larger one is cut
    into blocks by the hash of `member`; each pair of blocks is a part of its own, and
    rows of different blocks are to be compared only where their `own` differ.
    """
    large = rows.groupBy(*keys).count().where(F.col("count") > block_rows)
    large = large.select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    rows = rows.join(large, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.struct(F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    return rows.withColumn("part", part).drop("blocks")


#: A group holding more than this share of all rows is matched without a shuffle; there are at most 1 / SHARE of them.
SHARE = 0.001


def with_smallest(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """The rows with the smallest `value` of their group as `name`; nulls in `group` are not expected.

    The groups are reduced map-side.  The few large ones are broadcast back to their rows, so
    only rows of small groups are dealt by group.
    """
    rows = stored(rows, "grouped")
    least = stored(rows.groupBy(group).agg(F.min(value).alias(name), F.count("*").alias("members")), "smallest")
    large = F.col("members") > SHARE * rows.count()
    few = least.where(large).select(group, name, F.lit(True).alias("large"))
    marked = rows.join(F.broadcast(few), group, "left")
    rest = marked.where("large is null").drop(name, "large").join(least.where(~large).drop("members"), group)
    return marked.where("large").drop("large").unionByName(rest)


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Pairs with the smallest of each node and its neighbours; reduced before the join, which can split hot nodes."""
    least = pairs.groupBy("n").agg(F.min("m").alias("found"))
    least = least.select("n", F.least("n", "found").alias("least"))
    return pairs.join(least, "n")


def _only_stars(links: DataFrame) -> bool:
    """Whether each node either has one smaller neighbour or only larger ones."""
    ends = links.select(F.col("hi").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
    ends = ends.union(links.select("lo", F.lit(0), F.lit(1)))
    counts = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counts.where("smaller + larger > 1 and smaller > 0").count() == 0

"""Near-duplicate embeddings by counting collisions in sorted random projections.

Every vector is placed in many lists.  A list orders the vectors by one random projection,
inside shards given by the signs of a few further ones, so no list is ever scanned whole.  Two
vectors collide in a list where the window around the one holds the other.  Pairs with enough
collisions are verified by their cosine.  The number of lists follows from the number of
vectors and the recall wanted for a pair just at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import whole_groups
from tillbook.llm.components import connected_components, split_groups, stored, with_smallest

RECALL = 0.999
#: Collisions that a pair needs before it is verified.
COLLISIONS = 2
#: Mean number of unrelated vectors in a shard, and the largest block compared at once.
SHARD, BLOCK = 100, 1000


@dataclass(frozen=True)
class Lists:
    """Random projections for a number of lists; the same numbers give the same projections."""

    count: int
    signs: int
    window: float

    @classmethod
    def calibrated(cls, vectors: int, least: float, recall: float = RECALL) -> Lists:
        """As many lists as a pair with cosine `least` needs to collide often enough with the wanted probability."""
        signs = max(0, round(math.log2(max(1, vectors) / SHARD)))
        window = 2 * math.sqrt(2 - 2 * least)
        together = (1 - math.acos(least) / math.pi) ** signs * math.erf(2 / math.sqrt(2))
        count = COLLISIONS
        while sum(math.comb(count, i) * together**i * (1 - together) ** (count - i) for i in range(COLLISIONS)) > 1 - recall:
            count += 1
        return cls(count, signs, window)

    def place(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shard and the position of each vector in each list."""
        axes = np.random.default_rng(unit.shape[1]).standard_normal((self.count * (self.signs + 1), unit.shape[1]))
        values = (unit @ axes.T).reshape(len(unit), self.count, self.signs + 1)
        return (values[:, :, 1:] > 0) @ (1 << np.arange(self.signs, dtype=np.int64)), values[:, :, 0]


def duplicate_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """`key, n_links, component_id` per row.

    n_links counts the other rows whose vectors have a cosine of `least` or more, and component_id is
    the smallest key that links reach.  Equal vectors are compared once and count as often as
    they occur.  Vectors of different lengths never link.  A vector that is null, empty or zero, or
    has a null or non-finite component, has no links and its own key as component.
    """
    rows = vectors.select(F.col(key).alias("key"), F.when(_usable(F.col(vector)), F.col(vector)).alias("v"))
    rows = rows.withColumn("node", F.when(F.col("v").isNotNull(), F.xxhash64("v")))
    distinct = rows.where("v is not null").groupBy("node").agg(F.first("v").alias("v"), F.count("*").alias("copies"), F.min("key").alias("first"))
    distinct = stored(distinct, "vectors")
    found = stored(near_vectors(distinct, least), "near-vectors")  # read for the counts and for the groups
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "root").withColumnRenamed("node", "member")
    named = distinct.select("node", "copies", "first").join(links, "node", "left").join(groups, F.col("node") == F.col("member"), "left")
    named = named.select("node", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    named = with_smallest(named, "component", "first", "component_id").select("node", "n_links", "component_id")
    return rows.join(named, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "key").alias("component_id")
    )


def near_vectors(distinct: DataFrame, least: float, recall: float = RECALL) -> DataFrame:
    """`node, links, root`: linked copies found for a node in one part of a list, and the smallest node it reaches there.

    A pair that shares several shards is counted in the first of them only.
    """
    lists = Lists.calibrated(distinct.count(), least, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                unit = _unit(part.column("v"), size)
                shards, positions = lists.place(unit)
                for i in range(lists.count):
                    yield pa.RecordBatch.from_arrays(
                        [part.column("node"), pa.array(np.full(len(unit), i, np.int32)), pa.array(np.full(len(unit), size, np.int32)), pa.array(shards[:, i]), pa.array(positions[:, i])],
                        names=["node", "list", "size", "shard", "position"],
                    )

    placed = distinct.select("node", "v").mapInArrow(place, "node bigint, list int, size int, shard bigint, position double")
    parts = split_groups(placed, ["list", "size", "shard"], "node", BLOCK)
    parts = parts.select(F.xxhash64("list", "size", "shard", "part").alias("part"), "list", "size", "own", "position", "node")
    # The vectors join last, so that only the comparison itself shuffles them once per list.
    parts = parts.join(distinct.select("node", "copies", "v"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "part"):
            if rows.num_rows > 1:
                yield from _compare(rows, lists, least)

    return parts.repartition("part").sortWithinPartitions("part", "position").mapInArrow(compare, "node bigint, links bigint, root bigint")


def _compare(rows: pa.Table, lists: Lists, least: float) -> Iterator[pa.RecordBatch]:
    here, size = rows["list"][0].as_py(), rows["size"][0].as_py()
    node, copies, own = (rows[c].to_numpy() for c in ("node", "copies", "own"))
    unit = _unit(rows["v"].combine_chunks(), size)
    shards, positions = lists.place(unit)
    open_pairs = ~np.eye(len(node), dtype=bool)
    if (own != own[0]).any():
        open_pairs &= own[:, None] != own[None, :]
    for i in range(here):
        open_pairs &= shards[:, None, i] != shards[None, :, i]
    if not open_pairs.any():
        return
    collisions = np.zeros(open_pairs.shape, np.int16)
    for i in range(here, lists.count):
        collisions += (shards[:, None, i] == shards[None, :, i]) & (np.abs(positions[:, None, i] - positions[None, :, i]) <= lists.window)
    linked = open_pairs & (collisions >= COLLISIONS)
    if not linked.any():
        return
    linked &= unit @ unit.T >= least
    touched = np.flatnonzero(linked.any(axis=1))
    root = node.copy()
    while True:  # the smallest node spreads along the links
        wider = np.array([min(root[i], root[linked[i]].min()) for i in touched])
        if (wider == root[touched]).all():
            break
        root[touched] = wider
    if len(touched):
        yield pa.RecordBatch.from_arrays([pa.array(node[touched]), pa.array(linked[touched] @ copies), pa.array(root[touched])], names=["node", "links", "root"])


def _unit(vectors: pa.ListArray, size: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)

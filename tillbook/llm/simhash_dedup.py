"""Near-duplicate texts by SimHash fingerprints in Burkhard-Keller trees.

Texts become 64-bit fingerprints.  Fingerprints within a few bits of each other agree
on some of their bit blocks, so those that share blocks form shards.  A shard's
fingerprints go into a tree whose children are keyed by their Hamming distance to the
parent, and a search follows only the edges that the radius allows.  Trees live in the
tasks of their shard, hold a bounded number of fingerprints and never reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import derive
from tillbook.llm.components import connected_components, split_groups, stored, with_smallest

SHINGLE = 4
MAX_BITS = 4
#: Fingerprints in one tree at most; larger shards are searched tree by tree.
TREE_SIZE = 4000


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """The rows with `fingerprint` (a long holding 64 bits) in place of their text.

    Words are runs without ASCII white space, with A-Z in lower case.  A bit is 1 where it is
    set in over half of the XXH64 hashes (seed 42) of all word shingles, repeats included.  A text
    with fewer words is one shingle; a null text or one without words has fingerprint 0.
    """
    return derive(docs, text, "fingerprint bigint", lambda: lambda texts: [[_fingerprint(t, shingle) for t in texts]])


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """`key, fingerprint, component_id` per row: the smallest key reachable over fingerprints within max_bits.

    Equal fingerprints are searched once.  Rows with a null key keep their group's component
    but never name it, so a group of only null keys has a null component.
    """
    return _grouped(docs.select(key, text), key, text, shingle, max_bits).select(F.col("key").alias(key), "fingerprint", "component_id")


def _grouped(docs: DataFrame, key: str, text: str, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """`key, text_hash, fingerprint, component_id` per row."""
    hashed = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    marked = fingerprints(hashed, "text", shingle)
    marked = stored(marked, "fingerprints")  # texts are hashed once; later steps read this narrow table
    distinct = marked.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = with_smallest(named, "component", "first", "component_id").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("key", "text_hash", "fingerprint", "component_id")


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of one document per group of near-duplicates, the one with the smallest key.

    Rows that repeat that key all stay, as do rows with a null key.  Different texts with one key are judged each by itself.
    """
    gone = _grouped(docs, key, text).where(F.col("key") != F.col("component_id")).select(F.col("key").alias("gone_key"), F.col("text_hash").alias("gone_hash")).distinct()
    return docs.join(gone, (docs[key] == gone.gone_key) & (F.xxhash64(docs[text]) == gone.gone_hash), "left_anti")


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links `a, b` that connect all distinct fingerprints within max_bits of each other.

    The bits are cut into max_bits + 2 blocks.  Two fingerprints within the radius differ in at
    most max_bits blocks, so they agree on two blocks at least and meet in the shard of those.
    """
    keys = [F.struct(F.lit(i).alias("pair"), _blocks("fingerprint", pair, max_bits + 2).alias("bits")) for i, pair in enumerate(combinations(range(max_bits + 2), 2))]
    shards = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("shard")).select("fingerprint", "shard.*")
    parts = split_groups(shards, ["pair", "bits"], "fingerprint", TREE_SIZE)
    parts = parts.select(F.xxhash64("pair", "bits", "part").alias("shard"), "own", "fingerprint").repartition("shard").sortWithinPartitions("shard", "own", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members in groupby(_rows(batches), lambda r: r[0]):
            links = _link([r[1:] for r in members], max_bits)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], names=["a", "b"])

    return parts.mapInArrow(search, "a bigint, b bigint")


class Tree:
    """A Burkhard-Keller tree of 64-bit fingerprints under the Hamming distance."""

    def __init__(self) -> None:
        self._root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self._root is None:
            self._root = (value, {})
            return
        at, children = self._root
        while distance := (at ^ value).bit_count():
            if distance not in children:
                children[distance] = (value, {})
                return
            at, children = children[distance]

    def within(self, value: int, radius: int) -> list[int]:
        """Members at most `radius` bits from the value."""
        found, open_nodes = [], [self._root] if self._root else []
        while open_nodes:
            at, children = open_nodes.pop()
            distance = (at ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            for edge in range(max(1, distance - radius), distance + radius + 1) if len(children) > 2 * radius else children:
                if edge in children and abs(edge - distance) <= radius:
                    open_nodes.append(children[edge])
        return found


def _link(members: list[tuple[int, int]], radius: int) -> list[tuple[int, int]]:
    """Links from each member to the smallest one that it reaches inside the part."""
    if len(members) < 2:
        return []
    mask, parent = (1 << 64) - 1, {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    tree, blocks = Tree(), {own for own, _ in members}
    first = min(blocks)
    for own, value in members:  # in the order of blocks
        if len(blocks) == 1 or own != first:
            for other in tree.within(value & mask, radius):
                x, y = root(value & mask), root(other)
                parent[max(x, y)] = min(x, y)
        if len(blocks) == 1 or own == first:
            tree.add(value & mask)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [(signed(x), signed(root(x))) for x in list(parent) if root(x) != x]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)


def _blocks(column: str, chosen: tuple[int, ...], count: int) -> Column:
    edges = [64 * i // count for i in range(count + 1)]
    mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
    return F.col(column).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()  # of bytes: both touch ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    hash64 = xxhash.xxh64_intdigest
    hashes = np.array([hash64(line[a:b], 42) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    value = np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")
    return int(value[0])

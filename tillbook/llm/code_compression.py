"""Vectors compressed to short codes: one codebook entry per part of the vector.

The codebooks are learnt by k-means.  Most rounds change few assignments, so each part of a
vector keeps its entry, a lower bound on its distance to every other entry, and the round in
which that bound was measured.  The codebooks of all rounds are kept as well.  The bound
therefore loosens only by the net way that an entry has gone since its round, not by the sum of
its steps, and only parts whose bound no longer decides are compared with the whole codebook.
All arithmetic on vectors is in whole numbers, so the order of rows changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tillbook.llm.components import Versions

#: Vector components are multiplied by this and rounded down.
SCALE = 4096
#: Scaled components beyond this are cut to it, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: What a part remembers from round to round.
MEMORY = np.dtype([("bound", "<f4"), ("stamp", "u1")])
FIELDS = "values array<int>, code binary, memory binary, error long, totals array<long>"


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """`key, label, code, error` per usable vector, and the codebooks: parts x entries x width.

    `code` has one byte per part, the index of its entry, and `error` is the squared distance
    between the scaled vector and its entries.  Each codebook starts as that part of the vectors
    with the smallest keys; equal distances go to the lower index.  Vectors that are null or
    empty, hold null or non-finite components, or differ in length from the one with the smallest
    key are left out.  Repeated rows are coded as often as they occur.  Other columns are ignored.
    """
    if not 1 <= entries <= 256 or not 0 <= rounds <= 255:
        raise ValueError("entries and rounds must fit one byte")
    rows = _scaled(vectors, key, vector, label)
    first = rows.orderBy("key", "values").first()
    width = len(first["values"]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("values") == width)
    start = [r["values"] for r in rows.orderBy("key", "values").limit(entries).collect()]
    history = np.array(start, np.int64).reshape(-1, parts, width // parts).swapaxes(0, 1)[None]
    rows = rows.select("key", "label", *[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "values" else F.col("values") for f in StructType.fromDDL(FIELDS)])
    versions = Versions(vectors.sparkSession, "codes")
    for _ in range(rounds if first else 0):
        rows = versions.store(_assigned(rows, history))
        history = np.concatenate([history, _moved(rows, history[-1])[None]])
    coded = _assigned(rows, history).where("totals is null") if first else rows
    return coded.select(F.col("key").alias(key), F.col("label").alias(label), "code", "error"), history[-1]


def _scaled(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    usable = F.forall("vector", lambda x: F.abs(x) < float("inf"))  # not so for null and NaN
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * SCALE))).cast("int"))
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").alias("vector"))
    return rows.where(usable & (F.size("vector") > 0)).select("key", "label", whole.alias("values"))


def _assigned(rows: DataFrame, history: np.ndarray) -> DataFrame:
    """The rows with their parts assigned to the latest codebooks.

    Each task adds one row that holds only `totals`: the number of parts per entry, then their sums.
    """
    parts, entries, width = history.shape[1:]
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        drift = _displacements(history)
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            batch = batch.filter(batch.column("totals").is_null())
            if not batch.num_rows:
                continue
            values = batch.column("values").flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
            code, memory = _state(batch, parts, len(history) - 1)
            error = np.zeros(len(values), np.int64)
            for p in range(parts):
                error += _assign(values[:, p], history[-1][p], drift[:, p], code[:, p], memory[:, p], len(history) - 1)
                counts[p] += np.bincount(code[:, p], minlength=entries)
                np.add.at(sums[p], code[:, p], values[:, p])
            made = [_binary(code), _binary(memory), pa.array(error), pa.nulls(len(values), pa.list_(pa.int64()))]
            arrays = [*[batch.column(c) for c in ("key", "label", "values")], *made]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, target, strict=True)], schema=target)
        totals = np.concatenate([counts.ravel(), sums.ravel()]).tolist()
        yield pa.RecordBatch.from_pylist([{"totals": totals}], schema=target)

    return rows.mapInArrow(run, schema)


def _state(batch: pa.RecordBatch, parts: int, now: int) -> tuple[np.ndarray, np.ndarray]:
    """Each part's entry and memory; before the first round, a bound that decides nothing."""
    n = batch.num_rows
    if batch.column("code").null_count:
        return np.zeros((n, parts), np.uint8), np.full((n, parts), np.array((-1, now), MEMORY))
    read = [np.frombuffer(bytearray(b"".join(batch.column(c).to_pylist())), t).reshape(n, parts) for c, t in (("code", np.uint8), ("memory", MEMORY))]
    return read[0], read[1]


def _assign(values: np.ndarray, book: np.ndarray, drift: np.ndarray, code: np.ndarray, memory: np.ndarray, now: int) -> np.ndarray:
    """The squared distance of each row to its nearest entry; updates `code` and `memory` in place."""
    own = ((values - book[code]) ** 2).sum(axis=1)
    farthest = np.sqrt(own) + drift[memory["stamp"], code]
    unsure = np.flatnonzero(farthest * (1 + 1e-9) >= memory["bound"])  # the margin covers rounding
    distances = np.stack([((values[unsure] - entry) ** 2).sum(axis=1) for entry in book], axis=1)
    code[unsure] = nearest = distances.argmin(axis=1)
    own[unsure] = distances[np.arange(len(unsure)), nearest]
    distances[np.arange(len(unsure)), nearest] = np.iinfo(np.int64).max
    memory["bound"][unsure] = np.nextafter(np.sqrt(distances.min(axis=1)).astype("f4"), np.float32(0))
    memory["stamp"][unsure] = now
    return own


def _displacements(history: np.ndarray) -> np.ndarray:
    """For each round, part and entry: how far any other entry of the part lies from where it was in that round."""
    gone = np.sqrt(((history - history[-1]) ** 2).sum(axis=-1, dtype=np.float64))
    others = np.repeat(gone[:, :, None, :], gone.shape[-1], axis=2)
    own = np.arange(gone.shape[-1])
    others[:, :, own, own] = 0
    return others.max(axis=-1)


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; an unused one stays."""
    sums = rows.where("totals is not null").select(F.posexplode("totals").alias("at", "amount")).groupBy("at").agg(F.sum("amount").alias("amount"))
    flat = np.array([r.amount for r in sums.orderBy("at").collect()], np.int64)
    counts, sums = np.split(flat, [books.shape[0] * books.shape[1]])
    counts = counts.reshape(*books.shape[:2], 1)
    return np.where(counts > 0, sums.reshape(books.shape) // np.maximum(counts, 1), books)


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    size = rows.dtype.itemsize * rows.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(rows), [None, pa.py_buffer(rows.tobytes())])

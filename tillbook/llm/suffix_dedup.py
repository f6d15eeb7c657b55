"""Removal of long strings that a corpus has already had, by suffix arrays of candidate passages.

Every 100-byte string (a window) of a text has an anchor: the 32 bytes in it with the smallest hash.
Equal windows have equal anchors, so only texts around anchors that occur more than once can
repeat.  Passages that equal an earlier passage byte for byte are settled by that.  The other
passages around repeated anchors, and those that may repeat within themselves, are dealt to shards by anchor.  Passages
around an anchor that very many share are cut up first, and dealt by more of the bytes beside it.  Each shard sorts
the suffixes of its passages; windows that share their whole length with a neighbour in that order are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import SLICE, derive, whole_groups
from tillbook.llm.components import stored
from tillbook.llm.suffix_array import JoinedStrings

LENGTH = 100
ANCHOR = 32
#: Passages per shard on average; a passage has fewer than 2 * LENGTH bytes.
SHARD_PASSAGES = 4000
#: Passages around one anchor that stay whole; each doubling of their number beyond this cuts them into one part more.
CROWD = 500
#: Parts compared with each other before the shuffle, which bounds a task's memory.
SETTLED_PARTS = 50_000


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """The rows with `kept` (binary), `n_bytes`, `n_removed` and `n_spans` in place of their text.

    Removed is each UTF-8 byte covered by a string of `length` bytes that also starts earlier: in a text
    with a smaller key, or further ahead in the same text.  Strings are judged on the input and
    never span two texts.  Rows that repeat both key and text are one text and get the same result; among
    different texts with one key, a hash decides which is earlier.  Null keys come first; a null text is empty.
    With `whole_characters`, what is left of a character that a removed string cuts in two is removed from `kept` too.
    """
    names = [c for c in docs.columns if c != text]
    row = F.struct(*[docs[f"`{c}`"] for c in names]) if names else F.struct(F.lit(0))
    whole = docs.select(row.alias("row"), *_identity(key, text))
    runs = repeated_runs(docs.select(*_identity(key, text)), length)
    # Both uses of the joined texts read all their columns, so Spark shuffles the texts once.
    joined = whole.join(runs, ["doc", "twin"], "left")
    found = _compare(_passages(joined, length), length).groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    marked = joined.join(found, ["doc", "twin"], "left").select("row", F.struct("text", "runs", "found").alias("marked"))
    cut = derive(marked, "marked", "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint", lambda: lambda rows: list(zip(*[_cut(r, length, whole_characters) for r in rows], strict=True)) or [[]] * 4)
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    return cut.select(*[F.col("row")[c].alias(c) for c in names if c not in added], *added)


def repeated_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per text the runs of windows whose anchor occurs more than once and can repeat an earlier window.

    A run is `seen` if the same bytes stand at an earlier place as a whole.  Equal passages within a
    batch are settled before the shuffle, so a passage that fills the corpus sends one row per batch.
    `parts` says into how many parts the passages around a run's anchor are cut, from their number.
    """
    marks = texts.mapInArrow(lambda batches: _marks(batches, length), "anchor bigint, passage bigint, doc bigint, twin bigint, start int, windows int, inner boolean, seen boolean")
    same = Window.partitionBy("anchor", "passage").orderBy("doc", "twin", "start")
    near = Window.partitionBy("anchor")
    ranked = marks.withColumn("place", F.rank().over(same)).withColumn("varies", F.min("passage").over(near) != F.max("passage").over(near))
    doublings = F.ceil(F.log2(F.greatest(F.count("*").over(near) / CROWD, F.lit(1.0))))
    parts = F.least(F.lit(length - ANCHOR + 1), doublings + 1).cast("int")
    ranked = ranked.withColumn("parts", parts).withColumn("seen", F.col("seen") | (F.col("place") > 1)).where("seen or varies or inner")
    return stored(ranked.groupBy("doc", "twin").agg(F.collect_set(F.struct("start", "windows", "anchor", "seen", "parts")).alias("runs")), "repeated-runs")


def _identity(key: str, text: str) -> list:
    body = F.coalesce(F.col(text), F.lit(""))
    return [F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("doc"), F.xxhash64(body).alias("twin"), body.alias("text")]


def _marks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "passage", "doc", "twin", "start", "windows", "inner", "seen"]
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            found = []
            for doc, twin, text in zip(*[part.column(c).to_pylist() for c in ("doc", "twin", "text")], strict=True):
                data = text.encode()
                anchors, starts, windows, inner = _runs(data, length)
                ends = (starts + windows + length - 1).tolist()
                passages = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)), np.uint64, len(starts)).view(np.int64)
                found.append((anchors.view(np.int64), passages, np.full(len(starts), doc), np.full(len(starts), twin), starts.astype(np.int32), windows.astype(np.int32), inner))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else []
            if columns and len(columns[0]):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in _settle(*columns)], names=names)


def _settle(anchor, passage, doc, twin, start, windows, inner) -> list[np.ndarray]:
    """Marks later copies of a passage as seen, and spreads them: their anchor has served its purpose."""
    order = np.lexsort((start, twin, doc, passage))
    anchor, passage, doc, twin, start, windows, inner = (c[order] for c in (anchor, passage, doc, twin, start, windows, inner))
    again = np.append(False, passage[1:] == passage[:-1])
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(again))))
    seen = again & ((doc != doc[first]) | (twin != twin[first]) | (start != start[first]))
    spread = (passage ^ (doc * 1_000_003 + start)) * 0x2545F4914F6CDD1D
    back = np.argsort(order)  # rows of one text together take less room in the shuffle
    return [c[back] for c in (np.where(seen, spread, anchor), passage, doc, twin, start, windows, inner, seen)]


def _runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: its hash, the first window, their number, and whether the anchor occurs twice."""
    width = length - ANCHOR + 1
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    hashes = _hashes(data)
    least, step = hashes, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[: len(least) - (width - step)], least[width - step :])
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    sizes = np.diff(np.append(starts, len(least)))
    if sizes.max() > width:  # a periodic text keeps its anchor: its runs are cut to the usual size
        parts = -(-sizes // width)
        shift = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * width
        starts, sizes = np.repeat(starts, parts) + shift, np.minimum(np.repeat(sizes, parts) - shift, width)
    anchors, ends = least[starts], starts + sizes - 1
    inside = np.lib.stride_tricks.sliding_window_view(hashes, width)
    at_start, at_end = inside[starts] == anchors[:, None], inside[ends] == anchors[:, None]
    inner = (at_start.sum(axis=1) > 1) | (at_end.sum(axis=1) > 1) | (starts + at_start.argmax(axis=1) != ends + at_end.argmax(axis=1))
    return anchors, starts, sizes, inner


def _hashes(data: bytes) -> np.ndarray:
    """A hash of the ANCHOR bytes from each position on."""
    hashes, step = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while step < ANCHOR:
        hashes = hashes[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, step, 1 << 64)) + hashes[step:]
        step *= 2
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def _parts(passage: bytes, anchor: int, parts: int, length: int) -> Iterator[tuple[int, int, int]]:
    """`key, first, windows` for each part of a passage: runs of windows with their anchor at a similar place.

    Windows of one part all hold the same bytes beside the anchor, and more of them the more parts there
    are.  These bytes make the key, so equal windows have equal keys.
    """
    width = length - ANCHOR + 1
    at = np.flatnonzero(_hashes(passage).view(np.int64) == anchor)
    windows = np.arange(len(passage) - length + 1)
    anchors = at[np.searchsorted(at, windows)]  # the first one in each window
    part = (anchors - windows) * parts // width
    edges = np.flatnonzero(np.append(True, (np.diff(part) != 0) | (np.diff(anchors) != 0)))
    for first, end in zip(edges.tolist(), [*edges[1:].tolist(), len(windows)], strict=True):
        here, place = int(part[first]), int(anchors[first])
        nearest, farthest = -(-here * width // parts), -(-(here + 1) * width // parts) - 1
        shared = passage[place - nearest : place + length - farthest]
        yield xxhash.xxh3_64_intdigest(shared, here) - (1 << 63), first, end - first


def _passages(rows: DataFrame, length: int) -> DataFrame:
    """The bytes of each run that no equal passage has settled.

    Parts of passages that an earlier text of the same batch has too are `seen` and need no bytes.
    """
    schema = pa.schema([("anchor", pa.int64()), ("doc", pa.int64()), ("twin", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("seen", pa.bool_()), ("bytes", pa.binary())])

    def settled(parts: list[tuple]) -> Iterator[dict]:
        first: dict[tuple[int, bytes], tuple] = {}
        for doc, twin, start, windows, key, data in sorted(parts):
            place = (doc, twin, start)
            seen = first.setdefault((key, data), place) != place
            yield {"anchor": hash(place) if seen else key, "doc": doc, "twin": twin, "start": start, "windows": windows, "seen": seen, "bytes": b"" if seen else data}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            crowded = []
            for row in batch.select(["doc", "twin", "text", "runs"]).to_pylist():
                if last == (last := (row["doc"], row["twin"])):
                    continue  # copies of a row usually follow each other, and one is enough
                runs = [r for r in row["runs"] or [] if not r["seen"]]
                if not runs:
                    continue
                data, whole = row["text"].encode(), []
                for r in runs:
                    passage = data[r["start"] : r["start"] + r["windows"] + length - 1]
                    if r["parts"] == 1:
                        whole.append({"anchor": r["anchor"], "doc": row["doc"], "twin": row["twin"], "start": r["start"], "windows": r["windows"], "seen": False, "bytes": passage})
                        continue
                    for key, first, windows in _parts(passage, r["anchor"], r["parts"], length):
                        crowded.append((row["doc"], row["twin"], r["start"] + first, windows, key, passage[first : first + windows + length - 1]))
                if whole:
                    yield pa.RecordBatch.from_pylist(whole, schema=schema)
                if len(crowded) >= SETTLED_PARTS:
                    yield pa.RecordBatch.from_pylist(list(settled(crowded)), schema=schema)
                    crowded = []
            if crowded:
                yield pa.RecordBatch.from_pylist(list(settled(crowded)), schema=schema)

    return rows.mapInArrow(read, "anchor bigint, doc bigint, twin bigint, start int, windows int, seen boolean, bytes binary")


def _compare(passages: DataFrame, length: int) -> DataFrame:
    """`doc, twin, start, windows`: windows that stand at an earlier place in a passage with the same anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _shards(whole_groups(batches, "anchor")):
            seen = rows["seen"].combine_chunks()
            yield from rows.filter(seen).select(["doc", "twin", "start", "windows"]).to_batches()
            rows = rows.filter(pc.invert(seen))
            if not rows.num_rows:
                continue
            doc, twin, start = (rows[c].to_numpy() for c in ("doc", "twin", "start"))
            order = np.lexsort((start, twin, doc))
            again = (np.diff(doc[order]) == 0) & (np.diff(twin[order]) == 0) & (np.diff(start[order]) == 0)
            order = order[np.append(True, ~again)]  # a row that occurs twice is one text
            data = rows["bytes"].to_pylist()
            member, first, count = repeated_windows([data[i] for i in order], length)
            at = order[member]
            yield pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(twin[at]), pa.array((start[at] + first).astype(np.int32)), pa.array(count.astype(np.int32))], names=["doc", "twin", "start", "windows"])

    return passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "doc bigint, twin bigint, start int, windows int")


def _shards(groups: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Whole groups together, up to the usual size of a shard."""
    waiting: list[pa.Table] = []
    size = 0
    for group in groups:
        waiting.append(group)
        size += group.num_rows
        if size >= SHARD_PASSAGES:
            yield pa.concat_tables(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_tables(waiting)


def repeated_windows(passages: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that an earlier position of the passages already has: passage, first window, number."""
    joined = JoinedStrings(passages)
    suffixes = joined.suffix_array()
    common = joined.permuted_common_prefixes(suffixes)
    new = common[suffixes] < length
    group = np.cumsum(new) - 1
    earliest = np.minimum.reduceat(suffixes, np.flatnonzero(new))
    repeated = np.sort(suffixes[suffixes != earliest[group]])
    opens = np.append(True, np.diff(repeated) != 1)[: len(repeated)]
    first = repeated[opens]
    count = np.diff(np.append(np.flatnonzero(opens), len(repeated)))
    member = np.searchsorted(joined.ends, first)
    return member, first - joined.starts[member], count


def _cut(marked: dict, length: int, whole_characters: bool) -> tuple[bytes, int, int, int]:
    """The bytes outside all removed windows, with the counts of bytes, removed bytes and removed spans."""
    data = marked["text"].encode()
    removed = [r for r in marked["runs"] or [] if r["seen"]] + (marked["found"] or [])
    kept, at, gone, spans, last = [], 0, 0, 0, -1
    for start, end in sorted((r["start"], r["start"] + r["windows"] + length - 1) for r in removed):
        if start > at or last < 0:
            kept.append(data[at:start])
            spans += 1
        gone += max(0, end - max(start, at))
        at = last = max(at, end)
    left = b"".join([*kept, data[at:]])
    return left.decode(errors="ignore").encode() if whole_characters else left, len(data), gone, spans

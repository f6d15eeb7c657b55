"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut into pieces no longer than the window.  Pieces are dealt by hash into
shards of bounded size, and each shard is packed by itself: combinations of one to three
lengths that fill the window are the columns of a non-negative least-squares problem whose
right-hand side is the shard's length histogram.  The rounded solution says how often to
repeat each combination; what it leaves over goes into the tightest gap that fits.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.batches import derive
from tillbook.llm.chunk_table import ChunkTable

WINDOW = 4096
#: Lengths are rounded up to multiples of this share of the window for the combinations.
CLASSES = 128
#: Mean number of pieces per shard.
SHARD_PIECES = 20_000
#: Sequences of one full piece are numbered from here, above those of all shards.
FULL_SEQUENCES = 1 << 62
#: Chunks of lower-case Latin letters only, and some to try a tokenizer with.
WORD, PROBES = re.compile("[a-zß-öø-ÿ]+"), ["a", "the", "tokenisation", "straße", "éàÿ", "qzxjk"]
#: A run of Latin letters before white space or ASCII punctuation, or any run without white space.
CHUNK = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[ \t\n\r\f\v!-&(-/:-@\[-`{-~]|$)|[^ \t\n\r\f\v]+")


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text") -> DataFrame:
    """The rows with `ids` in place of their text: little-endian unsigned 32-bit token ids, then end_id.

    `tokenizer` is a tokenizer file without special tokens added, whose tokens never span white
    space and never join letters with the punctuation after them.  Each distinct chunk is
    encoded once per table.  A null text is empty and has the end id only.
    """

    def prepare():
        table, end = _load(tokenizer), np.array([end_id], "<u4").tobytes()
        return lambda texts: [[ids + end for ids in table.join([_chunks(t) for t in texts])]]

    return derive(docs, text, "ids binary", prepare)


def cut(rows: DataFrame, key: str = "doc_id", ids: str = "ids", window: int = WINDOW) -> DataFrame:
    """One row per piece of at most `window` ids: key, start, length, ids_crc32, doc_tokens."""
    tokens = (F.octet_length(ids) / 4).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), tokens - 1, F.lit(window).cast("long"))
    pieces = rows.where(F.octet_length(ids) > 0).select(key, ids, tokens.alias("doc_tokens"), F.explode(starts).alias("start"))
    piece = F.expr(f"substring(`{ids}`, cast(start * 4 + 1 as int), {4 * window})")
    return pieces.select(key, "start", (F.octet_length(piece) / 4).cast("long").alias("length"), F.crc32(piece).alias("ids_crc32"), "doc_tokens")


def pack(pieces: DataFrame, n_pieces: int, window: int = WINDOW) -> DataFrame:
    """The pieces with `sequence_id` and `offset`; each sequence is gapless from 0 and fits the window.

    `n_pieces` is about the number of pieces shorter than the window and sets the number of shards.
    Pieces are whole and equal rows are packed as often as they occur.  A piece as long as the window
    is a sequence by itself and is not shuffled.
    """
    shards = max(1, round(n_pieces / SHARD_PIECES))
    columns = [c for c in pieces.columns if c not in ("shard", "sequence_id", "offset")]
    full = F.col("length") >= window
    dealt = pieces.where(~full).select(*columns, F.pmod(F.xxhash64(*columns), F.lit(shards)).alias("shard"))
    schema = dealt.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(columns, ignore_index=True)
        sequence, offset = pack_lengths(rows["length"].to_numpy(), window)
        return rows.assign(sequence_id=sequence + (int(rows["shard"].iloc[0]) << 32), offset=offset)[schema.names]

    own = F.lit(FULL_SEQUENCES) + F.monotonically_increasing_id()
    alone = pieces.where(full).select(*columns, own.alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return dealt.groupBy("shard").applyInPandas(place, schema).unionByName(alone)


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each length; lengths lie between 1 and the window."""
    unit = -(-window // CLASSES)
    kinds = -(-lengths // unit)
    waiting = {int(k): np.flatnonzero(kinds == k).tolist() for k in np.unique(kinds)}
    combinations = _combinations(CLASSES)
    usable = np.isin(combinations, [0, *waiting]).all(axis=1)
    columns = combinations[usable]
    matrix = np.zeros((CLASSES + 1, len(columns)))
    for part in columns.T:
        np.add.at(matrix, (part, np.arange(len(columns))), 1)
    histogram = np.bincount(kinds, minlength=CLASSES + 1).astype(float)
    repeats = np.floor(nonnegative_least_squares(matrix[1:], histogram[1:]) + 1e-6).astype(int)
    sequences: list[list[int]] = []
    for combination, count in zip(columns[repeats > 0].tolist(), repeats[repeats > 0].tolist(), strict=True):
        parts = [k for k in combination if k]
        for _ in range(min([count, *(len(waiting[k]) // parts.count(k) for k in parts)])):
            sequences.append([waiting[k].pop() for k in parts])
    _fill_gaps(sequences, [i for k in sorted(waiting, reverse=True) for i in waiting[k]], lengths, window)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, members in enumerate(sequences):
        sequence[members] = number
        offset[members] = np.cumsum([0, *lengths[members[:-1]]])
    return sequence, offset


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """x >= 0 with the least |matrix x - target|, by the active-set method of Lawson and Hanson."""
    gram, moment = matrix.T @ matrix, matrix.T @ target
    x, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    for _ in range(3 * matrix.shape[0]):
        gain = np.where(active, -np.inf, moment - gram @ x)
        if not len(gain) or gain.max() <= 1e-6 * (1 + np.abs(target).max()):
            break
        active[gain.argmax()] = True
        while active.any():
            solved = np.zeros_like(x)
            solved[active] = _solve(gram[np.ix_(active, active)], moment[active])
            falling = active & (solved <= 1e-9)
            if not falling.any():
                x = solved
                break
            step = np.min(x[falling] / np.maximum(x[falling] - solved[falling], 1e-12))
            x = x + step * (solved - x)
            active &= x > 1e-9
            x[~active] = 0
    return x


def _solve(gram: np.ndarray, moment: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(gram, moment)
    except np.linalg.LinAlgError:  # dependent columns
        return np.linalg.lstsq(gram, moment, rcond=None)[0]


def _fill_gaps(sequences: list[list[int]], left: list[int], lengths: np.ndarray, window: int) -> None:
    """Puts each piece, longest first, into the sequence with the smallest gap that holds it."""
    gaps, sizes = defaultdict(list), 0  # sequences by gap, and a bit for each gap that occurs
    for number, members in enumerate(sequences):
        gap = window - int(lengths[members].sum())
        gaps[gap].append(number)
        sizes |= 1 << gap
    for piece in sorted(left, key=lambda i: -lengths[i]):
        size = int(lengths[piece])
        if fitting := sizes >> size:
            gap = size + (fitting & -fitting).bit_length() - 1
            number = gaps[gap].pop()
            sequences[number].append(piece)
            if not gaps[gap]:
                sizes ^= 1 << gap
        else:
            gap, number = window, len(sequences)
            sequences.append([piece])
        gaps[gap - size].append(number)
        sizes |= 1 << (gap - size)


@cache
def _combinations(total: int) -> np.ndarray:
    """All multisets of at most three positive numbers with this sum, padded with zeros."""
    return np.array([(a, b, total - a - b) for a in range(total // 3 + 1) for b in range(a, (total - a) // 2 + 1)])


@cache
def _load(path: str) -> ChunkTable:
    """The tokenizer's table of chunks, kept for the later tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)

    model, letters = tokenizer.model, _byte_letters()

    def encode_whole(chunks: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def encode_word(word: str) -> bytes:
        return array("I", [token.id for token in model.tokenize(word.translate(letters))]).tobytes()

    # Letters need no normalising or splitting where the model reads bytes, which a few words tell.
    direct = list(map(encode_word, PROBES)) == encode_whole(PROBES)

    def encode(chunks: list[str]) -> Iterator[bytes]:
        others = [c for c in chunks if not (direct and WORD.fullmatch(c))]
        encoded = dict(zip(others, encode_whole(others), strict=True))
        return (encoded[c] if c in encoded else encode_word(c) for c in chunks)

    return ChunkTable(encode)


def _byte_letters() -> dict[int, str]:
    """Letters beyond ASCII as byte-level models spell them: one character for each byte of their UTF-8."""
    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return {code: spell(chr(code))[0][0] for code in range(0xDF, 0x100)}


def _chunks(text: str | None) -> list[str]:
    if not text:
        return []
    if "<|" in text:  # may name a special token, whose letters stay as they are
        return [text]
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return CHUNK.findall(text)
    return CHUNK.findall(text.lower())  # fewer distinct chunks; the tokenizer lowers them itself

"""SentencePiece encoding and decoding with a table of distinct words.

In a vocabulary whose pieces have white-space markers only at their start, no merge
crosses from a word into the marker that follows it.  A text's ids are then the ids of
its marked words one after another, so each distinct word is segmented once per table
instead of once per occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillbook.llm.batches import derive
from tillbook.llm.chunk_table import ChunkTable

MARK = "▁"
#: A line feed, or a word with the markers before it, or markers that end a line.
CHUNK = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")


def encode(docs: DataFrame, model: str, text: str = "text", begin_end: bool = True) -> DataFrame:
    """The rows with `ids` in place of their text: little-endian unsigned 32-bit piece ids.

    The ids equal those of the library's own `encode` of the whole text, with the begin and
    end ids around them unless `begin_end` is false.  A null text counts as empty.  `model`
    is a BPE model file that the executors can read.
    """

    def prepare():
        processor, table = _load(model)
        ends = [np.array([i], "<u4").tobytes() if begin_end else b"" for i in (processor.bos_id(), processor.eos_id())]

        def compute(texts: list[str | None]) -> list[list[bytes]]:
            marked = [CHUNK.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
            return [[ends[0] + ids + ends[1] for ids in table.join(marked)]]

        return compute

    return derive(docs, text, "ids binary", prepare)


def decode(rows: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """The rows with the decoded `text` in place of their ids; null ids give an empty text."""

    def prepare():
        processor, _ = _load(model)
        return lambda values: [[processor.decode(np.frombuffer(v or b"", "<u4").tolist()) for v in values]]

    return derive(rows, ids, "text string", prepare)


@cache
def _load(model: str) -> tuple[SentencePieceProcessor, ChunkTable]:
    """The model and its table of words, kept for the later tasks of a Python worker."""
    processor = SentencePieceProcessor(model_file=model)
    check_boundaries(processor)
    lead = len(processor.encode("\n"))

    def segment(chunks: list[str]) -> Iterator[bytes]:
        for ids in processor.encode(["\n" + c for c in chunks], num_threads=1):
            yield np.array(ids[lead:], "<u4").tobytes()

    return processor, ChunkTable(segment)


def check_boundaries(processor: SentencePieceProcessor) -> None:
    """Raises ValueError where a piece could join a word with what follows it."""
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    crossing = [p for p in pieces if MARK in p.lstrip(MARK) or "\n" in p]
    if crossing:
        raise ValueError(f"pieces cross white-space markers, for example {crossing[:3]}")
    if processor.encode("a  b ") != processor.encode(f"a{MARK}{MARK}b{MARK}") or processor.decode(processor.encode("a  b ")) != "a  b ":
        raise ValueError("the model's normaliser changes white space")

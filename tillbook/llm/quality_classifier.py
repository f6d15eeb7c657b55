"""Text quality by nearest neighbours among labelled texts in a latent-semantic space.

Texts become counts of hashed three-byte terms and of a few repetition terms.  A truncated
singular value decomposition of a bounded, labelled sample gives the latent space.  The
sample's vectors are broadcast; every text is compared with all of them in matrix blocks
and takes the labels of its nearest neighbours, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import derive

TERMS = 4096
#: Terms for repetition, after the hashed ones: the percentages of words that repeat their neighbour,
#: of word pairs seen before and of lines seen before.  They weigh as much as many hashed terms.
EXTRA = 3
EXTRA_WEIGHT = 12
#: Labelled texts per label in the sample; with the dimensions this bounds what the driver gathers and broadcasts.
EXAMPLES = 1500
DIMENSIONS = 48
NEIGHBOURS = 15


@dataclass(frozen=True)
class Space:
    """Labelled vectors of unit length in the latent space, and the way into it."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts) * self.weights) @ self.axes)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest neighbours; each label weighs the same in the sample."""
        similar = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, similar.shape[1])
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(similar, near, axis=1).astype(float), 0.01) ** 8
        balance = 1 / np.maximum(np.bincount(self.labels, minlength=2), 1)
        weight = weight * balance[self.labels[near]]
        share = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return np.where(similar.max(axis=1) > 0, share, 0.5)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", examples: int = EXAMPLES) -> Space | None:
    """The latent space of up to `examples` texts of label 0 and as many of label 1.

    The sample has the keys with the smallest hashes, so it doesn't depend on the order of rows.
    Only its keys are broadcast to find their texts.  Rows without a text or a label are left out; None if nothing is left.
    """
    rows = labels.select(key, F.col(label).cast("int").alias("label"), F.xxhash64(key).alias("order")).where(F.col(key).isNotNull())
    bad, good = (rows.where(F.col("label") == value).orderBy("order", key).limit(examples) for value in (0, 1))
    drawn = docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(bad.union(good)), key)
    found = derive(drawn, text, "terms array<int>, counts array<int>", lambda: lambda texts: list(zip(*[_sparse(t) for t in texts], strict=True)) or [[], []]).collect()
    if not found:
        return None
    found.sort(key=lambda r: (r["order"], r["terms"]))  # of equal neighbours, neither label comes first
    counts = np.zeros((len(found), TERMS + EXTRA), np.float32)
    for row, example in zip(counts, found, strict=True):
        row[example["terms"]] = example["counts"]
    weights = (np.log((1 + len(found)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    weights[TERMS:] = EXTRA_WEIGHT
    weighted = _unit(np.log1p(counts) * weights)
    axes = _main_axes(weighted, DIMENSIONS)
    return Space(weights, axes, _unit(weighted @ axes), np.array([r["label"] for r in found]))


def score(docs: DataFrame, space: Space | None, text: str = "text") -> DataFrame:
    """The rows with `score` in place of their text: how far the neighbours have label 1, from 0 to 1.

    A text that resembles no labelled one, such as a null or empty text, scores 0.5, and so does
    every text without a space (no labelled text at all).
    """
    shared = docs.sparkSession.sparkContext.broadcast(space)

    def prepare() -> Callable[[list], list]:
        known = shared.value
        if known is None:
            return lambda texts: [[0.5] * len(texts)]
        return lambda texts: [np.concatenate([known.vote(np.stack([_counts(t) for t in texts[i : i + 250]])) for i in range(0, len(texts), 250)]).astype(float)]

    return derive(docs, text, "score double", prepare)


def keep_good(docs: DataFrame, space: Space | None, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows whose text scores `least` or more, with their own columns only."""
    whole = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs[text].alias("scored"))
    return score(whole, space, "scored").where(F.col("score") >= least).select("row.*")


def _counts(text: str | None) -> np.ndarray:
    """Counts of all terms of a whole text."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    terms = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.strip()]
    pairs = list(zip(words, words[1:]))
    repeats = [(sum(a == b for a, b in pairs), pairs), (len(pairs) - len(set(pairs)), pairs), (len(lines) - len(set(lines)), lines)]
    extra = [round(100 * n / max(1, len(of))) for n, of in repeats]
    return np.concatenate([np.bincount(terms, minlength=TERMS), extra]).astype(np.float32)


def _sparse(text: str | None) -> tuple[list[int], list[int]]:
    counts = _counts(text)
    terms = np.flatnonzero(counts)
    return terms.tolist(), counts[terms].astype(int).tolist()


def _main_axes(rows: np.ndarray, size: int) -> np.ndarray:
    """The first right singular vectors, by subspace iteration from a fixed start."""
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], min(size, *rows.shape))).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    return basis


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

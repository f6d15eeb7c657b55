"""Language identification as a mixture of languages per text.

Letter n-grams are counted per language over all training texts.  A text is read as short
stretches, each written in one language of a set; expectation-maximisation estimates the
set's proportions.  The set starts with the best single language and grows while the
likelihood gains more than the penalty for one more proportion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import derive

#: Hashed n-grams.  A model holds this many numbers per language.
GRAMS = 1 << 15
#: N-grams per stretch.
STRETCH = 40
NO_LANGUAGE = "und"
#: ASCII bytes other than letters become spaces, so that digits and symbols say nothing.
LETTERS = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))


@dataclass(frozen=True)
class Model:
    languages: list[str]
    log_likelihood: np.ndarray  # of each n-gram, by language

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the largest proportion, and that proportion; for a single language, how likely it is among all."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return NO_LANGUAGE, 0.0
        grams = _grams(text)
        if not len(grams):
            return self.languages[0], 1 / len(self.languages)
        stretches = np.add.reduceat(self.log_likelihood[grams], np.arange(0, len(grams), STRETCH), axis=0)
        chosen, shares = self.mixture(stretches)
        best = chosen[int(np.argmax(shares))]
        if len(chosen) > 1:
            return self.languages[best], float(shares.max())
        total = stretches.sum(axis=0)
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())

    def mixture(self, stretches: np.ndarray) -> tuple[list[int], np.ndarray]:
        """The languages chosen for the stretches' log-likelihoods, and their proportions."""
        chosen = [int(stretches.sum(axis=0).argmax())]
        shares, likelihood = np.ones(1), stretches[:, chosen[0]].sum()
        penalty = 0.5 * np.log(len(stretches) + 1) + 3
        while len(chosen) < len(self.languages):
            gains = np.maximum(stretches - stretches[:, chosen].max(axis=1, keepdims=True), 0).sum(axis=0)
            extra = int(gains.argmax())
            if gains[extra] <= penalty:  # no proportions can gain more than this
                break
            wider = _proportions(stretches[:, [*chosen, extra]])
            if wider[1] - likelihood <= penalty:
                break
            chosen, (shares, likelihood) = [*chosen, extra], wider
        return chosen, shares


def fit(labelled: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """The n-gram likelihoods of each language, counted over all rows with a text and a language.

    Each task counts its own rows, Spark sums the counts, and the driver gets one number per
    language and hashed n-gram, however long the table is.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(language, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                totals.setdefault(name, np.zeros(GRAMS, np.int64))
                totals[name] += np.bincount(_grams(value), minlength=GRAMS)
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen])], names=["language", "gram", "n"])

    summed = rows.mapInArrow(count, "language string, gram int, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(summed["language"].unique())
    counts = np.full((GRAMS, len(names)), 0.5)
    for i, name in enumerate(names):
        own = summed[summed["language"] == name]
        counts[own["gram"], i] += own["n"]
    return Model(names, np.log(counts / counts.sum(axis=0)).astype(np.float32) if names else counts)


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows with `lang_pred` and `score` in place of their text.

    The score is the language's proportion in a mixed text, and its likelihood among all languages
    in a text of one language.  A text that is null or has no letter is `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[list], list]:
        predict = shared.value.predict
        return lambda texts: list(zip(*[predict(t) for t in texts], strict=True)) or [[], []]

    return derive(docs, text, "lang_pred string, score double", prepare)


def _proportions(stretches: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the columns by expectation-maximisation, and the log-likelihood that they reach."""
    top = stretches.max(axis=1, keepdims=True)
    likelihoods, shares = np.exp(stretches - top), np.full(stretches.shape[1], 1 / stretches.shape[1])
    for _ in range(30):
        joint = likelihoods * shares
        wider = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
        done = np.abs(wider - shares).max() < 1e-3
        shares = wider
        if done:
            break
    return shares, float(np.log((likelihoods * shares).sum(axis=1)).sum() + top.sum())


def _grams(text: str) -> np.ndarray:
    """Hashes of all runs of three bytes with a letter in them, in the order of the text."""
    data = np.frombuffer(b" " + text.lower().encode().translate(LETTERS) + b" ", np.uint8).astype(np.uint32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    codes = codes[(codes & 0xFFFF) != 0x2020]
    return (codes * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64)

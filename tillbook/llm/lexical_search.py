"""The best documents of a corpus for each text of a query set, by the words that they share.

The corpus is read once into a narrow index that holds only words of the queries.  Every task
then answers all queries for its own documents, one query word at a time, the rarest first.  A
document gets an accumulator only while the words still to come could lift it to the score of
the last document wanted; after that, only existing accumulators are updated.  The scores that
come out are exact, and few rows per task are left to rank.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.components import stored

#: Queries answered together; a larger set is answered in several passes over the corpus.
QUERY_BLOCK = 2000
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(FOLD).split()


def search(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", query: str = "text", best: int = 20) -> DataFrame:
    """`item, rank, key, score`: the `best` documents with a score above 0 per query, equal scores by ascending key.

    A word weighs floor(1000 ln((2N + 2) / (2 df + 1))), for N documents with words of which df hold it.
    A document of n words adds, for each word of the query that it holds tf times, repeats included, the
    weight times (10^9 tf) div (1000 tf + 12 m), where m = 75 + (25 n N) div L and L is the length of
    the corpus in words.  Null and empty texts have no words.  Equal rows of `queries` are one query, and
    repeated documents rank one by one.  Other columns are ignored.
    """
    asked = queries.select(F.col(f"`{item}`").alias("item"), F.col(f"`{query}`").alias("words")).distinct()
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    corpus = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).orderBy("item", "words").collect()
        answers = _answers(corpus, [Counter(terms(r.words)) for r in part], best)
        items = queries.sparkSession.createDataFrame([(i, r.item) for i, r in enumerate(part)], StructType([*StructType.fromDDL("query int"), asked.schema["item"]]))
        answers = answers.join(F.broadcast(items), "query")  # at most about QUERY_BLOCK rows
        found = answers if found is None else found.unionByName(answers)
    return found.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def _answers(corpus: DataFrame, queries: list[Counter], best: int) -> DataFrame:
    """`query, rank, key, score` for queries given by their place in the list."""
    vocabulary = {word: i for i, word in enumerate(sorted({w for q in queries for w in q}))}
    index = stored(_index(corpus, vocabulary), "index")
    size = index.agg(F.count("*").alias("docs"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for word, docs in index.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # one row per word of the queries
        holding[word] = docs
    weights = [math.floor(1000 * math.log((2 * size.docs + 2) / (2 * int(n) + 1))) for n in holding]
    plans = []
    for asked in queries:
        rarest_first = sorted((int(holding[vocabulary[w]]), vocabulary[w], n) for w, n in asked.items() if holding[vocabulary[w]])
        plans.append([(word, n * weights[word]) for _, word, n in rarest_first])
    schema = StructType([*StructType.fromDDL("query int, score long"), corpus.schema["key"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        leaders = [np.zeros(best, np.int64) for _ in plans]  # the best scores of this task so far, the last one first
        for batch in batches:
            batch = batch.take(pc.array_sort_indices(batch.column("key"), null_placement="at_start")) if batch.num_rows else batch
            postings = Postings.of(batch, size.docs, size.words)
            for number, plan in enumerate(plans):
                docs, scores = postings.best(plan, best, int(leaders[number][0]))
                if len(docs):
                    leaders[number] = np.sort(np.concatenate([leaders[number], scores]))[-best:]
                    made = [pa.array(np.full(len(docs), number, np.int32)), pa.array(scores), batch.column("key").take(pa.array(docs))]
                    yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(made, target, strict=True)], schema=target)

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return index.mapInArrow(run, schema).withColumn("rank", rank).where(F.col("rank") <= best)


def _index(corpus: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with words: its length, and how often it holds which words of the vocabulary."""
    schema = StructType([corpus.schema["key"], *StructType.fromDDL("length long, words array<int>, times array<int>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        for batch in batches:
            kept, lengths, words, times = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                if split := terms(text.as_py()):
                    counts = Counter(map(vocabulary.get, split))
                    counts.pop(None, None)
                    kept.append(row)
                    lengths.append(len(split))
                    words.append(list(counts))
                    times.append(list(counts.values()))
            made = [batch.column("key").take(pa.array(kept, pa.int64())), *[pa.array(v, target.field(i).type) for i, v in enumerate((lengths, words, times), 1)]]
            yield pa.RecordBatch.from_arrays([made[0].cast(target.field(0).type), *made[1:]], schema=target)

    return corpus.mapInArrow(run, schema)


@dataclass(frozen=True)
class Postings:
    """The documents of a batch by word, each with what one unit of the word's weight adds to its score."""

    size: int
    docs: np.ndarray
    gains: np.ndarray
    starts: dict[int, slice]

    @classmethod
    def of(cls, batch: pa.RecordBatch, docs: int, words: int) -> Postings:
        lengths = batch.column("length").to_numpy()
        held = batch.column("words")
        sizes = pc.list_value_length(held).to_numpy(zero_copy_only=False)
        word, times = held.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(lengths)), sizes)
        norm = 75 + 25 * lengths * docs // max(1, words)
        order = np.argsort(word, kind="stable")
        gains = 10**9 * times // (1000 * times + 12 * norm[doc])
        distinct, first = np.unique(word[order], return_index=True)
        return cls(len(lengths), doc[order], gains[order], {int(w): slice(a, b) for w, (a, b) in zip(distinct, pairwise([*first.tolist(), len(word)]), strict=True)})

    def best(self, plan: Sequence[tuple[int, int]], count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the `count` best for weighted words, the rarest first; none scores below `least`."""
        plan = [(self.starts[word], weight) for word, weight in plan if word in self.starts]
        most = [weight * int(self.gains[where].max()) for where, weight in plan]
        to_come = np.cumsum([0, *most[::-1]])[::-1].tolist()
        scores = np.zeros(self.size, np.int64)
        live = None
        for (where, weight), left in zip(plan, to_come, strict=False):
            docs, gains = self.docs[where], self.gains[where] * weight
            if live is None:
                if np.count_nonzero(scores) >= count:
                    least = max(least, int(np.partition(scores, -count)[-count]))
                if left < least:  # no document without an accumulator can still get among the best
                    live = np.flatnonzero(scores)
            if live is None:
                scores[docs] += gains
            else:
                live = live[scores[live] + left >= least]
                at = np.minimum(np.searchsorted(docs, live), len(docs) - 1)
                same = docs[at] == live
                scores[live[same]] += gains[at[same]]
        live = np.flatnonzero(scores) if live is None else live
        live = live[scores[live] >= max(1, least)]
        live = live[np.argsort(-scores[live], kind="stable")][:count]
        return live, scores[live]

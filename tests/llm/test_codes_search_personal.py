"""Vector codes, lexical search and personal data against plain Python; all rows are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillbook.llm import code_compression, lexical_search, personal_data, queries


def coded_plainly(rows, parts, entries, rounds):
    """Codes and squared errors by comparing every part with its whole codebook in every round."""
    usable = sorted((k, [math.floor(4096 * x) for x in v]) for k, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    values = np.array([v for _, v in usable], np.int64).reshape(len(usable), parts, -1)
    books = values[:entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        distances = ((values[:, :, None] - books[None]) ** 2).sum(axis=-1)
        codes = distances.argmin(axis=-1)
        for p, e in np.ndindex(books.shape[:2]) if turn < rounds else ():
            if (codes[:, p] == e).any():
                books[p, e] = values[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return {k: (bytes(c.tolist()), int(d)) for (k, _), c, d in zip(usable, codes, distances.min(axis=-1).sum(axis=1), strict=True)}, books


def test_codes_equal_full_comparisons(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(7, 16))
    rows = [(i, (centres[i % 7] + draw.normal(size=16) * 0.3).round(2).tolist()) for i in range(600)]
    rows += [(700 + i, rows[3][1]) for i in range(40)]  # a group of equal vectors
    rows += [(900, None), (901, []), (902, [None] * 16), (903, [float("nan")] * 16), (904, [float("inf")] * 16), (905, [0.0] * 16)]
    table = spark.createDataFrame([(k, v, k % 3 or None, "x") for k, v in rows], "vec_id long, embedding array<float>, label int, totals string").repartition(5)
    found, books = code_compression.compress(table, parts=4, entries=9, rounds=5)
    rows = [(k, v and [x if x is None else float(np.float32(x)) for x in v]) for k, v in rows]
    codes, plain = coded_plainly(rows, 4, 9, 5)
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.collect()} == codes
    assert books.tolist() == plain.tolist()


def test_codes_of_few_and_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    found, books = code_compression.compress(empty)
    assert found.columns == ["vec_id", "label", "code", "error"] and found.count() == 0 and books.size == 0
    one = spark.createDataFrame([(1, [0.5] * 8, None), (2, [0.5] * 16, None)], "vec_id long, embedding array<float>, label int")
    assert [(r.vec_id, bytes(r.code), r.error) for r in code_compression.compress(one)[0].collect()] == [(1, bytes(8), 0)]


def test_codes_of_an_embedding_table(spark, tmp_path):
    rows = [(i, [float(i % 5)] * 8, None if i % 2 else 1) for i in range(30)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.embedding_codes(spark, str(tmp_path)).collect()
    codes, books = coded_plainly([r[:2] for r in rows], 8, 16, 6)
    total = {label: sum(codes[k][1] for k, _, of in rows if of == label) for label in (None, 1)}
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert {tuple(r) for r in found} == {(k, codes[k][0].hex(), codes[k][1], total[label], digest) for k, _, label in rows}


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked_plainly(docs, asked, best):
    def split(text):
        return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))

    held = [(k, Counter(split(t))) for k, t in docs if split(t)]
    total, words = len(held), sum(sum(c.values()) for _, c in held)
    holding = Counter(w for _, c in held for w in c)
    found = set()
    for item, text in asked:
        scores = []
        for key, counts in held:
            norm = 75 + 25 * sum(counts.values()) * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 12 * norm)) for w in split(text) if w in counts)
            scores += [(-score, key)] if score else []
        found |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:best], 1)}
    return found


@pytest.mark.parametrize("batch", [7, 10000])
def test_search_equals_scoring_every_document(spark, batch):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["É", "été", "日本", "İ"]
    docs = [(i, " ".join(draw.choices(words, [1 / (j + 1) for j in range(64)], k=draw.randrange(1, 40)))) for i in range(400)]
    docs += [(500 + i, docs[5][1].upper()) for i in range(60)] + [(600, None), (601, ""), (602, "-- !"), (603, "w1 " * 20000)]  # ties, no words, a long text
    asked = [(i, " ".join(draw.choices(words, k=12))) for i in range(12)] + [(20, None), (21, "unheard"), (22, docs[5][1] + " w1 w1")]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, length int").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = lexical_search.search(table, spark.createDataFrame([*asked, asked[0]], "item_id long, text string"), best=6).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found)) and {(r.item_id, r.rank, r.doc_id, r.score) for r in found} == ranked_plainly(docs, asked, 6)


def test_search_in_blocks_of_queries_and_empty_tables(spark, monkeypatch):
    docs = [(i, f"a{i % 7} b{i % 3} c") for i in range(50)]
    asked = [(i, f"a{i} b1") for i in range(9)]
    corpus, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(asked, "item_id long, text string")
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 4)
    assert {tuple(r) for r in lexical_search.search(corpus, items).collect()} == ranked_plainly(docs, asked, 20)
    assert lexical_search.search(corpus.limit(0), items).count() == lexical_search.search(corpus, items.limit(0)).count() == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(re.sub("[ -]", "", s)) <= 19 and personal_data.passes_luhn(re.sub("[ -]", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def test_certain_kinds_equal_plain_patterns():
    draw = random.Random(3)
    pieces = ["a", "@", ".", "b-c", "1", "25", "4111 1111 1111 1111", "4111-1111", "+1 (", ")", " ", "-", "_", "x@y.zz", "1.2.3.4", "999", "é", "\n"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 14)))
        expected = [(kind, m.start(), m.end()) for kind, (pattern, ok) in PLAIN.items() for m in re.finditer(pattern, text) if ok(m.group())]
        assert [s[:3] for s in personal_data.find_spans(text) if s.kind in PLAIN] == expected, text


def test_checksums_and_context():
    # Published example numbers, not those of people.
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")
    assert personal_data.passes_mod_97("GB82WEST12345698765432") and not personal_data.passes_mod_97("GB82WEST12345698765433")
    kinds = {text: [s.kind for s in personal_data.find_spans(text)] for text in (
        "IBAN GB82 WEST 1234 5698 7654 32.", "GB82 WEST 1234 5698 7654 33", "social security 219-09-9999", "part 219-09-9999", "219-09-9999")}
    assert list(kinds.values()) == [["iban"], [], ["ssn"], [], []]
    near, far = (next(personal_data.find_spans(t)) for t in ("my card 4111111111111111", "4111111111111111"))
    assert near.score > far.score


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "a.", "+1", "A1", "+1 (", "AB12 ", "1-"])
def test_long_runs_take_linear_time(unit):
    assert len(list(personal_data.find_spans(unit * 500_000 + "@"))) < 500_000  # ends within seconds


def test_personal_data_beside_clashing_columns(spark):
    rows = [(1, "write to a.b@c.de", "x", "y", 2), (1, None, None, None, None), (2, "", "x", "y", 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, SPANS string, `a.b` string, kind int")
    found = personal_data.find(table)
    assert found.columns == ["doc_id", "a.b", "kind", "spans"]
    assert sorted(len(r.spans) for r in found.collect()) == [0, 0, 1]
    assert personal_data.find(table.limit(0)).count() == 0

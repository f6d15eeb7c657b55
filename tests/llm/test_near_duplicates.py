"""Near-duplicate operators against brute force over small rows made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tillbook.llm import embedding_dedup, quality_classifier, simhash_dedup, suffix_dedup
from tillbook.llm.components import connected_components, split_groups, with_smallest
from tillbook.llm.suffix_array import JoinedStrings


def reachable(keys, linked):
    """The smallest key that each key reaches."""
    least = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_empty_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_smallest_of_large_and_small_groups(spark):
    rows = [(0, i) for i in range(3000, 0, -1)] + [(g, g + i) for g in range(1, 1200) for i in range(2)] + [(5000, None)]
    found = with_smallest(spark.createDataFrame(rows, "g long, v long"), "g", "v", "least").collect()
    assert sorted((r.g, r.v or 0, r.least) for r in found) == sorted((g, v or 0, None if v is None else g or 1) for g, v in rows)


def test_split_groups_lets_every_pair_meet_once(spark):
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 99)], "g int, m int")
    parts = {}
    for r in split_groups(rows, ["g"], "m", 12).collect():
        parts.setdefault((r.g, tuple(r.part)), []).append((r.own, r.m))
    met = [tuple(sorted((a[1], b[1]))) for (_, (x, y)), rs in parts.items() for i, a in enumerate(rs) for b in rs[i + 1 :] if x == y or a[0] != b[0]]
    assert sorted(met) == [(a, b) for a in range(50) for b in range(a + 1, 50)]


def test_embedding_groups_equal_brute_force(spark):
    random_numbers = np.random.default_rng(3)
    centres = random_numbers.standard_normal((12, 16))
    vectors = [(i, (centres[i % 12] + random_numbers.standard_normal(16) * 0.1 * (i % 5)).tolist()) for i in range(200)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, vectors[3][1]), (905, vectors[3][1]), (906, [1.0, 2.0])]
    found = embedding_dedup.duplicate_groups(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")).collect()
    assert len(found) == 208
    usable = vectors + odd[5:7]
    unit = np.array([v for _, v in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    ids = [i for i, _ in usable]
    expected = reachable(ids, [(ids[a], ids[b]) for a, b in np.argwhere(near)])
    links = {i: int(n) for i, n in zip(ids, near.sum(axis=1) - 1)}
    for r in found:
        assert (r.n_links, r.component_id) == ((links[r.vec_id], expected[r.vec_id]) if r.vec_id in links else (0, r.vec_id))


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    draw = random.Random(5)
    base = [[draw.choice("alpha beta gamma delta Epsilon zeta eta theta".split()) for _ in range(400)] for _ in range(8)]
    texts = [None, "", " \n", "one", "One", "two words"]
    for words in base:
        for edits in range(4):
            changed = list(words)
            for _ in range(edits):
                changed[draw.randrange(400)] = "changed"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = {i: simhash(t) for i, t in enumerate(texts)}
    expected = reachable(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4])
    found = simhash_dedup.duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], expected[i]) for i in prints}
    assert sorted(r.doc_id for r in simhash_dedup.keep_first(docs).collect()) == sorted(set(expected.values()))


def test_tree_finds_all_within_the_radius():
    draw = random.Random(1)
    values = [draw.getrandbits(12) for _ in range(300)]
    tree = simhash_dedup.Tree()
    for v in values:
        tree.add(v)
    for v in values[:50]:
        assert sorted(tree.within(v, 3)) == sorted({x for x in values if (x ^ v).bit_count() <= 3})


@pytest.mark.parametrize("letters", [1, 2, 256])
def test_suffix_array_and_common_prefixes(letters):
    draw = np.random.default_rng(letters)
    for _ in range(40):
        strings = [bytes(draw.integers(0, letters, draw.integers(1, 30)).astype(np.uint8)) for _ in range(4)]
        joined = JoinedStrings(strings)
        suffixes = joined.suffix_array()
        separators = iter(range(4))
        text = [next(separators) if s == 0 else int(s) + 10 for s in joined.symbols]
        assert suffixes.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        common = joined.permuted_common_prefixes(suffixes)
        for a, b in zip(suffixes, suffixes[1:]):
            shared = next(n for n in range(len(text)) if a + n >= len(text) or b + n >= len(text) or text[a + n] != text[b + n])
            assert common[b] == shared


def without_repeats(rows, length=100):
    seen, left = set(), {}
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        left[key] = (bytes(b for b, g in zip(data, gone) if not g), len(re.findall(b"\1+", gone)))
    return left


def test_repeated_strings_are_removed_exactly(spark):
    draw = random.Random(2)
    long = "".join(draw.choice("abcde ") for _ in range(900))
    cycle = "abcdefghij" * 60
    texts = ["a" * 500, "a" * 99, "a" * 100, cycle, "zz" + cycle[:250] + "yy" + cycle[50:400], None, "", long, long[100:350] + "Q" + long[351:700], "é" * 80 + long[:120], long[:99], long[:100], long, long]
    rows = list(enumerate(texts))
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in found} == without_repeats(rows)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found)


def test_crowded_anchors_are_spread_without_losing_a_repeat(spark, monkeypatch):
    draw = random.Random(4)
    letters = lambda n: "".join(draw.choice("abcde ") for _ in range(n))
    common, line = letters(140), letters(70)
    texts = []
    for i in range(150):  # surroundings that agree for a few letters, or for many with an earlier text
        before, after = letters(60), letters(60)
        texts += [before + common + after, letters(i) + line + letters(50), before[i % 60 :] + line + after, "-" * (90 + i) + line]
    rows = list(enumerate(texts))
    expected = without_repeats(rows)
    for crowd in (1, 20, 200):
        monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
        found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
        assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in found} == expected


def test_an_anchor_in_many_surroundings_has_many_keys():
    draw = np.random.default_rng(6)
    anchor = bytes(draw.integers(97, 123, suffix_dedup.ANCHOR).astype(np.uint8))
    value, keys = int(suffix_dedup._hashes(anchor).view(np.int64)[0]), []
    for _ in range(1000):
        before, after = (bytes(draw.integers(97, 123, 68).astype(np.uint8)) for _ in range(2))
        found = list(suffix_dedup._parts(before + anchor + after, value, 5, 100))
        assert sum(n for _, _, n in found) == 69
        keys += [key for key, _, _ in found]
    assert len(set(keys)) == len(keys) == 5000


def test_repeated_rows_are_one_text(spark):
    draw = random.Random(8)
    long, other = ("".join(draw.choice("abcde ") for _ in range(400)) for _ in range(2))
    rows = [(1, long), (2, other[:150] + long[90:230] + other[150:]), (3, long[:260] + "Q" + other)]
    docs = spark.createDataFrame([rows[0], *rows, rows[0], rows[2]], "doc_id long, text string").repartition(3)
    found = sorted((r.doc_id, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect())
    expected = without_repeats(rows)
    assert found == [(i, expected[i][0]) for i in (1, 1, 1, 2, 3, 3)]


def test_another_text_with_the_key_of_a_near_duplicate_stays(spark):
    docs = spark.createDataFrame([(1, "one text of a few words"), (2, "One text of a few words"), (2, "nothing like the others at all")], "doc_id long, text string")
    assert sorted(r.text for r in simhash_dedup.keep_first(docs).collect()) == ["nothing like the others at all", "one text of a few words"]


def test_pipeline_drops_what_the_classifier_rejects(spark, monkeypatch):
    scores = {"poor": 0.4, "good": 0.6}
    monkeypatch.setattr(corpus_pipeline, "quality_model", lambda spark, folder: None)
    monkeypatch.setattr(quality_classifier, "score", lambda docs, space, text: docs.withColumn("score", F.when(F.col(text) == "poor", scores["poor"]).otherwise(scores["good"])))
    docs = spark.createDataFrame([(1, "poor"), (2, "good")], "doc_id long, text string")
    assert [r.text for r in corpus_pipeline.keep_by_classifier(spark, docs, "").collect()] == ["good"]

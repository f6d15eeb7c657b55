"""Text operators against libraries, plain Python and held-out rows; all texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillbook.llm import html_extraction, language_id, license_scan, packing, quality_classifier, quality_rules, sentencepiece_codec

ODD = [None, "", " ", "\n", "a  b ", " a", "x\ny  \n\n z", "▁a▁ b", "tab\tand\r\nline", "İ ǅ µ ß ΑΣ", "é , ́x", "日本語 123", "<s> <|endoftext|> x", "it's','re DON'T", "\x00\x1f\x85 \xa0z", "word " * 3000]
VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
needs_vocabularies = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR names no folder of vocabularies")


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@needs_vocabularies
def test_sentencepiece_ids_equal_the_library(spark):
    model = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    encoded = sentencepiece_codec.encode(rows(spark, ODD), model)
    expected = {i: [1, *library.encode(t or ""), 2] for i, t in enumerate(ODD)}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()} == expected
    assert {r.doc_id: r.text for r in sentencepiece_codec.decode(encoded, model).collect()} == {i: library.decode(x) for i, x in expected.items()}


@needs_vocabularies
def test_packed_pieces_hold_every_token_once(spark):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    tokens = packing.tokenize(rows(spark, [*ODD, "many words, " * 6000]), path, 2)
    expected = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(ODD)}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in tokens.where("doc_id < 16").collect()} == expected
    pieces = packing.pack(packing.cut(tokens), 17).toPandas()
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == own["doc_tokens"].iloc[0]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= packing.WINDOW


def test_full_pieces_are_sequences_without_grouping(spark):
    pieces = spark.range(50).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 40, 4096).otherwise(100).cast("long").alias("length"))
    packed = packing.pack(pieces, 10)
    grouped = packed.where(F.col("sequence_id") < packing.FULL_SEQUENCES).toPandas()
    assert sorted(grouped["doc_id"]) == list(range(40, 50)) and grouped["sequence_id"].nunique() == 1
    assert packed.count() == 50 and packed.select("sequence_id").distinct().count() == 41


def test_packing_leaves_little_padding():
    lengths = np.random.default_rng(0).integers(1, 4097, 5000)
    sequence, _ = packing.pack_lengths(lengths)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 4096 and filled.mean() > 0.97 * 4096


def test_least_squares_is_nonnegative_and_optimal():
    matrix = np.array([[1.0, 0, 1], [0, 1, 1]])
    assert np.allclose(matrix @ packing.nonnegative_least_squares(matrix, np.array([3.0, 5])), [3, 5])
    assert np.allclose(packing.nonnegative_least_squares(np.eye(2), np.array([-1.0, 2])), [0, 2])


def test_measures_equal_plain_counts(spark):
    draw = random.Random(4)
    texts = [*ODD, "a b c d e a b c d e f", "x#y |\nx#y |\n \nz"] + [" ".join(draw.choice("ab") for _ in range(n)) for n in range(30)]
    docs = rows(spark, texts)
    for r in docs.select("text", quality_rules.text_measures(docs.text).alias("m")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if count[w] > 1 for k in range(i, i + 5)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (r.m.n_words, r.m.word_chars, r.m.n_symbols, r.m.n_dup_lines, r.m.n_repeat_words) == expected


PROSE = {
    "en": "the house of the old man was on a hill and it is that which we see from the road in the morning with".split(),
    "de": "das haus des alten mannes stand auf einem hügel und wir sehen es von der strasse am morgen mit nicht".split(),
}


def sentence(draw, language, words=40):
    return " ".join(draw.choice(PROSE[language]) for _ in range(words)) + "."


def test_languages_and_mixtures(spark):
    draw = random.Random(6)
    learnt = spark.createDataFrame([(sentence(draw, lang), lang) for lang in PROSE for _ in range(30)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language_id.fit(learnt)
    texts = [sentence(draw, "en"), sentence(draw, "de"), None, "12 !", sentence(draw, "de", 120) + sentence(draw, "en", 60)]
    found = {r.doc_id: r for r in language_id.identify(rows(spark, texts), model).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["en", "de", "und", "und", "de"]
    assert 0.5 < found[4].score < 0.85 and all(0 <= r.score <= 1 for r in found.values())


def test_classifier_on_held_out_texts(spark):
    draw = random.Random(7)
    texts = [sentence(draw, "en") if i % 3 else "%%% ".join(draw.choice(PROSE["en"]) for _ in range(40)) for i in range(240)]
    docs = rows(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality_classifier.score(docs, quality_classifier.fit(docs, labels)).collect()}
    assert sum((scored[i] >= 0.5) == (i % 3 > 0) for i in range(120, 240)) >= 117
    assert len(scored) == 242 and all(0 <= s <= 1 for s in scored.values())
    assert quality_classifier.fit(docs, labels.limit(0)) is None


def test_main_text_of_a_page(spark):
    page = (
        '<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1>'
        "<p>First  <b>part</b>\n of it.<br><p>Short.</p><script>x='</p>'</script></article><div id=comments><p>Nice, as it is.</p></div><footer>&copy; us</footer>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>cut of"), (5, "<" * 2000)], "page_id long, html string")
    found = {r.page_id: r.text for r in html_extraction.extract(pages).collect()}
    assert found[1] == "A & B\nFirst part of it.\nShort." and found[2] == found[3] == ""


PARAGRAPH = "It was the house of the old man that we saw from the road in the morning, and he was in it with all of us."


@pytest.mark.parametrize(
    "page",
    [
        "<form><nav><a>Home</a></nav><article><h1>Top</h1><p>{}</p><p>End.</p></article><div id=comments><article><p>{} {}</article></div></form>",
        "<form><nav><a>Home</a></nav><h1>Top</h1><p>{}</p><p>End.</p><footer>By us</footer></form>",
        "<div class='page with-sidebar'><h1>Top</h1><p>{}</p><p>End.</p></div>",
        "<div class='sticky-header'><article><header class=entry-header><h1>Top</h1></header><p>{}</p><p>End.</p></article></div>",
        "<nav><a>Home</a></nav><h1>Top</h1><p>{}</p><p>End.</p><footer>By us</footer>",
        "<div class=sidebar><main><h1>Top</h1><p>{}</p><p>End.</p></main></div><aside><article>More</article></aside>",
    ],
)
def test_main_text_inside_layout_elements(page):
    assert html_extraction.main_text(page.replace("{}", PARAGRAPH)) == f"Top\n{PARAGRAPH}\nEnd."


def test_licence_notices(spark):
    texts = ["Some text.\nLicensed under the Apache License, version 2.0\nMore.", "the licence of the house", None, "Copyright 2020 A\nReleased under the MIT license"]
    found = {r.doc_id: [m.license for m in r.licenses] for r in license_scan.scan(rows(spark, texts)).collect()}
    assert found == {0: ["Apache-2.0"], 1: [], 2: [], 3: ["MIT"]}


BSD_CONDITIONS = """Copyright (c) 2024, A

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice."""
GNU_NOTICE = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."


@pytest.mark.parametrize(
    "text, license",
    [
        (GNU_NOTICE.format("General Public License", 2), "GPL-2.0"),
        (GNU_NOTICE.format("General Public License", 3), "GPL-3.0"),
        (GNU_NOTICE.format("Affero General Public License", 3), "AGPL-3.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.", "CC-BY-NC-3.0"),
        ("This project is licensed under the MIT License.", "MIT"),
        ("We wrote this in a long winter for all of our friends. Released under the MIT License. Tell us how you like it.", "MIT"),
        ("Copyright 2024 A. Released under the MIT License.", "MIT"),
        ("Copyright 2024 A, licensed under GPLv3", "GPL-3.0"),
        ("// SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
        ("                Apache License\n          Version 2.0, January 2004\n       http://www.apache.org/licenses/\n\nTERMS AND CONDITIONS", "Apache-2.0"),
        ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nCopyright (C) 1989", "GPL-2.0"),
        (BSD_CONDITIONS, "BSD-2-Clause"),
        (BSD_CONDITIONS + "\n\n3. Neither the name of Some University nor the names of its contributors may be used to endorse or promote products derived "
         "from this software without specific prior written permission.", "BSD-3-Clause"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above\n"
         "copyright notice and this permission notice appear in all copies.", "ISC"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("This project is licensed under the Eclipse Public License 2.0.", "EPL-2.0"),
    ],
)
def test_related_licences_and_notices_inside_lines(text, license):
    assert [m["license"] for m in license_scan.Scanner(license_scan.TEMPLATES, license_scan.LEAST).find(text)] == [license]


@needs_vocabularies
def test_full_tables_of_chunks_change_no_id(spark):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    table, library = packing._load.__wrapped__(path), Tokenizer.from_file(path)
    table._limit = 5
    texts = [f"The word{i % 7} Straße naïve ÉTÉ {'x' * i}, qz{i} \x01 it's" for i in range(40)]
    found = [np.frombuffer(ids, "<u4").tolist() for i in range(0, 40, 4) for ids in table.join([packing._chunks(t) for t in texts[i:i + 4]])]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


@needs_vocabularies
def test_tokens_beside_clashing_columns(spark):
    table = spark.createDataFrame([(1, "a b", "x", "y")], "doc_id long, text string, IDS string, `a.b` string")
    tokens = packing.tokenize(table, os.path.join(VOCABULARIES, "word_bpe_49k.json"), 2)
    assert tokens.columns == ["doc_id", "a.b", "ids"] and len(tokens.first().ids) == 12
    assert packing.cut(tokens.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["This project is not licensed under the MIT License.", "It isn't released under the MIT License.", "SPDX-License-Identifier: Own-1.0"])
def test_denied_and_unknown_licences(text):
    assert license_scan.Scanner(license_scan.TEMPLATES, license_scan.LEAST).find(text) == []


def test_licences_beside_clashing_columns(spark):
    notice = "Licensed under the MIT License."
    table = spark.createDataFrame([(1, notice, "x", "y", "z"), (1, notice, "x", "y", "z"), (2, None, None, None, None)], "doc_id long, text string, found string, Licenses string, dice string")
    found = license_scan.matches(license_scan.scan(table))
    assert found.columns == ["doc_id", "found", "license", "dice", "notice"]
    assert [tuple(r)[:4] for r in found.collect()] == [(1, "x", "MIT", 1.0)] * 2
    assert license_scan.scan(table.limit(0)).count() == 0


def test_texts_like_no_labelled_one_are_neutral(spark):
    docs = rows(spark, ["good words here", "bad bad bad bad", "", None])
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_classifier.score(docs, quality_classifier.fit(docs, labels)).collect()}
    assert scores[2] == scores[3] == 0.5 and scores[0] > 0.5 > scores[1]


@pytest.mark.parametrize("element", ["article", "div", "section"])
def test_main_text_needs_no_article(element):
    row = "<tr><td>Tin | 12 | 30</td><td>Copper | 9</td></tr>"
    page = f"<nav><a href=/>Home</a></nav><{element}><h1>Top</h1><p>{PARAGRAPH}</p><table>{row}</table><p>End.</p></{element}><ul><li><a href=/a>Read more of this elsewhere</a></li></ul><footer>By us</footer>"
    assert html_extraction.main_text(page) == f"Top\n{PARAGRAPH}\nTin | 12 | 30\nCopper | 9\nEnd."
    assert html_extraction.main_text(f"<nav>Home</nav><{element}><p>Tin, copper.</p></{element}><footer>By us</footer>") == "Tin, copper."


def test_large_pages_take_linear_time():
    cells = html_extraction.main_text("<table>" + "<tr><td>ab</td></tr>" * 50_000)
    assert cells.count("ab") == 50_000
    assert html_extraction.main_text("<div>" * 50_000 + "</span></p>" * 50_000 + PARAGRAPH) == PARAGRAPH

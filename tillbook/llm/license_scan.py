"""Licence notices in texts, by the Dice coefficient of word bigrams with licence templates.

A notice is usually a sentence, a line or a paragraph of a longer text, so each of these and the whole
text is normalised and compared.  The number of bigrams bounds the coefficient, so only templates
of a similar size are compared at all.  Related licences differ in a word or a version number, too
little for the coefficient, so these have to agree.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import derive
from tillbook.llm.quality_rules import STOP_WORDS

LEAST = 0.8
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
#: A leading statement that names the owner rather than the licence, up to the licence's own words.
COPYRIGHT = re.compile(
    r"^\s*(?:copyright|©|\(c\)).*?(?=[\s.,;]+(?:this|licen[cs]ed|released|distributed|available|published|permission|redistribution)\b|$)", re.I | re.M)
#: Spellings of one thing: v2.0 and 2, GPLv3 and GPL 3, Non-Commercial and NonCommercial.
SPELLINGS = [(re.compile(r"(?:\b|(?<=gpl))v\.?\s?(?=\d)"), " "), (re.compile(r"(?<=\d)\.0\b(?!\.\d)"), ""),
             (re.compile(r"\b(non|share|no)[- ](?=commercial|alike|deriv)"), r"\1"), (re.compile(r"\bnoderivs\b"), "noderivatives"),
             (re.compile(r"\bspdx-license-identifier:"), "spdx ")]
#: Words, and words after another one, that tell related licences apart, or a notice from its denial.
VARIANTS = {"not", "isn", "affero", "agpl", "lesser", "lgpl", "library", "noncommercial", "sharealike", "noderivatives"}
VARIANT_PAIRS = {("by", "nc"), ("by", "sa"), ("by", "nd"), ("nc", "sa"), ("nc", "nd")}
#: Words of notices that many other texts have too, be it within longer words.
COMMON = frozenset(STOP_WORDS) | {"this", "under", "work", "project", "version", "terms", "source", "general", "public", "program", "following", "nc", "nd", "sa"}
SENTENCE_END = re.compile(r"(?<=[.!?:;])\s+(?=[^\w\s]?[A-Z])")

#: Longer notices of common licences, as texts state them.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    **{
        name: (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as published by "
            f"the Free Software Foundation, version {version}.",
            f"GNU {title} Version {version}, {date}",
            f"SPDX-License-Identifier: {name}-or-later",
        )
        for name, title, version, date in (
            ("GPL-3.0", "General Public License", "3", "29 June 2007"),
            ("GPL-2.0", "General Public License", "2", "June 1991"),
            ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
            ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
            ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
            ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
        )
    },
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",),
    "CC0-1.0": ("This work is dedicated to the public domain under CC0 1.0 Universal.",),
}
#: How texts call the licences.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License", "Apache License"),
    "MIT": ("MIT License",),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GPL 3"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GPL 2"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPL 3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPL 3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPL 2.1"),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "ISC": ("ISC License",),
    "Unlicense": ("Unlicense",),
    "EPL-2.0": ("Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "EPL 2.0"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    **{
        f"CC-{short}-{version}": (f"CC {short} {version}", f"Creative Commons {title} {version} {scope} License", f"Creative Commons {title} {version} License")
        for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))
        for short, title in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
    },
    "CC0-1.0": ("CC0 1.0",),
}


def _stated(name: str) -> list[str]:
    """Sentences that put a text under a licence."""
    articles = ("a ", "the ") if name.startswith("Creative") else ("the ",) if "License" in name else ("", "the ")
    starts = ("Licensed under", "Released under", "Distributed under", "This project is licensed under", "This work is licensed under")
    return [f"{start} {article}{name}." for start in starts for article in articles]


#: A licence whose text has all conditions of another one and more.
EXTENDS = {"BSD-3-Clause": "BSD-2-Clause"}
TEMPLATES = {license: (f"SPDX-License-Identifier: {license}", *(t for name in NAMES.get(license, ()) for t in _stated(name)), *NOTICES.get(license, ())) for license in NAMES | NOTICES}


def scan(docs: DataFrame, text: str = "text", least: float = LEAST, templates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """The rows with `licenses` in place of their text: an array of (license, dice, notice).

    There is one entry per licence that a part of the text matches with a coefficient of `least` or
    more: the best part, the first of equal ones.  Each part counts for its best template only, and ties go
    to the template named first.  A null or empty text has an empty array.
    """
    known = templates or TEMPLATES

    def prepare():
        scanner = Scanner(known, least)
        return lambda texts: [[scanner.find(t) for t in texts]]

    return derive(docs, text, "licenses array<struct<license: string, dice: double, notice: string>>", prepare)


def matches(scanned: DataFrame) -> DataFrame:
    """One row per scanned row and licence found in it."""
    replaced = {"licenses", "license", "dice", "notice"}
    others = [F.col(f"`{c}`") for c in scanned.columns if c.lower() not in replaced]
    return scanned.select(*others, F.inline("licenses"))


class Scanner:
    """Templates by their number of bigrams."""

    def __init__(self, templates: dict[str, tuple[str, ...]], least: float) -> None:
        self._least = least
        self._templates = [(name, size, bigrams, *_variant(bigrams)) for name, texts in templates.items() for t in texts for bigrams, size in [_bigrams(t)]]
        self._sizes = {size for _, size, *_ in self._templates}
        self._smallest = min(self._sizes) * least / (2 - least)
        self._largest = max(self._sizes) * (2 - least) / least
        self._signs = sorted({s for _, size, bigrams, *_ in self._templates for s in _signs(size, bigrams, least)})

    def find(self, text: str | None) -> list[dict]:
        best: dict[str, dict] = {}
        whole = (text or "").lower()
        signs = [s for s in self._signs if s in whole]
        for part in _parts(text) if signs else ():
            lowered = part.lower()
            if not any(s in lowered for s in signs):
                continue
            name, dice = self.match(part)
            if name and dice > best.get(name, {"dice": 0})["dice"]:
                best[name] = {"license": name, "dice": dice, "notice": part.strip()}
        for name in best.keys() & EXTENDS.keys():
            best.pop(EXTENDS[name], None)
        return sorted(best.values(), key=lambda m: (-m["dice"], m["license"]))

    def match(self, part: str) -> tuple[str | None, float]:
        """The licence with the largest coefficient, if that is large enough."""
        bigrams, size = _bigrams(part)
        found, top = None, 0.0
        if not self._smallest <= size <= self._largest:
            return found, top
        variant, numbers = _variant(bigrams)
        for name, other, template, its_variant, its_numbers in self._templates:
            if variant != its_variant or not its_numbers <= numbers:
                continue
            if 2 * min(size, other) < self._least * (size + other):  # even a full overlap would be too small
                continue
            dice = 2 * (bigrams & template).total() / (size + other)
            if dice >= self._least and dice > top:
                found, top = name, dice
        return found, top


def _signs(size: int, bigrams: Counter, least: float) -> set[str]:
    """Words of which every match has one: it lacks too few bigrams to miss all those that are taken here."""
    lacking, signs = size - least * size / (2 - least), set()
    rarity = lambda word: (word not in COMMON, len(word))
    for pair, count in sorted(sorted(bigrams.items()), key=lambda b: max(map(rarity, b[0])), reverse=True):
        if lacking < 0:
            break
        signs.add(max(pair, key=rarity))
        lacking -= count
    return signs


def _variant(bigrams: Counter) -> tuple[set[str], set[str]]:
    """What tells a notice from those of related licences: words that have to be the same, and numbers."""
    words = {w for pair in bigrams for w in pair}
    return words & VARIANTS | {b for a, b in VARIANT_PAIRS & bigrams.keys()}, {w for w in words if w[0].isdigit()}


def _parts(text: str) -> Iterator[str]:
    """The lines, the paragraphs of several lines, the whole text if it has several paragraphs, then the sentences of lines and paragraphs."""
    lines, paragraphs = text.split("\n"), re.split(r"\n\s*\n", text)
    longer = [p for p in paragraphs if "\n" in p.strip()]
    yield from lines
    yield from longer
    if len(paragraphs) > 1:
        yield text
    for part in (*lines, *longer):
        sentences = SENTENCE_END.split(part)
        if len(sentences) > 1:
            yield from sentences


def _bigrams(text: str) -> tuple[Counter, int]:
    text = COPYRIGHT.sub(" ", text).lower()
    for spelling, usual in SPELLINGS:
        text = spelling.sub(usual, text)
    words = WORD.findall(text)
    return Counter(zip(words, words[1:])), max(0, len(words) - 1)

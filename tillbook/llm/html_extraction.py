"""Main text of web pages by two passes of rules over their text blocks.

The first pass decides each block by the density of stop words, its length and the density of
links; elements such as articles and menus are hints that come before these.  The second pass takes
blocks that the first one leaves open for main text where the nearest decided one on either side is.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import accumulate

from pyspark.sql import DataFrame

from tillbook.llm.batches import derive
from tillbook.llm.quality_rules import STOP_WORDS

#: A comment, a declaration, a tag with quoted or bare attributes, or a tag that the page's end cuts off.
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|$)|</?$", re.S)
#: Elements whose content is code or never shown as text.
RAW = {"script", "style", "template", "noscript", "iframe", "object", "svg", "math", "textarea", "title", "canvas", "audio", "video"}
#: Elements around the main text.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head", "fieldset"}
#: Whole names in class, id or role of such a part of a page, or their start; names of a state, such as menu-open, tell nothing.
ASIDE_NAMES = re.compile(
    r"(?!(?:article|entry|page|post)-header)(?!.*-(?:active|closed?|disabled|enabled|fixed|free|hidden|off|on|open|opened|sticky|visible)$)"
    r"(?:(?:article|bottom|entry|global|google|left|main|mobile|page|post|primary|right|secondary|site|top)-)*"
    r"(ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|reply|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget)(?:-.*)?")
#: Parts whose articles are other texts than the page's own.
OTHER_TEXTS = {"comment", "comments", "disqus", "related", "replies", "reply"}
#: Parts that may be around a whole page: the form of a server page, or an element whose class names its layout.
AROUND_PAGES = {"form", "footer", "header", "menu", "nav", "navbar", "sidebar", "toolbar", "widget"}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
MAIN = {"article", "main"}
#: Elements that run on within a block; every other element starts a new one.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
WORDS = re.compile(r"[^\W\d_]+")
SHORT, LONG = 70, 200
LINKED = 0.3
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.1, 0.2
STOP = frozenset(STOP_WORDS)


@dataclass
class Part:
    """An element that seems to be beside the main text, with the characters outside links in it."""

    kind: str
    named: bool
    outer: Part | None
    inner: list[Part] = field(default_factory=list)
    own: int = 0
    held: int = 0
    in_articles: int = 0
    around: bool = False  # around the main text rather than beside it


@dataclass
class Block:
    """Text between two block boundaries, in its innermost part; `article` if an article in that part has it."""

    part: Part | None
    main: bool
    article: bool
    aside: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    def decide(self) -> bool | None:
        """True for main text, False for the rest of a page, None where the block alone does not tell."""
        if self.aside:
            return False
        if self.main:
            return True
        if self.linked > LINKED * len(self.text):
            return False
        if len(self.text) < SHORT:
            return None
        words = WORDS.findall(self.text.lower())
        density = sum(w in STOP for w in words) / max(1, len(words))
        return True if density >= (FEW_STOP_WORDS if len(self.text) >= LONG else MANY_STOP_WORDS) else None


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """The rows with the page's main `text` in place of its HTML; an empty text where there is none or the HTML is null."""
    return derive(pages, html, "text string", lambda: lambda values: [[main_text(v) for v in values]])


def main_text(html: str | None) -> str:
    """Main blocks in page order, one per line, with single spaces and decoded character references."""
    blocks = _blocks(html or "")
    decided = [b.decide() for b in blocks]
    if True not in decided:  # the undecided blocks are all the text that there is
        decided = [own is None for own in decided]
    before, after = _nearest(decided), _nearest(decided[::-1])[::-1]
    kept = [any(near) if own is None else own for own, *near in zip(decided, before, after, strict=True)]
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def _nearest(decided: list[bool | None]) -> list[bool]:
    """For each block, the last decision up to it; False where there is none."""
    return list(accumulate(decided, lambda last, own: last if own is None else own, initial=False))[1:]


def _blocks(html: str) -> list[Block]:
    blocks, parts = [Block(None, False, False)], []
    open_tags: list[tuple[str, Part | None, bool, bool]] = []  # name, and what a block in it has
    still_open: Counter[str] = Counter()
    at, in_link = 0, 0
    while at < len(html):
        tag = MARKUP.search(html, at)
        piece = html[at : tag.start() if tag else len(html)]
        if piece:
            blocks[-1].parts.append(piece)
            blocks[-1].linked += len(piece) if in_link else 0
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not tag[1]:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|$)", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name == "a":
            in_link = 0 if tag[1] else 1
        if name in INLINE:
            if name == "br":
                blocks[-1].parts.append(" ")
            continue
        if tag[1]:
            while still_open[name]:  # closes what is open within it, too
                still_open[open_tags[-1][0]] -= 1
                if open_tags.pop()[0] == name:
                    break
        elif name not in VOID:
            if name == "p" and open_tags and open_tags[-1][0] == "p":
                open_tags.pop()  # a paragraph ends where the next one starts
                still_open["p"] -= 1
            _, part, main, article = open_tags[-1] if open_tags else ("", None, False, False)
            kind, named = _aside_kind(name, " ".join(x for m in NAMES.findall(tag[3]) for x in m) if tag[3] else "", main)
            if kind:
                part, article = Part(kind, named, part), False
                parts.append(part)
            open_tags.append((name, part, main or name in MAIN, article or name in MAIN))
            still_open[name] += 1
            in_link = 0
        if not blocks[-1].parts:
            blocks.pop()  # nothing stands between two boundaries
        blocks.append(Block(*(open_tags[-1][1:] if open_tags else (None, False, False))))
    for block in blocks:
        block.text = " ".join(unescape("".join(block.parts)).split())
    blocks = [b for b in blocks if b.text]
    _find_parts_around(blocks, parts)
    return blocks


@lru_cache(10_000)
def _aside_kind(element: str, names: str, in_main: bool) -> tuple[str, bool]:
    """What part beside the main text an element is, or an empty string, and whether its names say so."""
    if element in ("html", "body", *MAIN):
        return "", False
    for name in re.sub("_+", "-", names.lower()).split():
        found = ASIDE_NAMES.fullmatch(name)
        if found and not (in_main and found[1] == "header"):
            return found[1], True
    return (element if element in ASIDE and not (in_main and element == "header") else ""), False


def _find_parts_around(blocks: list[Block], parts: list[Part]) -> None:
    """Tells parts around the main text from those beside it, and marks the blocks in the latter.

    A part is around the main text if its articles have more text than the page has outside of parts, or
    if it is a form or a named layout with most of the page's text.  Larger parts are judged first, and what
    they have then counts as outside.
    """
    outside = 0
    for block in blocks:
        size = max(0, len(block.text) - block.linked)
        if block.part is None:
            outside += size
        else:
            block.part.own += size
            block.part.held += size
            block.part.in_articles += size if block.article else 0
    for part in reversed(parts):  # inner parts come after outer ones
        if part.outer:
            part.outer.inner.append(part)
            part.outer.held += part.held
            part.outer.in_articles += 0 if part.kind in OTHER_TEXTS else part.in_articles
    top = [p for p in parts if not p.outer]
    total = outside + sum(p.held for p in top)
    waiting = [(-p.held, i, p) for i, p in enumerate(top)]
    heapq.heapify(waiting)
    count, found = len(waiting), set()
    while waiting:
        _, _, part = heapq.heappop(waiting)
        layout = part.kind in AROUND_PAGES and (part.named or part.kind == "form") and 2 * part.held > total
        articles = part.in_articles > outside or (part.in_articles and (part.kind, part.outer and id(part.outer)) in found)
        if part.kind in OTHER_TEXTS or not (layout or articles):
            continue
        part.around = True
        found.add((part.kind, part.outer and id(part.outer)))
        outside += part.own
        for inner in part.inner:
            count += 1
            heapq.heappush(waiting, (-inner.held, count, inner))
    for block in blocks:
        block.aside = block.part is not None and not block.part.around

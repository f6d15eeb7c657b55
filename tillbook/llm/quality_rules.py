"""Rule-based text quality: one threshold table compiled into Spark columns.

`text_measures` derives length, symbol, stop-word, line and repetition measures
of each text; `passes` turns a table of limits into one verdict column.  All of it
is built-in Spark SQL expressions on single rows: nothing is shuffled, and a
document's cost depends on its own length only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space and the characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5

#: Very frequent short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "it", "that", "for", "was", "on", "with", "as", "be", "by", "this", "are",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine",
    "le", "la", "les", "de", "et", "un", "une", "des", "du", "en", "que", "qui", "dans", "pour", "est", "au", "par", "sur",
    "el", "los", "las", "y", "del", "se", "una", "por", "con", "no", "para", "al", "lo", "su", "es", "como",
)


@dataclass(frozen=True)
class Rule:
    """A measure must lie between the two limits; None leaves a side open."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


#: Limits for prose.  Shares are per word, except dup_line_share (per line with a word).
RULES = (
    Rule("n_words", at_least=10),
    Rule("repeat_share", at_most=0.2),
    Rule("mean_word_chars", at_least=2, at_most=25),
    Rule("symbol_share", at_most=0.1),
    Rule("stop_word_share", at_least=0.02),
    Rule("dup_line_share", at_most=0.5),
)


def text_measures(text: Column) -> Column:
    """A struct of counts and shares of one text; a null or empty text has only zeros.

    n_repeat_words counts the words inside any window of five words that occurs twice
    or more in the text.  Windows are compared by 64-bit hash within their own text.
    """
    body = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(body, SPACE), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).alias("n"),
        F.size(F.filter(w, lambda x: x.isin(*STOP_WORDS))).alias("stop"),
        _repeat_words(w).alias("repeat"),
    ))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    counts = F.struct(
        of_words.alias("w"), of_lines.alias("l"),
        F.length(F.regexp_replace(body, SPACE, "")).alias("chars"),
        F.length(F.regexp_replace(body, SYMBOLS, "")).alias("symbols"),
    )
    return _let(counts, lambda c: F.struct(
        c["w"]["n"].cast("long").alias("n_words"),
        c["chars"].cast("long").alias("word_chars"),
        c["symbols"].cast("long").alias("n_symbols"),
        c["l"]["dup"].cast("long").alias("n_dup_lines"),
        c["w"]["repeat"].cast("long").alias("n_repeat_words"),
        _share(c["chars"], c["w"]["n"]).alias("mean_word_chars"),
        _share(c["symbols"], c["w"]["n"]).alias("symbol_share"),
        # One more than counted, so that a short clean text without a stop word stays.
        _share(c["w"]["stop"] + 1, c["w"]["n"]).alias("stop_word_share"),
        _share(c["l"]["dup"], c["l"]["n"]).alias("dup_line_share"),
        _share(c["w"]["repeat"], c["w"]["n"]).alias("repeat_share"),
    ))


def passes(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every measure keeps its limits: the threshold table as one expression."""

    def verdict(m: Column) -> Column:
        kept = F.lit(True)
        for rule in rules:
            if rule.at_least is not None:
                kept = kept & (m[rule.measure] >= rule.at_least)
            if rule.at_most is not None:
                kept = kept & (m[rule.measure] <= rule.at_most)
        return kept

    return _let(measures, verdict)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows whose text passes every rule, unchanged; repeated rows are judged one by one."""
    return docs.where(passes(text_measures(docs[text]), rules))


def _repeat_words(words: Column) -> Column:
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    # Most texts repeat no window: only the others are sorted.
    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(F.lit(0)))


def _covered(hashes: Column) -> Column:
    """Words under the windows whose hash occurs more than once."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = _let(ordered, lambda o: F.filter(o, lambda w, k: _same(o, k - 1, w) | _same(o, k + 1, w)))
    starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    steps = _let(starts, lambda s: F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)))))
    return F.aggregate(steps, F.lit(0), lambda total, n: total + n)


def _same(ordered: Column, k: Column, window: Column) -> Column:
    return F.coalesce(F.get(ordered, k)["h"] == window["h"], F.lit(False))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` with `value` computed once: the optimiser can't copy a lambda's argument into its uses."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

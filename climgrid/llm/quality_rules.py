"""Rule-based text quality filter, run as a short-circuit cascade of SQL expressions."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.llm.text import bind, n_repeated, n_stutters, window_hashes, words

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Rejects the rows for which ``rejects`` is true; null counts as false."""

    name: str
    rejects: Column


def _share(part: Column, percent: int, whole: Column) -> Column:
    return 100 * part > percent * whole


def default_rules() -> list[Rule]:
    """Rules on ``text`` and the counts of :func:`text_counts`; all hold for any alphabetic language."""
    text, n_words = F.col("text"), F.col("n_words")
    lines = F.size(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    return [
        Rule("symbols", _share(F.col("n_symbols"), 10, n_words)),
        Rule("duplicate_lines", _share(F.col("n_dup_lines"), 50, lines)),
        Rule("word_length", (F.col("word_chars") < 2 * n_words) | (F.col("word_chars") > 15 * n_words)),
        Rule("capitals", _share(F.regexp_count(text, F.lit(r"\p{Lu}")), 40, F.col("word_chars"))),
        Rule("exclamations", _share(F.regexp_count(text, F.lit("[!?]")), 20, n_words)),
        Rule("ellipses", _share(F.regexp_count(text, F.lit(r"(\.\.\.|…)[\x20\x09\x0B-\x0D]*(\n|$)")), 30, lines)),
        Rule("stutter", _share(bind(words(text), n_stutters), 20, n_words)),
        Rule("letterless_words", _share(F.size(F.filter(words(text), lambda w: ~w.rlike(r"\p{L}"))), 40, n_words)),
    ]


def text_counts(docs: DataFrame) -> DataFrame:
    """Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of every whole ``text``.

    Words lie between white space.  ``word_chars`` counts code points in words, ``n_symbols``
    the characters ``# * $ % & | < >``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words in 8-word windows that occur twice or more.
    A null text counts as empty.  Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            n_repeated(window_hashes(w, REPEAT_WINDOW), REPEAT_WINDOW).cast("long").alias("n_repeat_words"))

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    held = "_counts" + "_" * max(map(len, docs.columns))  # longer than any name of the input
    return docs.withColumn(held, bind(words(text), counts)).withColumns({n: F.col(held)[n] for n in names}).drop(held)


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000) -> list[Rule]:
    """``rules`` by rejections per second, measured on the first ``sample_rows`` rows Spark reads.

    Each rule is timed by itself on the sample.  The counts are computed in every run and their
    time, like that of reading, is taken off, since all rules share them.  Only one boolean per sampled row reaches the driver.  The order changes how soon a
    bad row is rejected, never whether it is.
    """
    shared = F.col("n_words") < 0

    def measured(column: Column) -> tuple[float, int]:
        began = time.monotonic()
        rows = docs.select(F.coalesce(column, F.lit(False)).alias("hit"), shared.alias("shared")).take(sample_rows)
        return time.monotonic() - began, sum(r.hit for r in rows)

    idle = F.lit(False)
    measured(idle)  # the first run also compiles code and opens files
    base, _ = measured(idle)
    worth = {}
    for rule in rules:
        seconds, hits = measured(rule.rejects)
        worth[rule.name] = hits / max(seconds - base, 1e-3)
    return sorted(rules, key=lambda r: -worth[r.name])


def passes(rules: list[Rule]) -> Column:
    """True if no rule rejects the row; later rules are not evaluated once one has."""
    verdict = None
    for rule in rules:
        verdict = (F if verdict is None else verdict).when(rule.rejects, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def filter_quality(docs: DataFrame, rules: list[Rule] | None = None, sample_rows: int = 2000) -> DataFrame:
    """Adds the counts of :func:`text_counts`, ``base_failed`` and ``kept`` to every row of ``docs``.

    ``base_failed`` holds for texts under 20 words and for those with over 30 % of their words
    in repeated windows.  ``kept`` is false for these, else the verdict of the cascade.
    Null and empty texts fail; repeated rows each get their own row; an empty table gives an
    empty one.  Other columns pass through, unless a result column takes their name.
    """
    counted = text_counts(docs)
    failed = (F.col("n_words") < MIN_WORDS) | _share(F.col("n_repeat_words"), MAX_REPEATED_PERCENT, F.col("n_words"))
    ordered = order_rules(counted, rules if rules is not None else default_rules(), sample_rows)
    return counted.withColumns({
        "base_failed": failed,
        "kept": F.when(failed, F.lit(False)).otherwise(passes(ordered)),
    })

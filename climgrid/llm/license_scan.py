"""Finds license notices in texts by an exact set-similarity join against short templates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.llm.text import ascii_lower, bind, words

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that mark a notice wherever their words follow each other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Characteristic sentences of common licenses, and their labels.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("gpl", "is licensed under the GNU General Public License, version"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "is licensed under a Creative Commons Attribution International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution NonCommercial License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution ShareAlike License"),
    ("cc-by-nd", "licensed under a Creative Commons Attribution NoDerivatives License"),
    ("cc-by-nc-sa", "licensed under a Creative Commons Attribution NonCommercial ShareAlike License"),
    ("cc-by-nc-nd", "licensed under a Creative Commons Attribution NonCommercial NoDerivatives License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)

#: Words that make a notice one of another license than the label's.
UNLESS = {
    "cc-by": "noncommercial sharealike noderivatives",
    "cc-by-nc": "sharealike noderivatives",
    "cc-by-sa": "noncommercial",
    "cc-by-nd": "noncommercial",
    "gpl": "lesser affero",
}


def _template_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _windows(tokens: Column, span: int) -> Column:
    """Windows of ``2 * span`` words, one every ``span``: any ``span`` words in a row lie whole in one of them."""
    return bind(tokens, lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(t) - span, F.lit(1)), F.lit(span)), lambda i: F.slice(t, i, 2 * span)))


def _most_shared(window: Column, template: Column, span: Column, unless: Column) -> Column:
    """The most distinct words of ``template`` in any ``span`` consecutive words of ``window`` that hold none of ``unless``."""
    return F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(window) - span + 1, F.lit(1))),
        lambda i: bind(F.slice(window, i, span), lambda run: F.when(F.arrays_overlap(run, unless), 0).otherwise(
            F.size(F.array_intersect(run, template))))))


def _places(tokens: Column, phrase: str) -> Column:
    """Positions at which the words of ``phrase`` stand in ``tokens`` one after the other."""
    first, *rest = phrase.split(" ")

    def starts(word: Column, i: Column) -> Column:
        hit = word == first
        for k, other in enumerate(rest, 1):
            hit = hit & (F.get(tokens, i + k) == other)
        return F.when(hit, i)

    return F.filter(F.transform(tokens, starts), lambda i: i.isNotNull())


def _phrase_counts(tokens: Column, phrases: dict[str, str]) -> Column:
    """Struct of word count, places of all phrases and the labels found in ``tokens``."""
    def counts(tokens: Column) -> Column:
        def searched(line: Column) -> Column:
            # most texts hold no phrase: a plain search rules them out before words are compared
            return F.array(*[F.when(F.contains(line, F.lit(f" {p} ")), _places(tokens, p)) for p in phrases])

        return bind(bind(F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" ")), searched), lambda found: F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.flatten(F.filter(found, lambda x: x.isNotNull())).alias("places"),
            F.filter(F.array(*[F.when(F.get(found, i).isNotNull(), F.lit(label))
                               for i, label in enumerate(phrases.values())]), lambda x: x.isNotNull()).alias("labels")))

    return bind(tokens, counts)


def token_order(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """``vocabulary`` from the rarest to the most frequent token, by the documents that hold it.

    ``texts`` has a column ``tokens`` of token arrays.  Only template tokens are counted, so
    the result is as small as the templates.
    """
    known = F.array(*[F.lit(t) for t in sorted(vocabulary)])
    held = texts.select(F.explode(F.array_intersect(known, F.col("tokens"))).alias("token"))
    counts = {r["token"]: r["count"] for r in held.groupBy("token").count().collect()}
    return sorted(vocabulary, key=lambda t: (counts.get(t, 0), t))


def scan_licenses(docs: DataFrame, templates=TEMPLATES, threshold: float = 0.9,
                  phrases: dict[str, str] | None = None, unless: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the license notices of its whole text.

    A text matches a template if some run of its words, wherever lines break, holds at least
    ``threshold`` of the template's distinct words.  Runs are twice as long as the
    template, which leaves room for names, numbers or comment marks within a notice.  A run
    with a word that ``unless`` gives for the template's label doesn't count.  Such
    pairs are found exactly: overlapping windows hold every run whole, and their tokens are
    put in one global order, rarest first; a match must share a token of the template's
    prefix, be long enough, and have enough tokens left on both sides of the first shared one.
    Only in windows that pass are the runs compared in full.  The templates form a fixed,
    small table, which is broadcast.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``:
    the places of all ``phrases`` and their first and last word position (null if none), the
    labels of phrases, those of phrases and templates, and 1 for a phrase or else the best
    containment found (0 if none).  A null text counts as empty and gives zeros and empty
    labels; repeated rows stay separate; other columns are dropped.
    """
    spark = docs.sparkSession
    phrases, unless = PHRASES if phrases is None else phrases, UNLESS if unless is None else unless
    texts = docs.select("doc_id", words(ascii_lower(F.coalesce(F.col("text"), F.lit(""))), SEPARATORS).alias("tokens"))

    spans = [2 * len(_template_words(text)) for _, text in templates]
    sets = [(label, set(_template_words(text))) for label, text in templates]
    order = token_order(texts, set().union(*(s for _, s in sets)))
    rank = {t: i for i, t in enumerate(order)}
    index, prefixes, shortest = [], set(), min(math.ceil(threshold * len(s)) for _, s in sets)
    for number, (label, tokens) in enumerate(sets):
        ordered, need = sorted(tokens, key=rank.get), math.ceil(threshold * len(tokens))
        for at, token in enumerate(ordered[: len(ordered) - need + 1]):
            index.append((token, number, label, at, need, ordered, spans[number], unless.get(label, "").split()))
            prefixes.add(token)
    index = spark.createDataFrame(
        index, "token string, template int, label string, at int, need int, template_tokens array<string>, "
        "span int, unless array<string>")

    in_order, rare = F.array(*[F.lit(t) for t in order]), F.array(*[F.lit(t) for t in sorted(prefixes)])
    likely = F.filter(_windows(F.col("tokens"), max(spans)), lambda w: F.arrays_overlap(w, rare))
    candidates = F.filter(
        F.transform(likely, lambda w: F.struct(w.alias("window"), F.array_intersect(in_order, w).alias("block"))),
        lambda c: F.size(c["block"]) >= shortest)
    scanned = texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", _phrase_counts(F.col("tokens"), phrases).alias("base"),
        candidates.alias("candidates"))

    shared = (
        scanned.select("row", "doc_id", "base", F.explode_outer("candidates").alias("near"))
        .select("row", "doc_id", "base", "near.window", "near.block")
        .select("row", "doc_id", "base", "window", "block", F.posexplode_outer("block").alias("block_at", "token"))
        .join(F.broadcast(index), "token", "left"))
    left = F.least(F.size("template_tokens") - F.col("at"), F.size("block") - F.col("block_at"))
    within = F.size(F.array_intersect("block", "template_tokens"))
    most = _most_shared(*map(F.col, ("window", "template_tokens", "span", "unless")))
    matched = shared.withColumn("containment", F.when(
        (F.size("block") >= F.col("need")) & (left >= F.col("need")) & (within >= F.col("need")),
        most / F.size("template_tokens")))
    hit = F.col("containment") >= threshold
    found = matched.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("base").alias("base"),
        F.collect_set(F.when(hit, F.col("label"))).alias("templates"),
        F.max(F.when(hit, F.col("containment"))).alias("best"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", F.col("base.n_words").alias("n_words"), F.size("base.places").cast("long").alias("n_base"),
        F.array_min("base.places").cast("long").alias("first_word"),
        F.array_max("base.places").cast("long").alias("last_word"),
        joined(F.col("base.labels")).alias("base_labels"),
        joined(F.concat("base.labels", "templates")).alias("labels"),
        F.when(F.size("base.places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))

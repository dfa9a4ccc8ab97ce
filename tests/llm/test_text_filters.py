"""Quality rules and license notices against plain Python versions of the same definitions."""

import re
from collections import Counter

import pytest

from climgrid.llm.license_scan import PHRASES, TEMPLATES, UNLESS, scan_licenses
from climgrid.llm.quality_rules import Rule, default_rules, filter_quality, order_rules, text_counts
from pyspark.sql import functions as F


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_and_verdict(spark, odd_docs, odd_texts, no_docs):
    more = ["a b c d e f g h i a b c d e f g h j", "x y " * 12, "a b c d e f g h " * 2 + "z"]
    docs = odd_docs.unionByName(spark.createDataFrame(
        [(100 + i, t, None, None, None) for i, t in enumerate(more)], odd_docs.schema))
    got = {r.doc_id: r for r in filter_quality(docs).collect()}
    for doc_id, text in [*enumerate(odd_texts), *enumerate(more, 100)]:
        r = got[doc_id]
        n_words, *rest = brute_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n_words, *rest), text
        assert r.base_failed == (n_words < 20 or 100 * rest[-1] > 30 * n_words)
        assert not (r.base_failed and r.kept)
    assert filter_quality(no_docs).count() == 0


def test_rules_reject_junk_and_keep_prose(spark):
    prose = "Currents carry warm water from the coast towards open sea, where winds cool it again. " \
            "Ships measured this for years before satellites could see the surface every day."
    rows = [(0, prose), (1, prose.upper()), (2, " ".join(w + "***" for w in prose.split())),
            (3, " ".join(w + " " + w for w in prose.split())), (4, " ".join(f"{n} {w}" for n, w in enumerate(prose.split())))]
    kept = {r.doc_id for r in filter_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.kept}
    assert kept == {0}


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, _counts string")
    assert text_counts(docs).select("_counts", "n_words").first() == ("x", 2)


def test_order_prefers_rules_that_reject(spark):
    docs = text_counts(spark.createDataFrame([(i, "a b c") for i in range(50)], "doc_id long, text string"))
    never, always = Rule("never", F.col("n_words") > 5), Rule("always", F.col("n_words") < 5)
    assert [r.name for r in order_rules(docs, [never, always])] == ["always", "never"]
    assert {r.name for r in order_rules(docs, default_rules())} == {r.name for r in default_rules()}


def brute_licenses(text, threshold=0.9):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    find = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", s)
    words = find(lower)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + phrase.count(" ") + 1] == phrase.split()]
    scores, notices = {}, [(label, find(template.lower())) for label, template in TEMPLATES]
    for label, notice in notices:
        span = 2 * len(notice)
        for i in range(max(1, len(words) - span + 1)):
            run = set(words[i:i + span])
            share = len(run & set(notice)) / len(set(notice))
            if share >= threshold and not run & set(UNLESS.get(label, "").split()):
                scores[label] = max(share, scores.get(label, 0))
    base = {label for _, label in places}
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | set(scores))), 1.0 if places else max(scores.values(), default=0.0))


def test_licenses_match_all_pairs(spark, odd_docs, odd_texts, no_docs):
    notices = [t for _, t in TEMPLATES]
    more = ["Text.\n" + n + ".\nMore" for n in notices] + [
        "CC-BY cc by CC\nBY ccby", "ALL RIGHTS reserved. all rights", "cc byte", "the mit license was released",
        "released under the license", " ".join(notices), notices[3].upper(), "Licensed under the Apache License, Version",
        " ".join(reversed(notices[4].split())), "Lİcensed under the MIT Kelvin", "Licensed\nunder the Apache License, Version 2.0"]
    more += ["word " * n + notices[2] + " word" * 70 for n in range(0, 70, 7)]
    more += ["Released " + "word " * n + "under the MIT License" for n in (4, 5, 6, 28, 60)]
    docs = odd_docs.select("doc_id", "text", "label").unionByName(spark.createDataFrame(
        [(100 + i, t, None) for i, t in enumerate(more)], "doc_id long, text string, label int"))
    got = {r.doc_id: tuple(r)[1:] for r in scan_licenses(docs).collect()}
    assert len(got) == len(odd_texts) + len(more)
    for doc_id, text in [*enumerate(odd_texts), *enumerate(more, 100)]:
        expected = brute_licenses(text)
        assert got[doc_id][:-1] == expected[:-1], text
        assert got[doc_id][-1] == pytest.approx(expected[-1])
    assert scan_licenses(no_docs).count() == 0


def test_licenses_of_wrapped_notices(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\n" \
          "of this software and associated documentation files (the \"Software\"), to deal\n"
    bsd = " * Redistribution and use in source and binary forms, with or without\n" \
          " * modification, are permitted provided that the following conditions are met:\n"
    common = "this is free and software released into the public domain".split()
    scattered = " ".join(w + " word" * 20 for w in common)
    rows = [(0, mit), (1, bsd), (2, "Some text.\n" * 50 + mit + "\n" + bsd), (3, scattered), (4, " ".join(common))]
    got = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: "mit", 1: "bsd", 2: "bsd,mit", 3: "", 4: "unlicense"}


def test_variants_of_licenses(spark):
    """Restricted variants have labels of their own, and scattered words are no notice."""
    under = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {
        under.format(""): "cc-by", under.format("-NonCommercial"): "cc-by-nc", under.format("-ShareAlike"): "cc-by-sa",
        under.format("-NoDerivatives"): "cc-by-nd", under.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
        under.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa",
        "You can change it under the terms of the GNU Lesser General Public License.": "gpl,lgpl",
        "You can change it under the terms of the GNU Affero General Public License.": "agpl,gpl",
        "It is licensed under the GNU General Public License, version 3.": "gpl",
        "A letter released by the press office says that under the contract MIT needs a license to build": "",
        under.format("-NonCommercial") + " word" * 40 + " " + under.format(""): "cc-by,cc-by-nc",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == dict(enumerate(texts.values()))

"""Small documents made up for these tests, with the odd rows that every operator must stand."""

import random

import pytest

DOCS = "doc_id long, text string, kept string, label int, row long"


def sentence(rng, n):
    return " ".join(rng.choice(("the", "ocean", "wind", "Über", "été", "current", "warm", "année", "it's", "x1")) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts():
    rng = random.Random(4)
    texts = [None, "", "   \n\t ", "a", "Same TEXT here", "same text HERE", "same text here ", "ÉTÉ", "été", "#$% *** | <>",
             "0123456789" * 3000, "word " * 9000, "line one\nline one\n\nline two", "日本語 のテキスト\x85 \x1c ́a",
             "<|endoftext|> </s> <0x41> ▁▁"]
    texts += [sentence(rng, n) for n in (3, 5, 19, 20, 200, 30_000)]
    return texts + texts[3:8]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with columns whose names clash with those of results, all null."""
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(odd_texts)], DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)

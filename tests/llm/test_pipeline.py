"""The corpus pipeline from raw documents to packed sequences."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_drop_junk_and_copies(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf0001).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    texts = [r.text.lower() for r in docs.collect()]
    assert len(set(texts)) == len(texts) < 200


def test_run(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_texts_stay_if_no_language_is_named(spark, tmp_path):
    rows = [(0, "Warm water moves north.", None), (1, "été", None), (2, "123 ...", None), (3, "", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1}


def test_repeated_rows_stay_once(spark, tmp_path):
    rows = [(1, "Same text", "x"), (1, "Same text", "x"), (2, "same TEXT", "x"), (3, "other", "y"), (4, None, "z"), (4, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "Same text", "x"), (3, "other", "y"), (4, None, "z")]


def test_texts_that_share_an_identifier_are_judged_one_by_one(spark, tmp_path):
    good, other = "Warm water moves north in spring.", "The wind turns in autumn, and the ice comes back to the bay."
    rows = [(1, good, "en"), (1, "12 34", "en"), (2, good, "en"), (2, other, "en"), (3, other.upper(), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect())) == sorted(r for r in rows if r[1] != "12 34")
    once = corpus_pipeline.drop_exact_copies(spark, kept, str(tmp_path))
    assert sorted(map(tuple, once.collect())) == [(1, good, "en"), (2, other, "en")]


def test_texts_that_stay_are_not_shuffled(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "concat('text ', id) as text")
    dropped = corpus_pipeline._by_row(docs.where("doc_id % 10 = 0"))
    rest, doubtful = corpus_pipeline._apart(docs, dropped.select(F.col("doc_id").alias("key")), corpus_pipeline._row_key())
    assert 200 <= doubtful.count() < 210 and rest.count() + doubtful.count() == 2000
    assert {r.doc_id for r in corpus_pipeline._without(docs, dropped).collect()} == {n for n in range(2000) if n % 10}

"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; its result is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.llm.exact_dedup import exact_duplicates
from climgrid.llm.language_id import UNKNOWN, identify_languages, learn_languages
from climgrid.llm.near_dedup import near_duplicates
from climgrid.llm.packing import pack_documents
from climgrid.llm.quality_cnn import learn_quality, score_quality
from climgrid.llm.text import ascii_lower
from climgrid.session import fresh_output_dir, stored


#: Marks for the keys of dropped rows: 4 MB in all, sent to every task.
MARKS = 1 << 25


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _by_row(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with an identifier for each different row, as several texts may share a ``doc_id``."""
    return docs.select(_row_key().alias("doc_id"), "text")


def _apart(docs: DataFrame, keys: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows whose ``key`` is surely not in the column ``key`` of ``keys``, and the others.

    Each key sets one of a fixed number of bits, which every task gets.  So only the second
    part, about as large as ``keys``, needs to be joined, and the other texts stay where they are.
    """
    def mark(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(MARKS))

    bits = keys.select(mark(F.col("key")).alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    place = F.bitmap_bit_position(mark(key))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    placed = docs.join(F.broadcast(bits), F.bitmap_bucket_number(mark(key)) == F.col("bucket"), "left")
    return placed.where(~marked).select(docs.columns), placed.where(marked).select(docs.columns)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose identifier by :func:`_by_row` is the ``doc_id`` of one in ``dropped``."""
    gone = stored(dropped.select(F.col("doc_id").alias("key")), "dropped")
    rest, doubtful = _apart(docs, gone, _row_key())
    return rest.unionByName(doubtful.join(gone, _row_key() == F.col("key"), "left_anti"))


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; it learns from the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return _without(docs, score_quality(_by_row(docs), learn_quality(docs, labels)).where("predicted = 0"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without text in any language that the corpus names.

    If it names none, only documents without a letter go.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _without(docs, identify_languages(_by_row(docs), model).where(F.col("lang_pred") == UNKNOWN))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of equal texts, also if the row that stays occurs several times."""
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    copies = stored(exact_duplicates(docs).where("group_size > 1"), "exact-copies")
    gone = stored(copies.where("not kept").select(F.col("doc_id").alias("key"), "text_sha256"), "dropped")
    single, doubtful = _apart(docs, gone, F.col("doc_id"))
    rest = single.unionByName(
        doubtful.join(gone, (F.col("doc_id") == F.col("key")) & (digest == F.col("text_sha256")), "left_anti"))
    often = copies.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
    repeated = stored(often.select("doc_id").distinct(), "repeated-rows")
    if repeated.isEmpty():
        return rest
    once = (rest.join(repeated, "doc_id", "left_semi")
            .select(F.struct(*docs.columns).alias("row"), "doc_id", digest.alias("digest"))
            .dropDuplicates(["doc_id", "digest"]).select("row.*"))
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    return _without(docs, near_duplicates(_by_row(docs)).where("doc_id != class_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenizes the remaining documents and packs them into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good_text),
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_output_dir(spark, stage.__name__.replace("_", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Ready-made runs of the corpus operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.llm.byte_bpe import round_trip_digests
from climgrid.llm.exact_dedup import exact_duplicates
from climgrid.llm.language_id import identify_languages, learn_languages
from climgrid.llm.license_scan import scan_licenses
from climgrid.llm.lm_score import score_texts
from climgrid.llm.main_text import extract_main_text, learned_model
from climgrid.llm.near_dedup import near_duplicates
from climgrid.llm.packing import pack_documents
from climgrid.llm.prefix_trie import id_list_digests, prefix_trie
from climgrid.llm.quality_cnn import learn_quality, score_quality
from climgrid.llm.quality_rules import filter_quality
from climgrid.llm.sampling import fold
from climgrid.llm.token_files import read_token_files, write_token_files
from climgrid.llm.word_runs import find_word_runs


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    return filter_quality(_documents(spark, tables_dir).select("doc_id", "text")).drop("text")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(_documents(spark, tables_dir))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and lists what they hold, read back from the files."""
    return read_token_files(write_token_files(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"), end_id=2))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learnt from nine tenths of them."""
    docs = _documents(spark, tables_dir)
    held_out = fold("doc_id", 10) == 0
    scores = score_texts(docs, ~held_out, _tokenizer("piece_bpe_32k.model"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a classifier learnt from three quarters of the labelled ones."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    held_out = fold("doc_id", 4) == 2
    scores = score_quality(docs, learn_quality(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those that name theirs."""
    docs = _documents(spark, tables_dir)
    held_out = fold("doc_id", 4) == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays of each group of equal texts: the one with the largest identifier."""
    return exact_duplicates(_documents(spark, tables_dir), keep="largest")


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return round_trip_digests(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.tiktoken"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of near-duplicates of every document."""
    return near_duplicates(_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 2048 tokens."""
    packed = pack_documents(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_words(docs: DataFrame) -> DataFrame:
    """The longest periodic run of words in every document, and digests of all runs and of the text without repeats.

    Without a run, ``start, length, period, exponent_milli`` are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_word_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        longest.cast("struct<length: long, start: long, period: long>").alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    return found.select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All common beginnings of conversations, with a digest of the conversations that end at each.

    A beginning is named by its smallest conversation and its number of turns.
    """
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(id_list_digests(ends), "node_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without what surrounds it."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    found = extract_main_text(pages, learned_model())
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

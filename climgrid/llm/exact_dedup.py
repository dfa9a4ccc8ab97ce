"""Exact deduplication of whole texts by a tree-merge of sorted digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.llm.text import ascii_lower
from climgrid.session import fresh_output_dir

RUNS, FAN_IN = 64, 8
TEXT = ["digest", "n_bytes"]


def digest_runs(docs: DataFrame, runs: int = RUNS) -> DataFrame:
    """Writes ``doc_id``, digest and length of each text as sorted runs to shared storage; reads them back.

    Texts are read once.  What later rounds exchange are these narrow rows.
    """
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    path = fresh_output_dir(docs.sparkSession, "digests")
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes"),
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int").alias("run"))
    rows.sortWithinPartitions("digest", "doc_id").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def exact_duplicates(docs: DataFrame, keep: str = "smallest", runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per row of ``docs`` with the identifier that its group of equal texts keeps.

    Texts are equal if identical after A-Z is put in lower case; a null text counts as empty.
    Digest runs are merged in rounds of ``fan_in`` runs at a time, and every round keeps one
    identifier and the number of rows per text, checked by SHA-256 and length.  The result
    then travels back down the same tree.  So however many copies one text has, no task
    gets more than its share of one run, or ``fan_in`` rows of the level below.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``; ``keep`` is ``smallest`` or
    ``largest``.  Identifiers should be unique: rows that repeat the kept one all stay.
    An empty table gives an empty one; other columns are dropped.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = digest_runs(docs, runs)
    levels = [rows.groupBy(*TEXT, "run").agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))]
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = levels[-1].withColumn("run", (F.col("run") / fan_in).cast("int"))
        levels.append(merged.groupBy(*TEXT, "run").agg(
            best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    result = levels.pop()
    while levels:
        below = levels.pop().select(*TEXT, F.col("run").alias("below"), (F.col("run") / fan_in).cast("int").alias("run"))
        result = below.join(result, [*TEXT, "run"]).select(*TEXT, F.col("below").alias("run"), "keep_id", "group_size")
    return rows.join(result, [*TEXT, "run"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))

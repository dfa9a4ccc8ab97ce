"""Parquet table writers with explicit overwrite policies."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
WRITE_MODES = ("overwrite", "ignore", "error", "append")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                dynamic: bool = True, clustered: bool = True) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path.

    With ``partition_by`` and ``dynamic`` an overwrite replaces only the partitions being
    written, so a rerun for one product or year leaves the others in place.  Rows are
    clustered by the partition columns first; Spark sizes the pieces from the data, so a
    partition value with many rows is written by many tasks and a small one by a single one.
    With ``clustered`` false, rows are neither shuffled nor sorted: each task writes those it
    has, one file per value.  That suits large tables with few values.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    writer = df
    if partition_by and clustered:
        writer = df.hint("rebalance", *partition_by)
    w = writer.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
        if dynamic and mode == "overwrite":
            w = w.option("partitionOverwriteMode", "dynamic")
    if clustered:
        w.parquet(path)
        return path
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "32")  # with more values than that, Spark sorts the rest
    try:
        w.parquet(path)
    finally:
        conf.set(OPEN_FILES, before)
    return path

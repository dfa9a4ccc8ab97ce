"""Deterministic splits and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its identifier as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def sample_per_class(rows: DataFrame, column: str, per_class: int, seed: int = 7) -> DataFrame:
    """About ``per_class`` rows of each value of ``column``, or all if there are fewer; null values give none."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).count().collect()  # one row per class
    return rows.sampleBy(column, {r[column]: min(1.0, per_class / r["count"]) for r in counts}, seed)


def spread_passages(text: Column, passages: int = 20, length: int = 512) -> Column:
    """The whole text if it is short, else ``passages`` pieces of it, evenly spread from its first to its last character."""
    step = (F.length(text) - length) / (passages - 1)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(passages - 1)), lambda i: F.substring(text, F.floor(i * step).cast("int") + 1, F.lit(length)))
    return F.when(F.length(text) > passages * length, F.array_join(pieces, "\n")).otherwise(text)

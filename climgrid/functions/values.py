"""Value decoding: fill-value masking and scale/offset unpacking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_value(raw: Column, scale_factor: Column, add_offset: Column, fill_value: Column) -> Column:
    """Physical value of a stored number.

    NULL when ``raw`` is NULL, NaN or exactly the fill value; otherwise
    ``raw * scale_factor + add_offset`` with 1 and 0 for missing packing attributes.
    The result never holds NaN.
    """
    missing = raw.isNull() | F.isnan(raw) | (fill_value.isNotNull() & (raw == fill_value))
    value = raw * F.coalesce(scale_factor, F.lit(1.0)) + F.coalesce(add_offset, F.lit(0.0))
    return F.when(~missing, F.nanvl(value, F.lit(None).cast("double")))

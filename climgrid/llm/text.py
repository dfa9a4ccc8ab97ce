"""Column expressions on document texts, evaluated inside Spark's JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it.

    Inside a lambda, Spark would otherwise compute an outer expression again for each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` is far quicker than ``translate`` but also changes other letters, so it
    serves the texts that are all ASCII.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column, separators: str = SPACES) -> Column:
    """The words between runs of ``separators``; none for an empty or null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")


def _from(values: Column, start: int) -> Column:
    """``values`` without its first ``start`` elements."""
    return F.slice(values, start + 1, F.greatest(F.size(values) - start, F.lit(0)))


def window_hashes(tokens: Column, width: int) -> Column:
    """64-bit hashes of all windows of ``width`` consecutive tokens, in order.

    Hashes of windows of 1, 2, 4, ... tokens are joined pairwise, so the work per token
    grows with the logarithm of the width.  Texts shorter than a window have none.
    """
    def joined(left: Column, right: Column, shift: int) -> Column:
        return F.zip_with(left, _from(right, shift), lambda a, b: F.xxhash64(a, b))

    def grow(spans: dict[int, Column], span: int) -> Column:
        if span * 2 <= width:
            return bind(joined(spans[span], spans[span], span), lambda x: grow({**spans, span * 2: x}, span * 2))
        out, covered = spans[span], span
        for part in sorted(spans, reverse=True):
            if part <= width - covered:
                out, covered = joined(out, spans[part], covered), covered + part
        return F.slice(out, 1, F.greatest(F.size(spans[1]) - (width - 1), F.lit(0)))

    return bind(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: grow({1: h}, 1))


def n_repeated(hashes: Column, width: int) -> Column:
    """How many tokens lie in windows whose hash occurs twice or more, the first one included."""
    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"])
                         | (x["h"] == F.get(ordered, i + 1)["h"]))
        return bind(F.sort_array(F.transform(twice, lambda x: x["i"])), lambda at: F.aggregate(
            F.zip_with(at, _from(at, 1), lambda a, b: F.coalesce(F.least(b - a, F.lit(width)), F.lit(width))),
            F.lit(0), lambda total, n: total + n))

    return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        bind(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered)))


def n_stutters(tokens: Column) -> Column:
    """How many tokens equal the one before them."""
    return F.size(F.filter(F.zip_with(tokens, _from(tokens, 1), lambda a, b: a == b), lambda same: same))

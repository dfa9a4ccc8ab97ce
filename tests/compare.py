"""Helpers to compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

TABLES = ("grid_values", "files", "catalog", "listings", "requests", "registry", "periods", "job_specs")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table()


def _norm_value(v):
    """One cell as a comparable Python value: numbers as float, times without zone, NaN as None."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        v = float(v)
        return None if math.isnan(v) else (0.0 if v == 0 else v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(v, digits: int) -> str:
    """A string for hashing a normalised value, floats rounded to ``digits`` significant digits."""
    if isinstance(v, float):
        return f"{v:.{digits}g}"
    if isinstance(v, tuple):
        return "(" + ",".join(_key(x, digits) for x in v) + ")"
    return "~" if v is None else f"{type(v).__name__}:{v}"


def _normalised(tbl, cols) -> list[tuple]:
    """Rows of an Arrow table (or pandas frame) as tuples of normalised values."""
    if isinstance(tbl, pd.DataFrame):
        tbl = pa.Table.from_pandas(tbl, preserve_index=False)
    data = [[_norm_value(v) for v in tbl.column(c).to_pylist()] for c in cols]
    return list(zip(*data)) if data else [()] * tbl.num_rows


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 7, columns=None):
    """Multiset equality, floats compared with a relative tolerance of 1e-9.

    Rows are first matched exactly on a key with floats rounded to 12 digits; the few rows
    left over (values that straddle a rounding boundary) are paired after sorting on a
    coarser key and compared with the tolerance.
    """
    cols = list(columns or spark_df.columns)
    got = spark_df.select(*cols).toArrow()
    exp_cols = cols if set(cols) <= set(expected.column_names if hasattr(expected, "column_names")
                                         else expected.columns) else list(expected.columns)
    g, e = _normalised(got, cols), _normalised(expected, exp_cols)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    left = collections.defaultdict(list)
    for r in g:
        left[tuple(_key(v, 12) for v in r)].append(r)
    rest_e = []
    for r in e:
        bucket = left.get(tuple(_key(v, 12) for v in r))
        if bucket:
            bucket.pop()
        else:
            rest_e.append(r)
    rest_g = [r for bucket in left.values() for r in bucket]
    assert len(rest_g) == len(rest_e)
    rest_g.sort(key=lambda r: tuple(_key(v, digits) for v in r))
    rest_e.sort(key=lambda r: tuple(_key(v, digits) for v in r))
    bad = [(a, b) for a, b in zip(rest_g, rest_e) if not _close(a, b)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"

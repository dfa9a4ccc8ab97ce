"""Chunked model stores in Zarr format 2 with consolidated metadata.

A store's metadata and coordinates give one row per stored chunk, with the dates it holds.
Filters on dates drop chunks before any of them is opened, and Spark spreads the rest over
its tasks.
"""

from __future__ import annotations

import bz2
import gzip
import itertools
import json
import lzma
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.functions.calendars import parse_time_units, with_decoded_time
from climgrid.functions.coords import DECODE_LAT_DIMS, DECODE_LON_DIMS, DECODE_TIME_DIMS
from climgrid.functions.values import decode_value
from climgrid.sources.fetch import open_filesystem

AXES = ("time", "level", "lat", "lon")
PACKING = ("scale_factor", "add_offset", "fill_value")
CHUNK = ("store string, var_name string, path string, layout string, first array<int>, times array<double>, level array<double>, "
         "lat array<double>, lon array<double>, time_units string, calendar string, scale_factor double, add_offset double, fill_value double")
DATES = ("cal_year", "cal_month", "cal_day")
CELLS = ("store string, var_name string, cal_year int, cal_month int, cal_day int, t_index int, y int, x int, level double, lat double, "
         "lon double, raw double, scale_factor double, add_offset double, fill_value double")


def _zstd(data: bytes) -> bytes:
    import zstandard

    return zstandard.ZstdDecompressor().decompressobj().decompress(data)


CODECS = {"zlib": zlib.decompress, "gzip": gzip.decompress, "bz2": bz2.decompress, "lzma": lzma.decompress, "zstd": _zstd}


def decode_chunk(data: bytes | None, layout: dict) -> np.ndarray:
    """The numbers of one chunk as the array's ``.zarray`` describes it; a chunk that isn't stored holds the fill value."""
    if layout.get("filters"):
        raise ValueError(f"filters are not supported: {layout['filters']}")
    kind, shape = np.dtype(layout["dtype"]), layout["chunks"]
    if data is None:
        fill = layout.get("fill_value")
        return np.full(shape, np.nan if fill is None else float(fill))
    if codec := layout.get("compressor"):
        if codec["id"] not in CODECS:
            raise ValueError(f"compression {codec['id']!r} is not supported")
        data = CODECS[codec["id"]](data)
    return np.frombuffer(data, kind).reshape(shape, order=layout.get("order", "C"))


def _read(fs, path: str) -> bytes | None:
    if not fs.get_file_info(path).is_file:
        return None
    with fs.open_input_file(path) as file:
        return file.read()


def _key(layout: dict, place: tuple[int, ...]) -> str:
    return layout.get("dimension_separator", ".").join(map(str, place)) or "0"


def _places(layout: dict) -> Iterator[tuple[int, ...]]:
    return itertools.product(*(range(-(-n // c)) for n, c in zip(layout["shape"], layout["chunks"])))


def _axis(name: str) -> str:
    known = {"time": DECODE_TIME_DIMS, "lat": DECODE_LAT_DIMS, "lon": DECODE_LON_DIMS}
    return next((axis for axis, names in known.items() if name in names), "level")


def _chunks(store: str) -> Iterator[dict]:
    """All chunks of a store's variables; coordinates are read whole, as each is a single axis."""
    fs, root = open_filesystem(store)
    metadata = json.loads(_read(fs, f"{root}/.zmetadata") or b'{"metadata": {}}')["metadata"]
    arrays = {k.removesuffix("/.zarray"): v for k, v in metadata.items() if k.endswith("/.zarray")}
    known = {name: metadata.get(f"{name}/.zattrs", {}) for name in arrays}
    dims = {name: known[name].get("_ARRAY_DIMENSIONS", []) for name in arrays}
    coordinates = {}
    for name in {d for own in dims.values() for d in own} & set(arrays):
        parts = [decode_chunk(_read(fs, f"{root}/{name}/{_key(arrays[name], p)}"), arrays[name]) for p in _places(arrays[name])]
        coordinates[name] = np.concatenate(parts)[:arrays[name]["shape"][0]].astype(float)
    for name, layout in arrays.items():
        axes = [_axis(d) for d in dims[name]]
        if name in coordinates or not {"lat", "lon"} <= set(axes) or len(set(axes)) < len(axes):
            continue
        time = known.get(next((d for d in dims[name] if _axis(d) == "time"), ""), {})
        fill = known[name].get("_FillValue", layout.get("fill_value"))
        for place in _places(layout):
            first = [p * c for p, c in zip(place, layout["chunks"])]
            held = {a: coordinates.get(d, np.arange(n, dtype=float))[f:f + c]
                    for a, d, n, f, c in zip(axes, dims[name], layout["shape"], first, layout["chunks"])}
            starts = dict(zip(axes, first))
            yield {"store": store, "var_name": name, "path": f"{name}/{_key(layout, place)}", "layout": json.dumps(layout | {"axes": axes}),
                   "first": [starts.get(a, 0) for a in AXES], "times": held.get("time"), "level": held.get("level"),
                   "lat": held["lat"], "lon": held["lon"], "time_units": time.get("units"), "calendar": time.get("calendar", "standard"),
                   "scale_factor": known[name].get("scale_factor"), "add_offset": known[name].get("add_offset"),
                   "fill_value": None if fill is None else float(fill)}


def list_chunks(stores: DataFrame) -> DataFrame:
    """One row per chunk of each ``store`` (a path), without opening any: where it lies and which coordinates it covers.

    ``steps`` lists its time steps with their dates; fields without a time axis have one without a date.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for store in batch["store"]:
                if rows := list(_chunks(store)):
                    yield pd.DataFrame(rows)

    listed = stores.select("store").distinct().mapInPandas(run, CHUNK)
    chunk = F.struct(*[c for c in listed.columns if c != "times"])
    units = listed.select(chunk.alias("chunk"), "times", parse_time_units(F.col("time_units"), F.col("calendar")).alias("units"))
    steps = units.select("chunk", "units", F.posexplode_outer("times").alias("t", "time_offset"))
    dated = with_decoded_time(steps)
    return dated.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("t", *DATES))).alias("steps")).select("chunk.*", "steps")


def between(first: str, last: str) -> Column:
    """Condition on a step of :func:`list_chunks`: its date lies between two (``YYYY-MM-DD``), both included."""
    def number(date: str) -> int:
        year, month, day = map(int, date.rsplit("-", 2))
        return year * 10_000 + month * 100 + day

    own = F.col("step.cal_year") * 10_000 + F.col("step.cal_month") * 100 + F.col("step.cal_day")
    return own.isNull() | own.between(number(first), number(last))


def read_chunks(chunks: DataFrame, wanted: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded cells of the chunks: ``store, var_name``, date, positions, coordinates and ``value``.

    ``wanted`` is a condition on ``step``, such as :func:`between`; chunks without a wanted
    step aren't opened.  ``keep`` names further columns of ``chunks`` that their cells get: joined to
    the cells later, they would make Spark guess the size of cells that no task has read yet.
    """
    if wanted is not None:
        rest = [c for c in chunks.columns if c != "steps"]
        chunks = chunks.select(*rest, F.explode("steps").alias("step")).where(wanted).groupBy(*rest).agg(
            F.sort_array(F.collect_list("step")).alias("steps"))
    fields = [f.split()[0] for f in CELLS.split(", ")]
    kept = "".join(f", {c} {chunks.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, root = open_filesystem(row["store"])
                layout = json.loads(row["layout"])
                values = decode_chunk(_read(fs, f"{root}/{row['path']}"), layout)
                values = values.transpose([layout["axes"].index(a) for a in AXES if a in layout["axes"]])
                values = np.expand_dims(values, [i for i, a in enumerate(AXES) if a not in layout["axes"]])
                level, lat, lon = (np.array(row[a] if row[a] is not None else [np.nan]) for a in ("level", "lat", "lon"))
                values = values[:, :len(level), :len(lat), :len(lon)].astype(float)  # chunks at the end are padded
                k, y, x = (i.ravel() for i in np.indices(values.shape[1:]))
                for step in row["steps"]:
                    t = step["t"]
                    same = {c: row[c] for c in ("store", "var_name", *PACKING)} | {c: step[c] for c in DATES} | {
                        "t_index": None if t is None else row["first"][0] + t}
                    each = {"y": y + row["first"][2], "x": x + row["first"][3], "level": pa.array(level[k], from_pandas=True),
                            "lat": lat[y], "lon": lon[x], "raw": values[t or 0].ravel()}
                    cells = pa.record_batch([pa.array(each[f]) if f in each else pa.array([same[f]] * len(k), TYPES[f]) for f in fields],
                                            names=fields).cast(pa.schema([(f, TYPES[f]) for f in fields]))
                    for c in keep:
                        cells = cells.append_column(c, pa.array([row[c]] * len(k), batch.schema.field(c).type))
                    yield cells

    tasks = chunks.sparkSession.sparkContext.defaultParallelism * 4
    cells = chunks.repartition(tasks, "store", "path").mapInArrow(run, CELLS + kept)
    return cells.select(*keep, *[f for f in fields if f not in ("raw", *PACKING)], decode_value(*map(F.col, ("raw", *PACKING))).alias("value"))


TYPES = {f.split()[0]: {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}[f.split()[1]] for f in CELLS.split(", ")}

"""Export of decoded grids as classic NetCDF files with 64-bit offsets, one per variable and year."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.session import stored
from climgrid.sources.fetch import open_filesystem
from climgrid.sources.netcdf import ATTRIBUTES, DIMENSIONS, VARIABLES

FILE = ["product", "var_name", "year", "layered", "curvilinear"]
CELL = ["level", "lat", "lon", "value"]
#: Cells of one time step, or without ``second`` the file's coordinates and ``steps``, as one task saw them.
PIECE = pa.schema([("product", pa.string()), ("var_name", pa.string()), ("year", pa.int32()), ("layered", pa.bool_()),
                   ("curvilinear", pa.bool_()), ("second", pa.float64()), *[(c, pa.list_(pa.float64())) for c in [*CELL, "steps"]]])
PIECE_COLUMNS = ("product string, var_name string, year int, layered boolean, curvilinear boolean, second double, "
                 "level array<double>, lat array<double>, lon array<double>, value array<double>, steps array<double>")
#: Coordinates that a task remembers before it hands them on.
REMEMBERED = 4_000_000
TIME_UNITS = "seconds since 1970-01-01 00:00:00"
MANIFEST = pa.schema([("path", pa.string()), ("product", pa.string()), ("var_name", pa.string()),
                      ("year", pa.int32()), ("n_steps", pa.int64()), ("n_bytes", pa.int64())])


def _number(value: int, size: int = 4) -> bytes:
    return value.to_bytes(size, "big")


def _text(value: str) -> bytes:
    data = value.encode()
    return _number(len(data)) + data + b"\0" * (-len(data) % 4)


def _entries(tag: int, entries: list[bytes]) -> bytes:
    return _number(tag if entries else 0) + _number(len(entries)) + b"".join(entries)


def header(name: str, n_steps: int, axes: dict[str, np.ndarray], grid: tuple[str, ...], along: dict[str, str]) -> bytes:
    """Everything before the first time step: dimensions, variables and coordinates.

    ``axes`` holds the coordinates, ``along`` the dimension of each, ``grid`` the dimensions of one step.
    """
    sizes = {along[c]: len(v) for c, v in axes.items()}
    dims = ["time", *sizes]
    units = {"time": {"units": TIME_UNITS, "calendar": "proleptic_gregorian"},
             "lat": {"units": "degrees_north"}, "lon": {"units": "degrees_east"}}
    step = 8 * int(np.prod([sizes[d] for d in grid]))
    layout = [(c, [along[c]], 8 * len(v)) for c, v in axes.items()] + [("time", ["time"], 8), (name, ["time", *grid], step)]

    def head(start: int) -> bytes:
        variables = []
        for variable, own, size in layout:
            attributes = [_text(k) + _number(2) + _text(v) for k, v in units.get(variable, {}).items()]
            if variable == name:
                attributes = [_text("_FillValue") + _number(6) + _number(1) + np.array(np.nan, ">f8").tobytes()]
            variables.append(_text(variable) + _number(len(own)) + b"".join(_number(dims.index(d)) for d in own)
                             + _entries(ATTRIBUTES, attributes) + _number(6) + _number(min(size, 2**32 - 1)) + _number(start, 8))
            start += size
        return (b"CDF\2" + _number(n_steps) + _entries(DIMENSIONS, [_text(d) + _number(sizes.get(d, 0)) for d in dims])
                + _entries(ATTRIBUTES, []) + _entries(VARIABLES, variables))

    return head(len(head(0))) + b"".join(v.astype(">f8").tobytes() for v in axes.values())


def _numbers(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(float)


def _coordinates(levels: np.ndarray, lats: np.ndarray, lons: np.ndarray, curvilinear: bool) -> dict[str, np.ndarray]:
    """Distinct coordinates in ascending order: of the axes, or as complex numbers of the single points."""
    level = {"level": np.unique(levels[~np.isnan(levels)])}
    return level | ({"cell": np.unique(lats + 1j * lons)} if curvilinear else {"lat": np.unique(lats), "lon": np.unique(lons)})


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the cells of a time step that lie together, and adds the coordinates of each file once."""
    seen: dict[tuple, dict[str, list[np.ndarray]]] = {}

    def merged() -> int:
        for axes in seen.values():
            axes.update({c: [np.unique(np.concatenate(parts))] for c, parts in axes.items()})
        return sum(len(parts[0]) for axes in seen.values() for parts in axes.values())

    def coordinates() -> Iterator[pa.RecordBatch]:
        merged()
        for file, axes in seen.items():
            own = {c: parts[0] for c, parts in axes.items()}
            if "cell" in own:
                own |= {"lat": own["cell"].real, "lon": own["cell"].imag}
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(
                (*file, None, own["level"], own["lat"], own["lon"], None, own["steps"]), PIECE)], schema=PIECE)
        seen.clear()

    size = 0
    for batch in batches:
        steps = pa.Table.from_batches([batch]).group_by([*FILE, "second"], use_threads=False).aggregate([(c, "list") for c in CELL])
        steps = steps.rename_columns([c.removesuffix("_list") for c in steps.column_names])
        steps = steps.append_column("steps", pa.nulls(len(steps), PIECE.field("steps").type)).select(PIECE.names).cast(PIECE)
        yield from steps.to_batches()
        for n in range(len(steps)):
            file = tuple(steps[c][n].as_py() for c in FILE)
            axes = _coordinates(*(_numbers(steps[c][n].values) for c in CELL[:3]), file[-1]) | {"steps": np.array([steps["second"][n].as_py()])}
            for c, values in axes.items():
                seen.setdefault(file, {}).setdefault(c, []).append(values)
                size += len(values)
        if size > REMEMBERED:
            size = merged()
            if size > REMEMBERED // 2:
                yield from coordinates()
                size = 0
    yield from coordinates()


def _write_file(path: str, name: str, layered: bool, curvilinear: bool, pieces: Iterator[dict]) -> tuple[int, int]:
    """Writes one file step by step under another name and renames it; returns its steps and bytes.

    The pieces with the file's coordinates come first, the others in the order of time.
    """
    fs, target = open_filesystem(path)
    fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
    draft, n_steps = f"{target}.{uuid.uuid4().hex}", 0

    def joined(own: list[dict], column: str) -> np.ndarray:
        return np.concatenate([_numbers(piece[column].values) for piece in own])

    with fs.open_output_stream(draft) as out:
        for second, own in groupby(pieces, lambda piece: piece["second"].as_py()):
            own = list(own)
            levels, lats, lons = (joined(own, c) for c in CELL[:3])
            if second is None:
                axes = _coordinates(levels, lats, lons, curvilinear)
                if not layered:
                    del axes["level"]
                shape = [len(v) for v in axes.values()]
                written = {c: v for c, v in axes.items() if c != "cell"}
                if curvilinear:
                    written |= {"lat": axes["cell"].real, "lon": axes["cell"].imag}
                along = {c: "cell" if curvilinear and c != "level" else c for c in written}
                out.write(header(name, len(np.unique(joined(own, "steps"))), written, tuple(axes), along))
                continue
            cells = {"level": levels, "lat": lats, "lon": lons} | ({"cell": lats + 1j * lons} if curvilinear else {})
            at = np.ravel_multi_index([np.searchsorted(v, cells[c]) for c, v in axes.items()], shape)
            known = np.concatenate([piece["value"].values.is_valid().to_numpy(zero_copy_only=False) for piece in own])
            total = np.bincount(at[known], joined(own, "value")[known], int(np.prod(shape)))
            count = np.bincount(at[known], minlength=len(total))
            values = np.divide(total, count, out=np.full(len(total), np.nan), where=count > 0)
            out.write(np.array(second, ">f8").tobytes() + values.astype(">f8").tobytes())
            n_steps += 1
        size = out.tell()
    fs.move(draft, target)
    return n_steps, size


def write_netcdf(fields: DataFrame, folder: str, names: Mapping[str, str] | None = None) -> DataFrame:
    """Writes ``fields`` as one file per product, variable and year, and returns one row per file.

    ``fields`` has ``product, var_name, time, level, lat, lon, value`` and ``curvilinear`` (whether
    latitude and longitude belong to single cells instead of axes).  ``names`` gives variables
    another name in the files.  Cells that occur more than once at a time are averaged, cells
    that a time step lacks are missing.  A task writes a file one time step after the other,
    so it holds a single step's grid, however long the year is.  Cells are shuffled once, many
    to a row.  Undated rows are left out.
    """
    second = F.unix_micros(F.col("time").cast("timestamp")) / 1_000_000
    cells = fields.where("time is not null").select(
        "product", "var_name", F.year("time").alias("year"), F.col("level").isNotNull().alias("layered"), "curvilinear",
        second.alias("second"), *[F.col(c).cast("double").alias(c) for c in CELL])
    pieces = cells.mapInArrow(_pack, PIECE_COLUMNS).repartition(*FILE).sortWithinPartitions(*FILE, "second")
    names = dict(names or {})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ({c: batch[c][n] for c in batch.schema.names} for batch in batches for n in range(batch.num_rows))
        for (product, var_name, year, layered, curvilinear), own in groupby(rows, lambda r: tuple(r[k].as_py() for k in FILE)):
            name = names.get(var_name, var_name)
            path = f"{folder}/{product}/{name}{'_levels' if layered else ''}_{year}.nc"
            yield pa.record_batch([[v] for v in (path, product, var_name, year, *_write_file(path, name, layered, curvilinear, own))], schema=MANIFEST)

    return stored(pieces.mapInArrow(write, "path string, product string, var_name string, year int, n_steps long, n_bytes long"),
                  "exported")

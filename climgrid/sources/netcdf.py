"""Self-describing grid files in the classic NetCDF format (versions 1 and 2), plain or compressed.

A file gives one row per variable and time step, whose cells Spark then unfolds: dates and
values are decoded by the same column expressions as all other cells.  :func:`read_steps` reads
files whose bytes lie in a table; for files in a folder see :mod:`climgrid.sources.grid_files`.
"""

from __future__ import annotations

import gzip
import io
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.functions.calendars import parse_time_units, with_decoded_time
from climgrid.functions.coords import DECODE_LAT_DIMS, DECODE_LON_DIMS, DECODE_TIME_DIMS
from climgrid.functions.values import decode_value

#: Type codes of the format: byte, char, short, int, float, double, all big-endian.
TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
DIMENSIONS, VARIABLES, ATTRIBUTES = 10, 11, 12
STREAMING = 0xFFFFFFFF

CELLS = pa.list_(pa.struct([(c, pa.float64()) for c in ("level", "lat", "lon", "raw")]))
STEPS = pa.schema([
    ("store_id", pa.int64()), ("path", pa.string()), ("member", pa.string()), ("error", pa.string()),
    ("var_name", pa.string()), ("time_units", pa.string()), ("calendar", pa.string()), ("time_offset", pa.float64()),
    ("scale_factor", pa.float64()), ("add_offset", pa.float64()), ("fill_value", pa.float64()), ("cells", CELLS)])
STEPS_DDL = ("store_id long, path string, member string, error string, var_name string, time_units string, "
             "calendar string, time_offset double, scale_factor double, add_offset double, fill_value double, "
             "cells array<struct<level: double, lat: double, lon: double, raw: double>>")


@dataclass
class Variable:
    """One variable: its dimension names, attributes and stored numbers."""

    dims: tuple[str, ...]
    values: np.ndarray
    attributes: dict = field(default_factory=dict)


@dataclass
class Stored:
    """Where a variable's numbers lie in its file; ``step`` bytes lie between entries of the first dimension."""

    dims: tuple[str, ...]
    shape: tuple[int, ...]
    kind: np.dtype
    start: int
    step: int
    attributes: dict

    @property
    def entry(self) -> int:
        """Bytes of one entry of the first dimension."""
        return prod(self.shape[1:]) * self.kind.itemsize

    def view(self, content: bytes, start: int, entries: int) -> np.ndarray:
        """``entries`` entries of the first dimension, the first of which begins at ``start`` in ``content``."""
        inner = [prod(self.shape[n + 1:]) * self.kind.itemsize for n in range(1, len(self.shape))]
        return np.ndarray((entries, *self.shape[1:]), self.kind, content, start, (self.step, *inner))


class CutShort(ValueError):
    """The content ends before the header does."""


class _Header:
    """Reads the header's fields one after the other."""

    def __init__(self, content: bytes):
        self.content, self.at = content, 4

    def number(self, size: int = 4) -> int:
        self.at += size
        if self.at > len(self.content):
            raise CutShort("cut short in the header")
        return int.from_bytes(self.content[self.at - size:self.at], "big")

    def padded(self, size: int) -> bytes:
        start = self.at
        self.at += size + -size % 4
        if self.at > len(self.content):
            raise CutShort("cut short in the header")
        return self.content[start:start + size]

    def name(self) -> str:
        return self.padded(self.number()).decode()

    def entries(self, tag: int) -> range:
        found, count = self.number(), self.number()
        if found != tag and (found or count):
            raise ValueError(f"tag {found} where {tag} belongs")
        return range(count)

    def attributes(self) -> dict:
        found = {}
        for _ in self.entries(ATTRIBUTES):
            name, kind = self.name(), _type(self.number())
            data = self.padded(self.number() * kind.itemsize)
            found[name] = data.decode() if kind.kind == "S" else np.frombuffer(data, kind)
        return found


def _type(code: int) -> np.dtype:
    if code not in TYPES:
        raise ValueError(f"unknown type {code}")
    return np.dtype(TYPES[code])


def layout(content: bytes, length: int) -> dict[str, Stored]:
    """Where the variables of a file of ``length`` bytes lie, from its beginning.

    Raises :class:`CutShort` if ``content`` ends within the header, and ``ValueError`` if the
    file is cut short elsewhere or not in the format.
    """
    if content[:3] != b"CDF" or content[3:4] not in (b"\1", b"\2"):
        raise ValueError("not a classic NetCDF file")
    head, wide = _Header(content), content[3] == 2
    records = head.number()
    dims = [(head.name(), head.number()) for _ in head.entries(DIMENSIONS)]
    head.attributes()
    declared = []
    for _ in head.entries(VARIABLES):
        name = head.name()
        own = [dims[head.number()] for _ in range(head.number())]
        attributes, kind = head.attributes(), _type(head.number())
        head.number()  # the stored size overflows for large variables; it follows from the shape
        declared.append((name, own, attributes, kind, head.number(8 if wide else 4)))

    def size(own: list, kind: np.dtype) -> int:
        return prod(n for _, n in own if n) * kind.itemsize

    growing = [(size(own, kind), start) for _, own, _, kind, start in declared if own and own[0][1] == 0]
    step = growing[0][0] if len(growing) == 1 else sum(n + -n % 4 for n, _ in growing)
    if records == STREAMING:
        records = (length - min(start for _, start in growing)) // step if step else 0
    variables = {}
    for name, own, attributes, kind, start in declared:
        shape = [n for _, n in own]
        if grows := bool(own) and own[0][1] == 0:
            shape[0] = records
            end = start + (records - 1) * step + size(own, kind) if records else start
        else:
            end = start + size(own, kind)
        if end > length:
            raise ValueError(f"cut short in {name}")
        variables[name] = Stored(tuple(n for n, _ in own), tuple(shape), kind, start,
                                 step if grows else prod(shape[1:]) * kind.itemsize, attributes)
    return variables


def parse(content: bytes) -> dict[str, Variable]:
    """All variables of one file; raises ``ValueError`` if it is cut short or not in the format."""
    return {name: Variable(s.dims, s.view(content, s.start, s.shape[0]) if s.dims else np.ndarray((), s.kind, content, s.start),
                           s.attributes) for name, s in layout(content, len(content)).items()}


def _dimension(variables: dict[str, Variable], own: tuple[str, ...], names: tuple[str, ...]) -> str | None:
    """The dimension called by one of ``names``, else the one along which a variable of that name runs."""
    listed = [variables[n].dims[0] for n in names if n in variables and len(variables[n].dims) == 1]
    return next((d for d in own if d in names), next((d for d in own if d in listed), None))


def _coordinate(variables: dict[str, Variable], dim: str, names: tuple[str, ...]) -> Variable:
    """Coordinate along ``dim``: its own variable, else one of ``names`` that spans it, else positions."""
    spanning = [variables[n] for n in (dim, *names) if n in variables and dim in variables[n].dims]
    if spanning:
        return spanning[0]
    length = next(v.values.shape[v.dims.index(dim)] for v in variables.values() if dim in v.dims)
    return Variable((dim,), np.arange(length))


def _number(variable: Variable, name: str) -> float | None:
    """A numeric attribute, also one written as text; ``ValueError`` if it isn't a number."""
    value = variable.attributes.get(name)
    if value is None or isinstance(value, str):
        return value if value is None else float(value)
    if len(value) != 1:
        raise ValueError(f"{name} has {len(value)} values")
    return float(value[0])


def _text(variable: Variable, name: str) -> str | None:
    value = variable.attributes.get(name)
    if value is not None and not isinstance(value, str):
        raise ValueError(f"{name} is not text")
    return value


def data_fields(variables: dict[str, Variable]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, list[pa.Array]]]:
    """Each data variable: what all its time steps share, their offsets and values, and the coordinates of a step's cells."""
    dims = {d for v in variables.values() for d in v.dims}
    for name, variable in variables.items():
        if name in dims or name in DECODE_LAT_DIMS + DECODE_LON_DIMS or variable.values.dtype.kind == "S":
            continue
        own, values = variable.dims, variable.values
        axes = {"time": next((d for d in own if d in DECODE_TIME_DIMS), None),
                "lat": _dimension(variables, own, DECODE_LAT_DIMS), "lon": _dimension(variables, own, DECODE_LON_DIMS)}
        axes["level"] = next((d for d in own if d not in axes.values()), None)
        time = _coordinate(variables, axes["time"], ()) if axes["time"] else Variable((), np.array(np.nan))
        if axes["time"]:
            values = np.moveaxis(values, own.index(axes["time"]), 0)
            own = (axes["time"], *[d for d in own if d != axes["time"]])
        else:
            values, own = values[None], ("", *own)
        columns = {}
        for column, names in (("level", ()), ("lat", DECODE_LAT_DIMS), ("lon", DECODE_LON_DIMS)):
            if axes[column] is None:
                columns[column] = pa.nulls(prod(values.shape[1:]), pa.float64())
                continue
            along = _coordinate(variables, axes[column], names)
            shape = [n if d in along.dims else 1 for d, n in zip(own[1:], values.shape[1:])]
            spread = np.broadcast_to(along.values.reshape(shape), values.shape[1:])
            columns[column] = pa.array(spread.ravel().astype(float))
        shared = {"var_name": name, "time_units": _text(time, "units"), "calendar": _text(time, "calendar") or "standard",
                  "scale_factor": _number(variable, "scale_factor"), "add_offset": _number(variable, "add_offset"),
                  "fill_value": _number(variable, "_FillValue")}
        yield shared, np.atleast_1d(time.values).astype(float), values, list(columns.values())


def field_steps(shared: dict, offsets: np.ndarray, values: np.ndarray, coordinates: list[pa.Array]) -> Iterator[dict]:
    """One row per time step of a data variable."""
    for offset, grid in zip(offsets, values):
        yield shared | {"time_offset": None if np.isnan(offset) else offset, "cells": pa.StructArray.from_arrays(
            [*coordinates, pa.array(grid.ravel().astype(float))], list(CELLS.value_type.names))}


def unpack_archives(files: DataFrame) -> DataFrame:
    """One row per file and per member of a zip archive, spread over all tasks while still compressed.

    Adds ``member``, ``method`` and ``checksum`` to ``store_id, path, content``; they are null
    outside archives.  An archive without a readable list of members stays as it is.
    """
    schema = pa.schema([("store_id", pa.int64()), ("path", pa.string()), ("member", pa.string()), ("method", pa.int32()),
                        ("checksum", pa.int64()), ("content", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for store_id, path, content in zip(*(batch[c] for c in ("store_id", "path", "content"))):
                whole = [(None, None, None, content.as_py())]
                if (path.as_py() or "").endswith(".zip") and content.is_valid:
                    try:
                        whole = list(_compressed_members(whole[0][-1]))
                    except (ValueError, OSError, zipfile.BadZipFile, struct.error):
                        pass  # reading it reports the reason
                for row in whole:
                    yield pa.record_batch([pa.array([v], f.type) for v, f in zip((store_id.as_py(), path.as_py(), *row), schema)],
                                          schema=schema)

    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return files.select("store_id", "path", "content").mapInArrow(
        unpack, "store_id long, path string, member string, method int, checksum long, content binary",
    ).repartition(tasks, "store_id", "member")


def _compressed_members(content: bytes) -> Iterator[tuple[str, int, int, bytes]]:
    """Name, compression method, checksum and compressed bytes of each file in a zip archive."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in archive.infolist():
            if not member.is_dir():
                names = struct.unpack_from("<HH", content, member.header_offset + 26)  # lengths of name and extra field
                start = member.header_offset + 30 + sum(names)
                yield member.filename, member.compress_type, member.CRC, content[start:start + member.compress_size]


def _uncompressed(row: dict) -> bytes:
    content, path = row["content"], row["path"] or ""
    if content is None:
        raise ValueError("no content")
    if row.get("member") is None:
        if path.endswith(".zip"):
            zipfile.ZipFile(io.BytesIO(content)).close()
            raise ValueError("an archive that can't be unpacked")
        return gzip.decompress(content) if path.endswith(".gz") else content
    if row["method"] not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        raise ValueError(f"compression method {row['method']} is not supported")
    data = content if row["method"] == zipfile.ZIP_STORED else zlib.decompress(content, -zlib.MAX_WBITS)
    if zlib.crc32(data) != row["checksum"]:
        raise ValueError("damaged member")
    return data


def step_row(values: dict, schema: pa.Schema = STEPS) -> pa.RecordBatch:
    """One row of ``schema``, whose last column is ``cells``."""
    cells = values.pop("cells", None)
    columns = [pa.array([values.get(f.name)], f.type) for f in schema if f.name != "cells"]
    nested = pa.nulls(1, CELLS) if cells is None else pa.ListArray.from_arrays([0, len(cells)], cells).cast(CELLS)
    return pa.record_batch([*columns, nested], schema=schema)


def joined(steps: Iterable[pa.RecordBatch], most: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Rows of :func:`step_row` put together to batches of about ``most`` cells: a batch costs more than a small grid."""
    held, cells = [], 0
    for step in steps:
        held.append(step)
        cells += len(step["cells"].flatten())
        if cells >= most:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, cells = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


#: What reading a broken file can raise.
BROKEN = (ValueError, IndexError, EOFError, OSError, zlib.error, zipfile.BadZipFile, struct.error)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n in range(batch.num_rows):
            row = {c: batch[c][n].as_py() for c in batch.schema.names}
            source = {c: row.get(c) for c in ("store_id", "path", "member")}
            try:
                # everything is parsed before the first row leaves: a broken file gives none
                fields = list(data_fields(parse(_uncompressed(row))))
            except BROKEN as e:
                yield step_row(source | {"error": f"{type(e).__name__}: {e}"})
                continue
            for parts in fields:
                for step in field_steps(*parts):
                    yield step_row(source | step)


def read_steps(files: DataFrame, compressed: bool = True) -> DataFrame:
    """Variables of ``files`` (``store_id``, ``path``, ``content``), one row per time step.

    Paths ending in ``.gz`` are decompressed, those in ``.zip`` read member by member, each by
    the task it is dealt to.  A file or member that is missing, cut short or not in the format
    gives a single row with its ``error``.  Without ``compressed``, all files must be plain ones; they
    are then read where Spark finds them.
    """
    rows = unpack_archives(files) if compressed else files.select("store_id", "path", "content")
    return rows.mapInArrow(lambda batches: joined(_read(batches)), STEPS_DDL)


def decoded_steps(steps: DataFrame, key: str = "store_id") -> DataFrame:
    """Decoded cells of :func:`read_steps`: ``store_id, member, var_name, time, level, lat, lon, value``.

    ``key`` names the column that tells files apart.

    Two-dimensional latitudes and longitudes of curvilinear files are coordinates, not variables.
    """
    dated = with_decoded_time(steps.where("error is null").withColumn("units", parse_time_units(
        F.col("time_units"), F.col("calendar"))))
    packing = ["scale_factor", "add_offset", "fill_value"]
    cells = dated.select(key, "member", "var_name", "time", *packing, F.inline("cells"))
    value = decode_value(F.col("raw"), *[F.col(c) for c in packing])
    return cells.select(key, "member", "var_name", "time", "level", "lat", "lon", value.alias("value"))

"""A Spark data source for folders of classic NetCDF files, which reads large files in parts.

``spark.read.format("netcdf").load(folder)`` gives one row per variable and time step.  A plain file
is cut into slabs of time steps by its size alone, so planning opens no file; each task reads the
header, the time axis and then only its own steps.  Conditions on ``day`` reach the tasks, which
skip the steps outside.  A gzip file is never cut, and a large archive is cut into its members.
Small files share tasks, so a folder of many files needs few of them.
"""

from __future__ import annotations

import gzip
import re
import zipfile
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, InputPartition, LessThan, LessThanOrEqual,
)

from climgrid.functions import calendars
from climgrid.functions.coords import DECODE_LAT_DIMS, DECODE_LON_DIMS, DECODE_TIME_DIMS
from climgrid.sources import netcdf
from climgrid.sources.fetch import open_filesystem

SLAB_BYTES = 64 << 20
#: Files share tasks only if there are more of them than this; opening one costs about as much as reading ``OPENING`` bytes.
TASKS, OPENING = 256, 64 << 10
HEADER_BYTES = 64 << 10
SCHEMA = pa.schema([("path", pa.string()), ("day", pa.string()), *[f for f in netcdf.STEPS if f.name not in ("store_id", "path")]])
DDL = netcdf.STEPS_DDL.replace("store_id long, path string", "path string, day string")


def days(offsets: np.ndarray, units: str | None, calendar: str) -> list[str | None]:
    """Dates (``YYYY-MM-DD``) of time offsets in their own calendar; ``None`` where there is none."""
    found = re.match(calendars.UNITS_PATTERN, units or "")
    unit = calendars.UNIT_SECONDS.get(found[1].lower()) if found else None
    calendar = calendar.strip().lower()
    if unit is None or not 1 <= int(found[3]) <= 12 or not 1 <= int(found[4]) <= 31:
        return [None] * len(offsets)
    year, month, day = (int(found[n]) for n in (2, 3, 4))
    origin = int(found[5] or 0) * 3600 + int(found[6] or 0) * 60 + float(found[7] or 0)
    known = np.isfinite(offsets)
    passed = np.floor((np.round(np.where(known, offsets, 0) * unit, 6) + origin) / 86_400).astype(int) + day - 1
    if calendar in calendars.GREGORIAN_NAMES:
        dates = np.datetime_as_string(np.datetime64(f"{year:04}-{month:02}-01") + passed).tolist()
    else:
        if calendar in calendars.DAYS365_NAMES:
            starts, length = np.array(calendars.MONTH_START_365), 365
        elif calendar in calendars.DAYS360_NAMES:
            starts, length = np.arange(12) * 30, 360
        else:
            return [None] * len(offsets)
        years, rest = np.divmod(year * length + starts[month - 1] + passed, length)
        months = np.searchsorted(starts, rest, "right")
        dates = [f"{y:04}-{m:02}-{d:02}" for y, m, d in zip(years, months, rest - starts[months - 1] + 1)]
    return [d if k else None for d, k in zip(dates, known)]


@dataclass
class Slab:
    """Part ``part`` of ``parts`` of a file's time steps, or one member of an archive or all of them."""

    path: str
    size: int
    member: str | None = None
    part: int = 0
    parts: int = 1


@dataclass
class Slabs(InputPartition):
    """What one task reads."""

    slabs: list[Slab]


def _members(fs: pafs.FileSystem, archive: Slab) -> list[Slab]:
    """The members of an archive, or the archive itself if it can't be opened: reading it reports the reason."""
    try:
        with fs.open_input_file(archive.path) as file, zipfile.ZipFile(file) as opened:
            return [Slab(archive.path, m.compress_size, m.filename) for m in opened.infolist() if not m.is_dir()]
    except netcdf.BROKEN:
        return [archive]


def _dealt(slabs: list[Slab], most: int) -> list[Slabs]:
    """Deals slabs out to tasks that read up to ``most`` bytes each, or less if that gives too few tasks."""
    if len(slabs) <= TASKS:
        return [Slabs([s]) for s in slabs]
    share = min(most, sum(s.size + OPENING for s in slabs) / TASKS)
    dealt, held = [Slabs([])], 0.0
    for slab in slabs:
        if dealt[-1].slabs and held + slab.size + OPENING > share:
            dealt.append(Slabs([]))
            held = 0.0
        dealt[-1].slabs.append(slab)
        held += slab.size + OPENING
    return dealt


def _layout(file: pa.NativeFile) -> dict[str, netcdf.Stored]:
    """Reads as much of the file's beginning as its header needs."""
    length, size = file.size(), HEADER_BYTES
    while True:
        try:
            return netcdf.layout(file.read_at(min(size, length), 0), length)
        except netcdf.CutShort:
            if size >= length:
                raise
            size *= 8


def _entries(file: pa.NativeFile, stored: netcdf.Stored, first: int, last: int) -> np.ndarray:
    """Entries ``first`` to ``last`` (excluded) of a variable's first dimension, and no other variable's bytes."""
    if stored.step == stored.entry or last <= first:
        return stored.view(file.read_at(max(last - first, 0) * stored.entry, stored.start + first * stored.step), 0, max(last - first, 0))
    parts = [file.read_at(stored.entry, stored.start + n * stored.step) for n in range(first, last)]
    return np.frombuffer(b"".join(parts), stored.kind).reshape(last - first, *stored.shape[1:])


def read_slab(file: pa.NativeFile, part: int, parts: int, wanted: list[Filter]) -> dict[str, netcdf.Variable]:
    """The variables of an open file with the time steps of one part, less those before and after all wanted days.

    Variables without a time axis belong to the first part.
    """
    stored = _layout(file)
    dims = {d: n for s in stored.values() for d, n in zip(s.dims, s.shape)}
    coordinates = {*dims, *DECODE_LAT_DIMS, *DECODE_LON_DIMS}
    time = next((d for d in dims if d in DECODE_TIME_DIMS), None)
    n_steps = dims.get(time, 0)
    first, last = part * n_steps // parts, (part + 1) * n_steps // parts
    if wanted:
        if time not in stored:
            return {}
        axis = stored[time]
        text = {k: v if isinstance(v, str) else None for k, v in axis.attributes.items()}
        own = days(_entries(file, axis, first, last).astype(float), text.get("units"), text.get("calendar") or "standard")
        hits = [n for n, day in enumerate(own, first) if day is not None and all(_holds(f, day) for f in wanted)]
        if not hits:
            return {}
        first, last = hits[0], hits[-1] + 1
    variables = {}
    for name, s in stored.items():
        if time not in s.dims:
            if part and name not in coordinates:
                continue
            values = _entries(file, s, 0, s.shape[0]) if s.dims else np.frombuffer(file.read_at(s.kind.itemsize, s.start), s.kind)[0]
        elif s.dims[0] == time:
            values = _entries(file, s, first, last)
        else:
            values = _entries(file, s, 0, s.shape[0]).take(range(first, last), s.dims.index(time))
        variables[name] = netcdf.Variable(s.dims, np.asarray(values), s.attributes)
    if time is not None and time not in stored:
        variables[time] = netcdf.Variable((time,), np.arange(first, last))
    return variables


COMPARISONS = {EqualTo: str.__eq__, GreaterThan: str.__gt__, GreaterThanOrEqual: str.__ge__,
               LessThan: str.__lt__, LessThanOrEqual: str.__le__}


def _holds(condition: Filter, day: str) -> bool:
    return COMPARISONS[type(condition)](day, condition.value)


class GridFileReader(DataSourceReader):
    """Plans and reads the slabs of all grid files below a path."""

    def __init__(self, options: dict):
        self.path, self.slab_bytes = options["path"], int(options.get("slabBytes", SLAB_BYTES))
        self.wanted: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Keeps comparisons of ``day`` for the tasks; Spark checks all conditions again."""
        for condition in filters:
            if type(condition) in COMPARISONS and condition.attribute == ("day",) and isinstance(condition.value, str):
                self.wanted.append(condition)
            yield condition

    def partitions(self) -> list[Slabs]:
        fs, root = open_filesystem(self.path)
        found = fs.get_file_info(root)
        if found.type == pafs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        listed = [found] if found.is_file else fs.get_file_info(pafs.FileSelector(root, recursive=True))
        files = sorted((i for i in listed if i.is_file and i.path.endswith((".nc", ".gz", ".zip"))), key=lambda i: i.path)

        def slabs(info: pafs.FileInfo) -> list[Slab]:
            if info.path.endswith(".zip"):
                whole = Slab(info.path, info.size)
                return _members(fs, whole) if len(files) <= TASKS or info.size > self.slab_bytes else [whole]
            parts = 1 if info.path.endswith(".gz") else max(1, -(-info.size // self.slab_bytes))
            return [Slab(info.path, info.size // parts, None, part, parts) for part in range(parts)]

        with ThreadPoolExecutor(32) as pool:
            return _dealt([slab for own in pool.map(slabs, files) for slab in own], self.slab_bytes)

    def read(self, partition: Slabs) -> Iterator[pa.RecordBatch]:
        fs, _ = open_filesystem(self.path)
        slabs = (m for s in partition.slabs for m in (_members(fs, s) if s.path.endswith(".zip") and s.member is None else [s]))
        return netcdf.joined(step for slab in slabs for step in self._steps(fs, slab))

    def _steps(self, fs: pafs.FileSystem, slab: Slab) -> Iterator[pa.RecordBatch]:
        source = {"path": slab.path, "member": slab.member}
        try:
            fields = list(netcdf.data_fields(self._variables(fs, slab)))
        except netcdf.BROKEN as e:
            if slab.part == 0:  # once per file
                yield netcdf.step_row(source | {"error": f"{type(e).__name__}: {e}"}, SCHEMA)
            return
        for shared, offsets, values, coordinates in fields:
            dates = days(offsets, shared["time_units"], shared["calendar"])
            for day, step in zip(dates, netcdf.field_steps(shared, offsets, values, coordinates)):
                yield netcdf.step_row(source | {"day": day} | step, SCHEMA)

    def _variables(self, fs: pafs.FileSystem, slab: Slab) -> dict[str, netcdf.Variable]:
        with fs.open_input_file(slab.path) as file:
            if slab.path.endswith(".zip"):
                with zipfile.ZipFile(file) as archive:
                    if slab.member is None:
                        raise ValueError("an archive that can't be unpacked")
                    file = pa.BufferReader(archive.read(slab.member))
            elif slab.path.endswith(".gz"):
                file = pa.BufferReader(gzip.decompress(file.read()))
            return read_slab(file, slab.part, slab.parts, self.wanted)


class GridFiles(DataSource):
    """``spark.read.format("netcdf")``; option ``slabBytes`` sets how much of a large file one task reads."""

    @classmethod
    def name(cls) -> str:
        return "netcdf"

    def schema(self) -> str:
        return DDL

    def reader(self, schema) -> GridFileReader:
        return GridFileReader(self.options)


def register(spark: SparkSession) -> None:
    """Makes the format known to the session and lets conditions on ``day`` reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(GridFiles)


def read_grid_files(spark: SparkSession, path: str, first: str | None = None, last: str | None = None,
                    slab_bytes: int = SLAB_BYTES) -> DataFrame:
    """Decoded cells of all grid files below ``path``: ``path, member, var_name, time, level, lat, lon, value``.

    ``first`` and ``last`` are days of the files' own calendars (``YYYY-MM-DD``, both included); with
    them, other time steps are not read.  Unreadable files give no cells; ``spark.read.format("netcdf")``
    has a row with the ``error`` of each.
    """
    register(spark)
    steps = spark.read.format("netcdf").option("slabBytes", slab_bytes).load(path)
    if first is not None:
        steps = steps.where(F.col("day") >= first)
    if last is not None:
        steps = steps.where(F.col("day") <= last)
    return netcdf.decoded_steps(steps, "path")

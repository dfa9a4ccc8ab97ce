"""Grid files read in parts give what they give as a whole, and unwanted time steps stay unread."""

import gzip
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import GreaterThanOrEqual, LessThan

from climgrid.functions.calendars import parse_time_units, with_decoded_time
from climgrid.sinks.netcdf import write_netcdf
from climgrid.sources import netcdf
from climgrid.sources.grid_files import GridFileReader, days, read_grid_files, read_slab, register

FIELDS = "product string, var_name string, time string, level double, lat double, lon double, value double, curvilinear boolean"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [("a", "sst", f"2001-{m:02}-{d:02} 12:00:00", None, lat, lon, 100 * m + d + lat, False)
            for m in range(1, 13) for d in (1, 15) for lat in (0.0, 1.0) for lon in (5.0, 6.0, 7.0)]
    rows += [("b", "temp", f"2001-{m:02}-01 00:00:00", level, lat, lat + 1, m * level, True)
             for m in range(1, 6) for level in (5.0, 15.0) for lat in (1.0, 1.5)]
    fields = spark.createDataFrame(rows, FIELDS).withColumn("time", F.col("time").cast("timestamp_ntz"))
    root = tmp_path_factory.mktemp("grids")
    write_netcdf(fields, str(root))
    return fields, root


def rows_of(df):
    return sorted(map(str, df.select("var_name", "time", "level", "lat", "lon", "value").collect()))


def test_parts_give_the_whole(spark, folder):
    fields, root = folder
    assert rows_of(read_grid_files(spark, str(root))) == rows_of(fields)
    parts = read_grid_files(spark, str(root), slab_bytes=300)
    assert parts.rdd.getNumPartitions() > 6
    assert rows_of(parts) == rows_of(fields)
    wanted = fields.where("time >= '2001-02-15' and time < '2001-04-02'")
    assert wanted.count() == 4 * 6 + 2 * 4
    assert rows_of(read_grid_files(spark, str(root), "2001-02-15", "2001-04-01", 300)) == rows_of(wanted)


def test_conditions_on_days_reach_the_scan(spark, folder):
    register(spark)
    reader = GridFileReader({"path": str(folder[1])})
    conditions = [GreaterThanOrEqual(("day",), "2001-02-01"), GreaterThanOrEqual(("time_offset",), 3.0)]
    assert list(reader.pushFilters(conditions)) == conditions and reader.wanted == conditions[:1]


class Recorded:
    """An open file that notes which bytes are read."""

    def __init__(self, content):
        self.content, self.seen = content, set()

    def size(self):
        return len(self.content)

    def read_at(self, size, start):
        self.seen |= set(range(start, min(start + size, len(self.content))))
        return self.content[start:start + size]


def test_only_wanted_steps_are_read(folder, monkeypatch):
    content = next(folder[1].rglob("sst*.nc")).read_bytes()
    stored = netcdf.layout(content, len(content))
    monkeypatch.setattr("climgrid.sources.grid_files.HEADER_BYTES", stored["lat"].start)
    file = Recorded(content)
    got = read_slab(file, 0, 1, [GreaterThanOrEqual(("day",), "2001-03-01"), LessThan(("day",), "2001-04-01")])
    assert got["sst"].values.shape == (2, 2, 3)
    own = stored["sst"]
    read = [n for n in range(own.shape[0]) if own.start + n * own.step in file.seen]
    assert read == [4, 5]
    assert read_slab(Recorded(content), 1, 2, [LessThan(("day",), "2001-02-01")]) == {}


@pytest.mark.parametrize("calendar", ["standard", "noleap", "360_day"])
@pytest.mark.parametrize("units", ["hours since 1999-12-31 18:30:00", "days since 0001-02-03", "seconds since 2100-3-1 0:0:0.5"])
def test_days_agree_with_decoded_dates(spark, calendar, units):
    offsets = np.random.default_rng(5).integers(0, 500_000, 300) * (3600.0 if units[0] == "s" else 0.25)
    rows = spark.createDataFrame([(float(o), units, calendar) for o in offsets], "time_offset double, u string, c string")
    decoded = with_decoded_time(rows.withColumn("units", parse_time_units(F.col("u"), F.col("c")))).collect()
    expected = {r.time_offset: f"{r.cal_year:04}-{r.cal_month:02}-{r.cal_day:02}" for r in decoded}
    assert dict(zip(offsets.tolist(), days(offsets, units, calendar))) == expected


def test_compressed_and_broken_files(spark, folder, tmp_path):
    content = next(folder[1].rglob("sst*.nc")).read_bytes()
    (tmp_path / "x.nc.gz").write_bytes(gzip.compress(content))
    with zipfile.ZipFile(tmp_path / "year.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("jan.nc", content)
        archive.writestr("feb.nc", content[:-1])  # cut short for the test
    (tmp_path / "cut.nc").write_bytes(content[:-1])
    (tmp_path / "cut.zip").write_bytes(b"PK")
    (tmp_path / "notes.txt").write_text("no grid file")
    register(spark)
    steps = spark.read.format("netcdf").option("slabBytes", 500).load(str(tmp_path))
    counts = {(r.path.rsplit("/", 1)[1], r.member, r.broken): r["count"] for r in steps.groupBy(
        "path", "member", F.col("error").isNotNull().alias("broken")).count().collect()}
    assert counts == {("x.nc.gz", None, False): 24, ("year.zip", "jan.nc", False): 24, ("year.zip", "feb.nc", True): 1,
                      ("cut.nc", None, True): 1, ("cut.zip", None, True): 1}
    assert len(GridFileReader({"path": str(tmp_path)}).partitions()) == 5


def test_many_small_files_share_tasks(folder, tmp_path):
    content = next(folder[1].rglob("sst*.nc")).read_bytes()
    for n in range(600):
        (tmp_path / f"{n}.nc").write_bytes(content)
    tasks = GridFileReader({"path": str(tmp_path)}).partitions()
    assert 200 <= len(tasks) <= 300
    assert len({s.path for t in tasks for s in t.slabs}) == 600


def test_small_archives_are_unpacked_by_the_task_that_reads_them(folder, tmp_path, monkeypatch):
    content = next(folder[1].rglob("sst*.nc")).read_bytes()
    for year in range(8):
        with zipfile.ZipFile(tmp_path / f"{year}.zip", "w") as archive:
            archive.writestr("jan.nc", content)
            archive.writestr("feb.nc", content)
    monkeypatch.setattr("climgrid.sources.grid_files.TASKS", 3)
    reader = GridFileReader({"path": str(tmp_path)})
    tasks = reader.partitions()
    assert len(tasks) <= 4 and {s.member for t in tasks for s in t.slabs} == {None}
    rows = [r for t in tasks for batch in reader.read(t) for r in batch.select(["path", "member"]).to_pylist()]
    assert len(rows) == 8 * 2 * 24 and {r["member"] for r in rows} == {"jan.nc", "feb.nc"}

"""Grid files: what is exported reads back unchanged, and broken files give no cells."""

import gzip
import io
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from climgrid.sinks.netcdf import _pack, write_netcdf
from climgrid.sources.netcdf import decoded_steps, parse, read_steps

FIELDS = ("product string, var_name string, time string, level double, lat double, lon double, "
          "value double, curvilinear boolean")


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    rows = [("a", "sst", f"2001-0{m}-01", None, lat, lon, m + lat * lon, False)
            for m in (1, 2, 3) for lat in (-1.5, 0.0) for lon in (10.0, 20.0, 30.0)]
    rows += [("a", "sst", "2002-01-01 06:00:00", None, 0.0, 10.0, None, False)]
    rows += [("b", "temp", f"2001-0{m}-01", level, lat, lon, m * level, True)
             for m in (1, 2) for level in (5.0, 15.0) for lat, lon in ((1.0, 2.0), (1.5, 2.5), (1.0, 3.0))]
    fields = spark.createDataFrame(rows, FIELDS).withColumn("time", F.col("time").cast("timestamp_ntz"))
    folder = str(tmp_path_factory.mktemp("grids"))
    return fields, write_netcdf(fields, folder, {"temp": "water"}).collect()


def contents(files):
    return [(n, f.path, open(f.path, "rb").read()) for n, f in enumerate(files)]


def read(spark, rows):
    return read_steps(spark.createDataFrame(rows, "store_id long, path string, content binary"))


def test_round_trip(spark, exported):
    fields, files = exported
    assert sorted((f.product, f.var_name, f.year, f.n_steps) for f in files) == [
        ("a", "sst", 2001, 3), ("a", "sst", 2002, 1), ("b", "temp", 2001, 2)]
    got = decoded_steps(read(spark, contents(files))).select("var_name", "time", "level", "lat", "lon", "value")
    expected = fields.select(F.when(F.col("var_name") == "temp", "water").otherwise("sst").alias("var_name"),
                             "time", "level", "lat", "lon", "value")
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_repeated_cells_are_averaged_and_missing_ones_stay_missing(spark, tmp_path):
    rows = [("a", "sst", "2001-01-01", None, 0.0, lon, value, curvilinear) for curvilinear in (False, True)
            for lon, value in ((10.0, 1.0), (20.0, None), (10.0, 4.0), (10.0, None))]
    rows += [("a", "sst", "2001-01-02", None, 1.0, 20.0, 7.0, False)]
    for own in (rows[:4] + rows[8:], rows[4:8]):
        fields = spark.createDataFrame(own, FIELDS).withColumn("time", F.col("time").cast("timestamp_ntz")).repartition(4)
        files = write_netcdf(fields, f"{tmp_path}/{len(own)}").collect()
        got = {(r.time.day, r.lat, r.lon): r.value for r in decoded_steps(read(spark, contents(files))).collect()}
        assert {k: v for k, v in got.items() if v is not None} == {(1, 0.0, 10.0): 2.5} | ({(2, 1.0, 20.0): 7.0} if len(own) > 4 else {})
        assert len(got) == (8 if len(own) > 4 else 2)


def test_cells_are_shuffled_many_to_a_row():
    n = 9_000
    cells = {"product": ["a"] * n, "var_name": ["sst"] * n, "year": pa.array([2001] * n, pa.int32()), "layered": [False] * n,
             "curvilinear": [True] * n, "second": [float(i % 3) for i in range(n)], "level": pa.nulls(n, pa.float64()),
             "lat": [float(i // 3) for i in range(n)], "lon": [1.0] * n, "value": [0.5] * n}
    rows = pa.Table.from_batches(_pack(iter([pa.record_batch(cells)] * 2))).to_pylist()
    assert [len(r["value"]) for r in rows if r["second"] is not None] == [3_000] * 6
    assert [(len(r["lat"]), r["steps"]) for r in rows if r["second"] is None] == [(3_000, [0.0, 1.0, 2.0])]


def test_compressed_files(spark, exported):
    _, path, content = contents(exported[1])[0]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        z.writestr("jan.nc", content)
        z.writestr("feb.nc", content)
    counts = decoded_steps(read(spark, [(1, "x.nc", content), (2, "x.nc.gz", gzip.compress(content)),
                                        (3, "x.zip", archive.getvalue())])).groupBy("store_id", "member").count().collect()
    n = next(r["count"] for r in counts if r.store_id == 1)
    assert {(r.store_id, r.member, r["count"]) for r in counts} == {
        (1, None, n), (2, None, n), (3, "jan.nc", n), (3, "feb.nc", n)}


def test_broken_files_give_no_cells(spark, exported):
    _, _, content = contents(exported[1])[0]
    packed = gzip.compress(content)
    steps = read(spark, [(1, "x.nc", None), (2, "x.nc", b""), (3, "x.nc", content[:-1]), (4, "x.nc", content[:50]),
                         (5, "x.nc.gz", packed[:-9]), (6, "x.zip", b"PK"), (7, "x.nc", b"<html>no such file</html>")])
    assert {r.store_id for r in steps.where("error is not null").collect()} == set(range(1, 8))
    assert decoded_steps(steps).count() == 0


def test_every_cut_is_noticed(exported):
    _, _, content = contents(exported[1])[0]
    for size in range(len(content)):
        with pytest.raises(ValueError):
            parse(content[:size])


def by_hand(**attributes):
    """A file of two cells put together from the format's description; ``sst`` holds 100 and 200."""
    number = lambda n: n.to_bytes(4, "big")
    padded = lambda b: b + b"\0" * (-len(b) % 4)
    text = lambda s: number(len(s)) + padded(s.encode())

    def attribute(name, value):
        if isinstance(value, str):
            return text(name) + number(2) + text(value)
        return text(name) + number(3) + number(len(value)) + padded(b"".join(v.to_bytes(2, "big") for v in value))

    def header(starts):
        own = number(12) + number(len(attributes)) + b"".join(attribute(*a) for a in attributes.items()) if attributes else bytes(8)
        variables = [text(name) + number(len(dims)) + b"".join(map(number, dims)) + (own if name == "sst" else bytes(8))
                     + number(3) + number(4) + number(start)
                     for (name, dims), start in zip((("lat", [0]), ("lon", [1]), ("sst", [0, 1])), starts)]
        return (b"CDF\1" + number(0) + number(10) + number(2) + text("lat") + number(1) + text("lon") + number(2) + bytes(8)
                + number(11) + number(3) + b"".join(variables))

    at = len(header([0, 0, 0]))
    short = lambda *values: padded(b"".join(v.to_bytes(2, "big") for v in values))
    return header([at, at + 4, at + 8]) + short(5) + short(6, 7) + short(100, 200)


def test_attributes_of_unexpected_kinds(spark):
    files = [{}, {"scale_factor": "0.01"}, {"scale_factor": ""}, {"add_offset": [1, 2]}, {"_FillValue": [200]}, {"add_offset": "none"}]
    steps = read(spark, [(n, "x.nc", by_hand(**a)) for n, a in enumerate(files)])
    assert {r.store_id for r in steps.where("error is not null").collect()} == {2, 3, 5}
    got = {(r.store_id, r.lat, r.lon): r.value for r in decoded_steps(steps).collect()}
    assert got == {(0, 5, 6): 100, (0, 5, 7): 200, (1, 5, 6): 1, (1, 5, 7): 2, (4, 5, 6): 100, (4, 5, 7): None}

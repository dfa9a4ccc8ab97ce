"""Written tables read back unchanged, and single-pass subsets equal one cut per box."""

import tempfile

import pytest
from pyspark.sql import functions as F

from climgrid.jobs import outputs
from climgrid.jobs.context import Inputs
from climgrid.operators.coords import cut_region
from compare import assert_same, data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_write_dataset_round_trip(spark, sf):
    root = data_dir(sf)
    got = outputs.write_dataset(spark, root, out=tempfile.mkdtemp(prefix="climgrid-test-"))
    g = Inputs(spark, root).grid().filter(F.col("time").isNotNull())
    expected = g.select("product", "var_name", "level", F.year("time").cast("int").alias("year"),
                        "time", "lat", "lon", "value")
    assert dict(got.dtypes) == dict(expected.dtypes)
    assert_same(got, expected.toArrow())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_write_subsets_equals_one_cut_per_box(spark, sf):
    root = data_dir(sf)
    got = outputs.write_subsets(spark, root, out=tempfile.mkdtemp(prefix="climgrid-test-"))
    inp = Inputs(spark, root)
    cells = inp.wrapped(inp.grid().filter(F.col("file_id") == 1))
    parts = []
    for spec in inp.tables.job_specs.collect():
        bounds = [spec["lon_min"], spec["lon_max"], spec["lat_min"], spec["lat_max"]]
        if any(b is None for b in bounds):
            continue
        cut = cut_region(cells, (bounds[0], bounds[1]), (bounds[2], bounds[3]))
        parts.append(cut.select(F.lit(spec["spec_id"]).cast("int").alias("spec_id"), "time", "lat", "lon", "value"))
    expected = parts[0]
    for p in parts[1:]:
        expected = expected.unionByName(p)
    assert_same(got, expected.toArrow())


def test_normalisation_keeps_its_statistics(spark, sf0001, tmp_path):
    from climgrid.jobs import series

    series.normalize_minmax(spark, sf0001, str(tmp_path))
    kept = spark.read.parquet(str(tmp_path / "statistics"))
    assert kept.columns == ["file_id", "norm", "min", "max"]
    assert {r.norm for r in kept.select("norm").distinct().collect()} == {"minmax"}


def test_validation_splits_the_cells(spark, odd, tmp_path):
    from climgrid.jobs import grid

    rejected = grid.quarantine_bad_cells(spark, odd, str(tmp_path)).count()
    accepted = spark.read.parquet(str(tmp_path / "accepted")).count()
    assert rejected > 0
    assert accepted + rejected == spark.read.parquet(f"{odd}/grid_values.parquet").count()


def test_unclustered_table_is_written_without_a_sort(spark, tmp_path):
    from climgrid.sinks.tables import OPEN_FILES, write_table

    before = spark.conf.get(OPEN_FILES)
    rows = spark.range(100, numPartitions=1).selectExpr("id", "id % 3 as part")
    back = spark.read.parquet(write_table(rows, str(tmp_path / "t"), ("part",), clustered=False))
    assert sorted(map(tuple, back.collect())) == [(n, n % 3) for n in range(100)]
    assert len(list((tmp_path / "t").rglob("*.parquet"))) == 3 and spark.conf.get(OPEN_FILES) == before


def test_only_rows_of_files_with_repeats_are_compared_whole(spark):
    from climgrid.sources.decode import validate

    cells = spark.createDataFrame([(1, 0, 0, 0, 0, 1.0, 5.0, 5.0), (1, 1, 0, 0, 0, 2.0, 5.0, 5.0), (2, 0, 0, 0, 0, 1.0, 5.0, 5.0),
                                   (2, 0, 0, 0, 0, 1.0, 5.0, 5.0), (2, 0, 0, 0, 1, 1.0, 95.0, 5.0), (3, 0, 0, 0, 0, 1.0, 5.0, 5.0)],
                                  "file_id long, t_index int, level_index int, y int, x int, time_offset double, lat double, lon double")
    meta, kept = spark.createDataFrame([(1, True), (2, True)], "file_id long, has_time boolean"), []
    accepted, rejected = validate(cells, meta, lambda d: kept.append(d) or d)
    assert sorted((r.file_id, r.t_index) for r in accepted.collect()) == [(1, 0), (1, 1), (2, 0)]
    assert sorted((r.file_id, r.rule) for r in rejected.collect()) == [(2, "bad_lat"), (2, "exact_duplicate"), (3, "no_file")]
    assert {r.file_id for r in kept[1].collect()} == {2}

"""Download planning on small tables with results worked out by hand."""

import pytest

from climgrid.plans import downloads

REQUESTS = ("request_id long, target string, dataset string, variable string, pressure_level string, year int, "
            "submitted_at timestamp_ntz, finished_at timestamp_ntz, state string, n_bytes long")
SPECS = ("spec_id int, product string, variable string, resolution string, plevels array<string>, "
         "year_start int, year_end int")
REGISTRY = "product string, variable string, file_var string, level_index int, file_prefix string"


def day(n):
    import datetime

    return datetime.datetime(2024, 1, n)


@pytest.fixture(scope="module")
def requests(spark):
    def attempt(i, target, submitted, state, n_bytes=None):
        return (i, target, "reanalysis-era5-single-levels", "t2m", "sp", 2000 + ord(target[0]) - ord("a"),
                day(submitted), day(submitted + 1) if state == "completed" else None, state, n_bytes)

    return spark.createDataFrame([
        attempt(2, "a.nc", 3, "completed", 10), attempt(1, "a.nc", 1, "failed"),   # a retry that worked, logged first
        attempt(3, "b.nc", 2, "completed", 20), attempt(4, "b.nc", 2, "failed"),   # same time: the greater number counts
        attempt(5, "c.nc", 1, None), attempt(6, "d.nc", 1, "running")], REQUESTS)


def test_latest_attempt_decides_the_state(requests):
    got = {r.target: (r.state, r.attempts, r.failures, r.n_bytes) for r in downloads.request_status(requests).collect()}
    assert got == {"a.nc": ("completed", 2, 1, 10), "b.nc": ("failed", 2, 1, None),
                   "c.nc": ("unknown", 1, 0, None), "d.nc": ("running", 1, 0, None)}


def test_resume_leaves_out_finished_and_stored_targets(spark, requests):
    files = spark.createDataFrame([("d.nc",), ("B.nc",)], "path string")
    assert {tuple(r) for r in downloads.resume_targets(requests, files).collect()} == {
        ("b.nc", "failed", 2), ("c.nc", "unknown", 1)}


@pytest.mark.parametrize("mode,expected", [
    ("overwrite", ("overwrite", "d.nc")), ("ignore", ("skip", "d.nc")), ("keep_both", ("write", "d_new.nc"))])
def test_write_policies(spark, requests, mode, expected):
    files = spark.createDataFrame([("d.nc",), ("d.nc",)], "path string")
    got = {r.target: (r.action, r.path) for r in downloads.write_with_policy(requests, files, mode).collect()}
    assert got == {t: ("write", t) for t in ("a.nc", "b.nc", "c.nc")} | {"d.nc": expected}


def test_listing_takes_whole_names_only(spark):
    html = "<a href='sst.1999.nc'>sst.1999.nc</a> sst.2000.nc.md5 sst.2001.nc_tmp sstX2002.nc sst.03.nc"
    pages = spark.createDataFrame([("p", html), ("q", "sst.1999.nc")], "page_url string, html string")
    assert [tuple(r) for r in downloads.extract_listing(pages, "sst.").collect()] == [("sst.1999.nc", 1999, 2)]


def test_atmospheric_requests(spark):
    specs = spark.createDataFrame([
        (1, "era5", "t", "monthly", ["500", "850"], 2000, 2001), (2, "era5", "t2m", None, None, 2005, 2005),
        (3, "era5", "t2m", "weekly", None, 2005, 2006), (4, "oras5", "sst", None, None, 2005, 2006)], SPECS)
    rows = downloads.expand_atmos_requests(specs).collect()
    assert sorted((r.spec_id, r.level, r.year, r.dataset) for r in rows if r.spec_id == 1) == [
        (1, level, year, "reanalysis-era5-pressure-levels-monthly-means") for level in ("500", "850") for year in (2000, 2001)]
    assert [(r.level, r.dataset, len(r.days), len(r.times)) for r in rows if r.spec_id == 2] == [
        ("sp", "reanalysis-era5-single-levels", 31, 24)]
    assert [(r.year, r.error) for r in rows if r.spec_id == 3] == [(None, "bad resolution")]
    assert not [r for r in rows if r.spec_id == 4]


def test_completed_requests_are_not_planned_again(spark, requests):
    specs = spark.createDataFrame([(1, "era5", "t2m", None, None, 2000, 2002)], SPECS)
    assert sorted(r.year for r in downloads.atmos_download_plan(specs, requests).collect()) == [2001, 2002]


def test_missing_years_are_reported(spark):
    registry = spark.createDataFrame([("godas", "sst", "pottmp", 0, "pottmp.")] * 2, REGISTRY)
    specs = spark.createDataFrame([(1, "godas", "sst", None, None, 1995, 1997)], SPECS)
    files = spark.createDataFrame([("godas", "x/pottmp.1995.nc"), ("godas", "y/pottmp.1995.nc"), ("godas", "pottmp.1996x.nc"),
                                   ("soda", "pottmp.1997.nc")], "product string, path string")
    got = sorted(tuple(r) for r in downloads.reconcile_years(specs, registry, files).collect())
    assert got == [(1, 1995, True, 2), (1, 1996, False, 0), (1, 1997, False, 0)]

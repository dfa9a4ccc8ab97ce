"""Analyses on a few cells with results worked out by hand."""

import datetime

import pytest

from climgrid.jobs import analysis

FILES = ("file_id long, path string, product string, var_name string, dims array<string>, time_units string, calendar string, "
         "scale_factor double, add_offset double, fill_value double, zstore string, listed_at timestamp_ntz")
CELLS = ("file_id long, var_name string, t_index int, time_offset double, level_index int, level double, "
         "y int, x int, lat double, lon double, raw double")


def file(i, path, product, listed):
    return (i, path, product, "sst", ["time", "lat", "lon"], "days since 2001-01-01", "standard",
            None, None, -9.0, None, datetime.datetime(2024, 1, listed))


def cell(i, offset, lon, raw, lat=0.5):
    return (i, "sst", 0, float(offset), None, None, 0, 0, lat, lon, raw)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two products, of which one was delivered twice; days count from 1 January 2001."""
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([file(1, "a.nc", "cobe2", 2), file(2, "a.nc", "cobe2", 1), file(3, "b.nc", "hadisst", 1)],
                          FILES).write.parquet(f"{root}/files.parquet")
    spark.createDataFrame([
        cell(1, 0, 190.0, 10.0), cell(1, 1, 190.0, 14.0), cell(1, 31, 190.0, 20.0), cell(1, 365, 190.0, 16.0),
        cell(1, 59, 190.0, -9.0), cell(2, 0, 190.0, 99.0),
        cell(3, 5, -170.0, 11.0), cell(3, 40, -170.0, 21.0), cell(3, 370, -170.0, 13.0), cell(3, 70, -170.0, 5.0),
        cell(3, 5, 20.0, 1.0)], CELLS).write.parquet(f"{root}/grid_values.parquet")
    return root


def test_monthly_anomalies(spark, tables):
    rows = analysis.monthly_anomalies(spark, tables).where("product = 'cobe2'").orderBy("month").collect()
    assert [(r.month.year, r.month.month, r.value, r.normal, r.anomaly, r.n_years) for r in rows] == [
        (2001, 1, 12.0, 14.0, -2.0, 2), (2001, 2, 20.0, 20.0, 0.0, 1), (2001, 3, None, None, None, 0),
        (2002, 1, 16.0, 14.0, 2.0, 2)]


def test_files_of_any_time_step_share_a_month(spark, tmp_path):
    # of product a, file 1 has daily and file 2 monthly steps, with a row that comes twice; -0.0 and 0.0 are one latitude
    spark.createDataFrame([file(1, "a.nc", "a", 1), file(2, "b.nc", "a", 1)], FILES).write.parquet(f"{tmp_path}/files.parquet")
    spark.createDataFrame([
        cell(1, 0, 5.0, 1.0, 0.0), cell(1, 1, 5.0, 2.0, 0.0), cell(1, 2, 5.0, -9.0, 0.0),
        cell(2, 10, 5.0, 6.0, -0.0), cell(2, 10, 5.0, 6.0, -0.0), cell(2, 375, 5.0, 4.75, -0.0), cell(2, 40, 5.0, -9.0, -0.0),
    ], CELLS).write.parquet(f"{tmp_path}/grid_values.parquet")
    found = analysis.monthly_anomalies(spark, str(tmp_path))
    assert [(str(r.lat), r.month.year, r.month.month, r.value, r.normal, r.anomaly, r.n_years) for r in found.orderBy("month").collect()] == [
        ("0.0", 2001, 1, 3.75, 4.25, -0.5, 2), ("0.0", 2001, 2, None, None, None, 0), ("0.0", 2002, 1, 4.75, 4.25, 0.5, 2)]


def test_cells_of_monthly_files_are_shuffled_once(spark, tables):
    plan = analysis.monthly_anomalies(spark, tables)._jdf.queryExecution().executedPlan().toString()
    window, monthly_files = plan.split("LeftAnti")[0].split("Union")
    assert window.count("Exchange") == 1
    assert "Exchange" not in monthly_files and "Aggregate" not in monthly_files


def test_products_meet_in_boxes_and_months(spark, tables):
    row, = analysis.compare_sst_products(spark, tables).collect()
    # common months: 12 and 11, 20 and 21, 16 and 13
    assert (row.product_a, row.product_b, row.lat, row.lon, row.n_months) == ("cobe2", "hadisst", 0.0, 190.0, 3)
    assert row.bias == pytest.approx(1.0)
    assert row.rmse == pytest.approx((11 / 3) ** 0.5)
    assert row.correlation == pytest.approx(40 / (32 * 56) ** 0.5)

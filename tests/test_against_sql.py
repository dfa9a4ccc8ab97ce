"""Each job against its SQL test reference, on DuckDB over the same tables."""

import pytest

from climgrid.jobs import analysis, grid, series
from compare import assert_same, data_dir, duck

CASES = [
    ("decode_grid", grid.decode_grid, grid.DECODE_GRID_SQL),
    ("quarantine_bad_cells", grid.quarantine_bad_cells, grid.QUARANTINE_BAD_CELLS_SQL),
    ("decode_time", grid.decode_time, grid.DECODE_TIME_SQL),
    ("decode_values", grid.decode_values, grid.DECODE_VALUES_SQL),
    ("canonical_dims", grid.canonical_dims, grid.CANONICAL_DIMS_SQL),
    ("latest_file_copies", grid.latest_file_copies, grid.LATEST_FILE_COPIES_SQL),
    ("wrap_lon_180", grid.wrap_lon_180, grid.WRAP_LON_180_SQL),
    ("wrap_lon_360", grid.wrap_lon_360, grid.WRAP_LON_360_SQL),
    ("cut_region", grid.cut_region, grid.CUT_REGION_SQL),
    ("cut_antimeridian", grid.cut_antimeridian, grid.CUT_ANTIMERIDIAN_SQL),
    ("select_months", grid.select_months, grid.SELECT_MONTHS_SQL),
    ("select_level", grid.select_level, grid.SELECT_LEVEL_SQL),
    ("select_variable", grid.select_variable, grid.SELECT_VARIABLE_SQL),
    ("select_periods", grid.select_periods, grid.SELECT_PERIODS_SQL),
    ("average_periods", grid.average_periods, grid.AVERAGE_PERIODS_SQL),
    ("time_average", grid.time_average, grid.TIME_AVERAGE_SQL),
    ("winter_mean_map", grid.winter_mean_map, grid.WINTER_MEAN_MAP_SQL),
    ("grid_extent", grid.grid_extent, grid.GRID_EXTENT_SQL),
    ("sort_grid", grid.sort_grid, grid.SORT_GRID_SQL),
    ("sort_time", grid.sort_time, grid.SORT_TIME_SQL),
    ("detect_unsorted_time", grid.detect_unsorted_time, grid.DETECT_UNSORTED_TIME_SQL),
    ("roll_longitude", grid.roll_longitude, grid.ROLL_LONGITUDE_SQL),
    ("area_series", series.area_series, series.AREA_SERIES_SQL),
    ("regional_index", series.regional_index, series.REGIONAL_INDEX_SQL),
    ("rolling_mean", series.rolling_mean, series.ROLLING_MEAN_SQL),
    ("normalized_index_series", series.normalized_index_series, series.NORMALIZED_INDEX_SERIES_SQL),
    ("normalize_minmax", series.normalize_minmax, series.NORMALIZE_MINMAX_SQL),
    ("normalize_zscore", series.normalize_zscore, series.NORMALIZE_ZSCORE_SQL),
    ("unnormalize", series.unnormalize, series.UNNORMALIZE_SQL),
    ("rotate_tensor", series.rotate_tensor, series.ROTATE_TENSOR_SQL),
    ("monthly_anomalies", analysis.monthly_anomalies, analysis.MONTHLY_ANOMALIES_SQL),
    ("event_composites", analysis.event_composites, analysis.EVENT_COMPOSITES_SQL),
    ("compare_sst_products", analysis.compare_sst_products, analysis.COMPARE_SST_PRODUCTS_SQL),
    ("scenario_change_map", analysis.scenario_change_map, analysis.SCENARIO_CHANGE_MAP_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf, name, job, sql):
    root = data_dir(sf) if sf != "odd" else data_dir("odd")
    got = job(spark, root)
    expected = duck(root, sql)
    assert_same(got, expected)

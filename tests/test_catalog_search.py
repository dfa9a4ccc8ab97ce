"""Catalog search, variable lookup, finished outputs and target grids on small tables worked out by hand."""

import pytest
from climgrid.plans import downloads

SPECS = ("spec_id int, product string, variable string, experiment_id string, t_start string, t_end string, suffix string, "
         "lon_mode string, lon_origin double, lon_min double, lon_max double, lat_min double, lat_max double, grid_step double")
STORES = ("zstore string, activity_id string, institution_id string, source_id string, experiment_id string, member_id string, "
          "table_id string, variable_id string, grid_label string, version int, dcpp_init_year double")


def spec(spec_id, product, variable, experiment=None, start=None, end=None, suffix=None, box=(None,) * 5):
    return (spec_id, product, variable, experiment, start, end, suffix, None, None, *box)


def test_unknown_variables_are_skipped_or_stop_the_job(spark):
    registry = spark.createDataFrame([("godas", "sst", "pottmp", 0, "pottmp.")] * 2,
                                     "product string, variable string, file_var string, level_index int, file_prefix string")
    specs = spark.createDataFrame([spec(1, "godas", "sst"), spec(2, "godas", "ice"), spec(3, "era5", "ice"), spec(4, "cmip6", "tas")], SPECS)
    got = {(r.spec_id, r.known, r.file_var, r.level_index, r.action) for r in downloads.resolve_variables(specs, registry).collect()}
    assert got == {(1, True, "pottmp", 0, "use"), (2, False, None, None, "skip"), (3, False, None, None, "error")}


def test_finished_outputs_are_left_out(spark):
    requests = spark.createDataFrame([("/a.nc",), ("/a.nc",), ("/b.nc",)], "target string")
    files = spark.createDataFrame([("/b.nc",)], "path string")
    assert [r.target for r in downloads.pending_outputs(requests, files).collect()] == ["/a.nc"]
    assert {r.target for r in downloads.pending_outputs(requests, files, overwrite=True).collect()} == {"/a.nc", "/b.nc"}

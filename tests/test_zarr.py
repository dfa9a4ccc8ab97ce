"""Chunked model stores written by hand, byte by byte from the format's description."""

import gzip
import json
import zlib

import numpy as np
import pytest

from climgrid.jobs.stores import read_zarr


def write_array(root, name, values, chunks, dims, compress, attributes=None, skip=(), **layout):
    """Writes one array chunk by chunk, padding those at its end; returns its metadata."""
    folder = root / name
    folder.mkdir(parents=True)
    for place in np.ndindex(*(-(-n // c) for n, c in zip(values.shape, chunks))):
        block = np.full(chunks, 77, values.dtype)
        part = values[tuple(slice(p * c, (p + 1) * c) for p, c in zip(place, chunks))]
        block[tuple(slice(n) for n in part.shape)] = part
        if place not in skip:
            (folder / ".".join(map(str, place))).write_bytes(compress(block.tobytes(order=layout.get("order", "C"))))
    about = {"zarr_format": 2, "shape": values.shape, "chunks": chunks, "dtype": values.dtype.str, "order": "C", "filters": None,
             "fill_value": None, "compressor": {bytes: None, zlib.compress: {"id": "zlib"}, gzip.compress: {"id": "gzip"}}[compress]}
    return {f"{name}/.zarray": about | layout, f"{name}/.zattrs": {"_ARRAY_DIMENSIONS": dims} | (attributes or {})}


@pytest.mark.parametrize("compress", [bytes, zlib.compress, gzip.compress])
def test_store_reads_back(spark, tmp_path, compress):
    values = np.arange(5 * 3 * 4, dtype="<i2").reshape(5, 3, 4)
    values[1, 2, 3] = -99
    metadata = write_array(tmp_path, "tas", values, (2, 2, 3), ["time", "lat", "lon"], compress,
                           {"scale_factor": 0.5, "add_offset": 10.0, "_FillValue": -99}, {(0, 1, 0)}, fill_value=-99, order="F")
    metadata |= write_array(tmp_path, "time", np.array([0, 30, 60, 90, 120.0]), (2,), ["time"], compress,
                            {"units": "days since 2000-01-30", "calendar": "360_day"})
    metadata |= write_array(tmp_path, "lat", np.array([-10, 0, 10], ">f4"), (3,), ["lat"], compress)
    metadata |= write_array(tmp_path, "lon", np.array([0, 90, 180, 270.0]), (4,), ["lon"], compress)
    metadata |= write_array(tmp_path, "mask", np.ones((4, 3)), (4, 3), ["lon", "lat"], compress)
    (tmp_path / ".zmetadata").write_text(json.dumps({"metadata": metadata, "zarr_consolidated_format": 1}))
    stores = spark.createDataFrame([(7, str(tmp_path))], "file_id long, store string")
    expected = {(7, "mask", None, None, None, None, y, x, 10.0 * y - 10, 90.0 * x, 1.0) for y in range(3) for x in range(4)}
    for t, y, x in np.ndindex(5, 3, 4):
        missing = (t, y, x) == (1, 2, 3) or t < 2 and y == 2 and x < 3  # the fill value, and a chunk that isn't stored
        expected.add((7, "tas", 2000, 1 + t, 30, t, y, x, 10.0 * y - 10, 90.0 * x, None if missing else values[t, y, x] * 0.5 + 10))
    assert {tuple(r) for r in read_zarr(stores).collect()} == expected

    for late in (tmp_path / "tas").glob("[12].*"):
        late.write_bytes(b"not opened")
    early = {tuple(r) for r in read_zarr(stores, "2000-01-01", "2000-02-30").collect()}
    assert early == {r for r in expected if r[5] is None or r[5] < 2}

    plan = read_zarr(stores)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Join" not in plan.split("MapInArrow")[0]  # cells of unknown size aren't sent to the driver

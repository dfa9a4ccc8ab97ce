"""Ready-made reading of chunked model stores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from climgrid.session import stored
from climgrid.sources import zarr


def read_zarr(stores: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Decoded cells of all ``stores`` (``file_id``, ``store``: the path), one row per array element.

    With ``first`` and ``last`` (dates of the store's calendar, ``YYYY-MM-DD``, both included) only
    the chunks that hold such days are opened; fields without a time axis stay.
    """
    wanted = None if first is None and last is None else zarr.between(first or "0001-01-01", last or "9999-12-31")
    chunks = stored(zarr.list_chunks(stores), "chunks").join(stores.select("file_id", "store"), "store")
    return zarr.read_chunks(chunks, wanted, ("file_id",)).select("file_id", "var_name", *zarr.DATES, "t_index", "y", "x", "lat", "lon", "value")

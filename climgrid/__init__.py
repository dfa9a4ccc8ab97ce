"""Gridded weather, ocean and climate-model processing on Spark.

The package works on a long-form *grid table*: one row per stored cell value, with
``file_id``, optional ``time``/``level``, the horizontal positions ``y``/``x``, the
coordinates ``lat``/``lon`` and a decoded ``value``.  Every operator is a plain
``DataFrame -> DataFrame`` function, so jobs are chains of ``DataFrame.transform``.

Subpackages:

* :mod:`climgrid.functions` - column expressions (calendars, longitudes, names, tensors)
* :mod:`climgrid.sources`   - table readers and the raw-cell decoder
* :mod:`climgrid.operators` - grid operators (selection, time bins, statistics, regridding)
* :mod:`climgrid.plans`     - download planning and end-to-end ingest jobs
* :mod:`climgrid.sinks`     - partitioned Parquet and NetCDF writers
* :mod:`climgrid.streaming` - incremental ingestion of newly listed files
* :mod:`climgrid.jobs`      - ready-made jobs of the form ``job(spark, tables_dir)``
"""

__version__ = "0.1.0"

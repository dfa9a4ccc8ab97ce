"""Writers: partitioned Parquet tables, NetCDF files and overwrite policies."""

"""Input readers: Parquet tables, the raw-cell decoder, catalogs, listings and file formats."""

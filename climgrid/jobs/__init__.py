"""Ready-made jobs of the form ``job(spark, tables_dir) -> DataFrame``."""

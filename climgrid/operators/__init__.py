"""Grid operators: ``DataFrame -> DataFrame`` functions over the grid table."""

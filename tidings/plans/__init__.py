"""Named jobs over a folder of tables.

Every job is a function ``job(spark, base_dir) -> DataFrame``.  ``base_dir``
holds the input tables as ``<table>.parquet``.  Jobs return lazy DataFrames;
the caller decides whether to write, count or collect.
"""

"""Job entry points of the form ``(spark, data_dir) -> DataFrame`` over a folder of Parquet tables.

Jobs that persist output write it to a new folder under ``spark.checkpoint.dir`` and return the
data read back from there; ``data_dir`` is never modified. Constants ending in ``_SQL`` define the
equivalent DuckDB queries, which the tests use as the reference for each function.
"""

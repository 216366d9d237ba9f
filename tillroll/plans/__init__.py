"""Batch queries.

A query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds
the Parquet tables defined in :mod:`tillroll.sources.schemas`; all other parameters are keyword
arguments with defaults. Queries that write data take an ``output`` directory, which defaults to a
new directory under ``spark.checkpoint.dir``.
"""

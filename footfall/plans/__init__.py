"""Predefined queries over a directory of log tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take
an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``. Each
module has a companion ``*_sql`` module with equivalent DuckDB reference queries for the tests.
"""

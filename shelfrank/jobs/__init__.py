"""Runnable jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write data also take an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``. Each group's ``*_sql`` module provides unoptimized DuckDB reference
queries that the tests compare results against.
"""

"""Predefined reports over a folder of Parquet input tables.

A plan is a function that takes ``(spark, folder)`` and returns a DataFrame. Plans that also write
data take the output location as a third argument, which defaults to a new folder under
``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql.py`` with equivalent queries in plain DuckDB SQL. These
are an independent reference implementation for the tests and are not used at runtime.
"""

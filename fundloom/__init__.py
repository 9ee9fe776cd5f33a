"""Mutual-fund data engineering and analytics on Apache Spark.

``functions`` build column expressions, ``operators`` and ``models`` transform DataFrames,
``sources`` handle I/O, ``jobs`` and ``streaming`` run end-to-end pipelines from input files to
persisted results, and ``plans`` are predefined reports over a directory of Parquet tables.
"""

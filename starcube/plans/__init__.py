"""Predefined jobs that run on a directory of Parquet tables.

Each job takes a SparkSession and the data directory, and returns monetary columns as doubles. Jobs
that write also take an ``output`` directory, by default a new one under ``spark.checkpoint.dir``.
For jobs that can be expressed in SQL, ``sql/<job>.sql`` holds the equivalent DuckDB query.
"""

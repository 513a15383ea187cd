"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

A data directory stores its tables as ``<name>.parquet``. Queries that run a job write to a new directory under
``spark.checkpoint.dir``, then read back and return the output. Each query's ``.sql`` file is an independent reference
implementation in DuckDB SQL; the tests compare the two results.
"""

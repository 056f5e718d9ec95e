"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory contains ``<name>.parquet`` datasets and is treated as read-only. Queries that write
output use a new warehouse under the session's shared directory and return the written data.

The ``*_SQL`` constant next to a query is its reference implementation in DuckDB SQL. The two share
no code, and the tests compare their results.
"""

"""Predefined queries. Each takes a Spark session and a data directory containing the feeds as `<table>.parquet`.

Queries that write tables use a new directory under `spark.checkpoint.dir` and read their result back from there.

Most queries have a matching `_SQL` constant: a simple DuckDB reference implementation with no grid, sketch or
pre-aggregation. The tests check that both return the same result.
"""

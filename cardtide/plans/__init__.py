"""Batch jobs.

A job is a function that takes a Spark session and a data directory and returns a DataFrame. Jobs that write
tables also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs that
apply business thresholds also take ``rules``.

Each job module has a companion ``_sql`` module with reference queries in plain DuckDB SQL. The tests
compare the jobs' results against these queries; no job depends on them.
"""

"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output directory, starts a query, and returns a ``LiveTable``. With a
trigger interval in ``every`` (such as "1 minute") the query keeps running; otherwise it processes the available
data and stops. Restarting on the same directory resumes without losing or duplicating rows. Existing results
reflect the rules they were computed with, so use a new directory after changing the qualifying criteria or the
activation windows.

Watermarks are not used: transactions arrive months late, their duplicates later still, and each must be counted
exactly once. The trade-off is unbounded state, stored in RocksDB with a 32-byte key per row.
"""

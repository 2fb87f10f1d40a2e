"""Batch jobs, organised by subject area.

A function taking ``(spark, data_dir)`` is a *query*: it computes one result from the tables in a
data directory and writes any output to a new scratch directory. To keep the output, call the
query's underlying job with your own output path.

Each subject area's ``sql`` module provides equivalent queries in plain DuckDB SQL for the tests.
"""

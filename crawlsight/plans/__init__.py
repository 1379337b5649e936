"""Batch jobs, grouped by subject area.

Each job is exposed as a function that takes DataFrames or directories, and as a *query*: a function
of ``(spark, data_dir)`` that runs it with default parameters on the tables in a data directory.
"""

"""Batch jobs.

Each module defines DataFrame transformations, followed by the jobs that take ``(spark, data_dir)``
and apply them to a folder of tables. A companion ``*_sql`` module provides the equivalent DuckDB
reference SQL for the tests.
"""

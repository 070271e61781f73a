"""Structured Streaming jobs.

``run_*`` functions run a job on a given stream and resume from its ``state`` directory. Functions
that take ``(spark, data_dir)`` replay recorded tables through the same job and return its output.
"""

"""Structured Streaming jobs.

Each job takes ``(spark, data_dir, out, feed)``. It processes new files from ``feed``, updates its
tables in ``out`` after every micro-batch, and returns the current result. If no feed is given, it
replays the stored table. A job can be stopped at any time and resumed with the same ``out``.
``sql/`` contains the reference queries that the tests use to verify each job's final result.
"""

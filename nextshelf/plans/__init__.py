"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out``, the output folder, which defaults to a new folder under ``spark.checkpoint.dir``.
``sql/`` contains the reference SQL queries that the tests compare job results against.
"""

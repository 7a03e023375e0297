"""Batch jobs. Each takes ``(spark, data_dir)`` and optional settings, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``x_sql`` module is a DuckDB SQL reference implementation of module ``x``,
which the tests compare results against.
"""

"""Batch jobs and reports, grouped by domain.

Functions that take DataFrames contain the transformation logic. Functions that take
``(spark, data_dir)`` are entry points that run it on a directory of input tables. A ``.sql`` file
next to a module is an independent reference implementation in DuckDB SQL.
"""

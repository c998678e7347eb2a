"""Predefined queries that run each job and report on a directory of Parquet datasets.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The directory contains one
``<name>.parquet`` per dataset in ``eventkeep.schemas`` and is treated as read-only: a job that
modifies a table runs on a copy in a scratch directory, and its query returns the stored result.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""

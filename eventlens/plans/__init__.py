"""Batch jobs over the source tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write their result also take an
``output`` directory, which defaults to a new one in the cluster's shared storage. The ``*_sql``
modules define equivalent DuckDB queries, which the tests use as reference implementations.
"""

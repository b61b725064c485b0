"""Batch jobs, one package per domain.

A job is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is a directory of
``NAME.parquet`` tables or a workspace. Jobs that persist data also take a ``workspace`` to write to.
"""

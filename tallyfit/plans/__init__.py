"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains the tables defined in ``tallyfit.sources.tables``. Queries that write
data also take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
The ``_sql`` modules contain equivalent DuckDB queries that the tests use as a reference.
"""

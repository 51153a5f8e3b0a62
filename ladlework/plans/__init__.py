"""Batch jobs, with one package per domain.

Each package exports its jobs as functions of `(spark, data_dir)`. Its modules also define the
DataFrame transformations those jobs are built from, and `sql.py` holds equivalent DuckDB SQL
queries that the tests use as a reference.
"""

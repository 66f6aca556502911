"""Spark jobs, organized by domain.

A job takes a session and the directory of input dumps, `(spark, input_dir, ...)`, and returns its
result. Jobs that write output also take an output directory, defaulting to scratch space. The
transformations that make up a job take and return DataFrames and can be used independently.

Each domain's `sql_spec` module provides a reference implementation in DuckDB SQL for the tests.
"""

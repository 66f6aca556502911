"""Helpers for comparing Spark results with DuckDB, ignoring row order."""

import duckdb
import pytest

from leadmill.sources.schemas import DUMP_SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(input_dir, sql):
    """Run a DuckDB query over the dumps and return its Spark-style dtypes and sorted rows."""
    with duckdb.connect() as connection:
        for name in DUMP_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        columns = [
            (name, SPARK_TYPES.get(str(dtype)))
            for name, dtype, *_ in cursor.description
        ]
        return columns, sort_rows(cursor.fetchall())


def query_rows(input_dir, sql):
    """Run a DuckDB query over the dumps and return its sorted rows."""
    return run_sql(input_dir, sql)[1]


def rows_of(frame, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sort_rows((frame.select(*columns) if columns else frame).collect())


def sort_rows(rows):
    """Return rows as sorted tuples, nulls first. Floats are compared last, as rounding may differ."""

    def sort_key(row):
        exact_key = [
            (0,) if v is None else (1,) if isinstance(v, float) else (1, v) for v in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that two lists of sorted rows are equal within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, 1e-9) if isinstance(v, float) else v for v in expected_row
        )


def assert_matches_sql(frame, input_dir, sql):
    """Assert that a DataFrame's dtypes and rows match a DuckDB query, and return the rows."""
    columns, expected = run_sql(input_dir, sql)
    assert frame.dtypes == columns
    assert_same_rows(rows_of(frame), expected)
    return expected


def get_physical_plan(frame):
    """Return a DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()

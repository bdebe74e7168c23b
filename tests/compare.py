"""Helpers for comparing results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from vitalake.definitions import load_sql_definitions

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def run_sql(tables_dir, sql):
    """Run DuckDB SQL on the Parquet tables in `tables_dir` and return the schema and rows."""
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, tables_dir, sql):
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    expected_dtypes, expected_rows = run_sql(tables_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal, ignoring order and comparing floats within `tolerance`."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def read_table_records(tables_dir, table_name):
    """Read an input table as a list of dictionaries without using Spark."""
    return pq.read_table(Path(tables_dir) / f"{table_name}.parquet").to_pylist()


def select(tables_dir, sql):
    """Return the rows of a DuckDB query, expanding `{name}` to the library's SQL definition."""
    subqueries = {
        name: f"(\n{query})" for name, query in load_sql_definitions().items()
    }
    return run_sql(tables_dir, sql.format_map(subqueries))[1]


def get_file_mtimes(folder):
    """Return the modification time of each file under `folder`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _row_sort_key(row):
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right

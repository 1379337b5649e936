"""Helpers for comparing query results regardless of row order."""

import math

import duckdb
from pyspark.sql import DataFrame

from crawlsight.plain_sql import plain_sql

TABLES = "log_lines trial_lines log_records repo_catalog catalog_lines lookup_requests".split()

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    conn = duckdb.connect()
    for table in TABLES:
        conn.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return conn.execute(statement)


def select_from(
    query_name: str, columns: str, data_dir: str, where: str = "true"
) -> list[tuple]:
    """Select ``columns`` from the result of a packaged SQL query, filtered by ``where``."""
    return run_sql(
        f"SELECT {columns} FROM ({plain_sql(query_name)}) WHERE {where}", data_dir
    ).fetchall()


def collect_sorted_rows(result: DataFrame | list) -> list[tuple]:
    """Return the rows as a sorted list of tuples."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_equals_sql(actual_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of a SQL statement."""
    expected = run_sql(statement, data_dir)
    expected_dtypes = [
        (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in expected.description
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"found {actual_df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(actual_df, expected.fetchall())


def _sort_key(row: tuple) -> list:
    exact_values = [None if isinstance(value, float) else value for value in row]
    return [(value is None, value) for value in exact_values]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted

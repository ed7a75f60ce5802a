"""Helpers for comparing a job's result with an equivalent SQL query run in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
    return connection


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that column names, types and rows match, ignoring order. Doubles use a tolerance."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(statement)
        sql_types = [str(data_type).lower() for data_type in relation.types]
        sql_columns = relation.columns
        sql_rows = relation.fetchall()
    assert dict(result_df.dtypes) == {
        n: SPARK_TYPE_NAMES.get(t, t) for n, t in zip(sql_columns, sql_types)
    }

    column_indices = [sql_columns.index(name) for name in result_df.columns]
    expected = sorted(
        (tuple(row[i] for i in column_indices) for row in sql_rows),
        key=_non_float_sort_key,
    )
    actual = sorted(map(tuple, result_df.collect()), key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row} in {data_dir}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows != {len(expected)} in {data_dir}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

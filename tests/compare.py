"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook import sqlspec


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference query ``name`` in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(sqlspec.build_query(name)).to_arrow_table()


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        return (False, [*map(_sort_key, value.values())])
    return (value is None, value)


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as sorted tuples. Collecting via Arrow avoids local time zone conversion."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    column_order = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == "double"
    )
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-7)
    return left == right


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def collect_columns(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples."""
    return to_sorted_tuples(df.select(*columns))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()

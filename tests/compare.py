"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamps as naive UTC datetimes."""
    table = _to_arrow_table(result)
    columns = (
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, tolerating floating-point summation error."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
        actual_rows[-1:],
        expected_rows[-1:],
    )


def assert_matches_sql(
    result: DataFrame | pa.Table,
    sql: str,
    data_dir: Path | str,
    ignored_columns: tuple[str, ...] = (),
) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query.

    ``ignored_columns`` lists the columns of ``result`` that the query does not produce.
    """
    actual = _to_arrow_table(result).drop_columns(list(ignored_columns))
    expected = run_duckdb_query(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert_rows_equal(actual, collect_sorted_rows(expected))


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-7)
    return left == right


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [round(value, 5) for value in row if isinstance(value, float)]
    return exact, [value is None for value in row], rounded

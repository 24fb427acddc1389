"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(sql: str, data_dir: str | Path) -> pa.Table:
    """Register each Parquet table in ``data_dir`` as a view of the same name and run the query."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_table(result_df.toArrow(), run_duckdb(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a tolerance for floats."""
    assert actual.column_names == expected.column_names
    assert [_format_field(field) for field in actual.schema] == [
        _format_field(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        _sorted_rows(actual), _sorted_rows(expected.cast(_nullable_schema(actual)))
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def _format_field(field: pa.Field) -> str:
    if pa.types.is_list(field.type):
        return f"{field.name}: list of {field.type.value_type}"
    if pa.types.is_timestamp(field.type):
        return f"{field.name}: {'instant' if field.type.tz else 'local time'}"
    return f"{field.name}: {field.type}"


def _nullable_schema(table: pa.Table) -> pa.Schema:
    return pa.schema(field.with_nullable(True) for field in table.schema)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

"""Compare Spark results with reference SQL queries run in DuckDB."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(source)).create_view(path.stem)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows, handling nulls and ignoring small floating-point differences."""

    def sort_key(row: tuple) -> list[tuple]:
        values = (float(f"{v:.9g}") if isinstance(v, float) else v for v in row)
        return [
            (v is not None, repr(v) if isinstance(v, list | tuple) else v)
            for v in values
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the query result, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        expected_types = [
            _to_spark_type(str(duckdb_type)) for duckdb_type in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types, strict=True))
        expected = sort_rows(relation.fetchall())
    actual = collect_sorted_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(_approx(value) for value in expected_row)
    return len(actual)


def _approx(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return SPARK_TYPES.get(duckdb_type, duckdb_type.lower())

"""Helpers for comparing Spark results with equivalent DuckDB SQL queries."""

import math
import sys
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tradelens.queries import all_queries
from tradelens.sources import schema

SOURCE_TABLES = [
    table for table in schema.STAR_SCHEMA + schema.FEEDS if table is not schema.DIM_DATE
]

QUERIES = all_queries()
ORACLE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def run_sql_with_schema(
    statement: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its (column, type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(name := str(dtype).lower(), name) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    columns, rows = run_sql_with_schema(statement, data_dir)
    return [name for name, _ in columns], rows


def _sort_key(row: tuple) -> list[str]:
    """Build a sort key that excludes doubles, so floating-point error cannot change which rows are compared."""
    exact_values = [value for value in row if not isinstance(value, float)]
    return [
        f"{Decimal(value):.8f}" if isinstance(value, int | Decimal) else str(value)
        for value in exact_values
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and isinstance(left, float) == isinstance(right, float)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order: doubles to nine significant digits, all other values exactly."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(
        sorted(map(tuple, actual), key=_sort_key),
        sorted(map(tuple, expected), key=_sort_key),
    ):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} instead of {want}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    columns, expected = run_sql_with_schema(statement, data_dir)
    assert result.dtypes == columns
    assert_same_rows(result.collect(), expected)

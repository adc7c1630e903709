"""Helpers for comparing DataFrames with expected rows and DuckDB results."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the snapshot tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _normalise_value(value: Any) -> Any:
    if isinstance(value, dict):
        return _normalise_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalise_value, value))
    return value.isoformat() if isinstance(value, datetime) else value


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as sorted tuples, rounding floats in the sort key to ignore precision noise."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    rows = map(_normalise_value, result)
    return sorted(
        rows, key=lambda row: [f"{v:.6g}" if type(v) is float else repr(v) for v in row]
    )


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | pa.Table | Iterable[Sequence],
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match a DuckDB query over the same tables."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        actual_table = actual.toArrow()
        assert (
            actual.columns == expected.columns
        ), f"{actual.columns} != {expected.columns}"
        actual_types = connection.from_arrow(actual_table).types
        assert actual_types == expected.types, f"{actual_types} != {expected.types}"
        assert_rows_equal(actual_table, expected.to_arrow_table())


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the snapshot tables and return the sorted rows."""
    with connect(data_dir) as connection:
        return collect_sorted_rows(connection.sql(sql).to_arrow_table())


def read_json_lines(directory: Path) -> list[dict]:
    """Parse all JSON Lines part files under a directory without using Spark."""
    texts = [
        part.read_text(encoding="utf-8") for part in sorted(directory.rglob("part-*"))
    ]
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def is_one_edit_apart(a: str, b: str) -> bool:
    """Return whether the Levenshtein distance between two strings is exactly one."""
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) + 1 == len(longer):
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1

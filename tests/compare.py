"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def rows_of(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def run_sql(folder: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> tuple:
    float_values = [value for value in row if isinstance(value, float)]
    exact_keys = [
        (value is not None, value) if not isinstance(value, float) else (True, 0)
        for value in row
    ]
    return exact_keys, [
        (math.isnan(value), 0.0 if math.isnan(value) else float(f"{value:.9g}"))
        for value in float_values
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def wait_until(condition: Callable[[], object], timeout_seconds: float = 60) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(rows_of(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

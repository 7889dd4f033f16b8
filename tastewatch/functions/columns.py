"""Helpers for naming and building columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named_column(name: str) -> Column:
    """Reference a top-level column, escaping any dots or backticks in its name."""
    return F.col("`" + name.replace("`", "``") + "`")


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so it is evaluated only once per row.

    The optimizer inlines an ordinary column's expression into every filter that references it, which multiplies
    the cost of parsing and can make the generated code too large to compile. Generator output is not inlined.
    """
    return F.explode(F.array(value))


def long_array(numbers: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal. Unlike ``F.lit``, this takes one JVM call regardless of length."""
    return F.expr(f"array({', '.join(str(int(number)) for number in numbers)})").cast(
        "array<bigint>"
    )


def aggregate_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in ``agg_structs`` in a single pass, even if ``df`` is empty."""
    return df.agg(F.array(*agg_structs).alias("results")).select(F.inline("results"))

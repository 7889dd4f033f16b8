"""Strict number parsing and small numeric helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastewatch.functions.columns import as_column

# Spark's own casts are more lenient: they also accept 'NaN', '1d', hexadecimal and tab-padded text.
# The possessive quantifiers keep matching linear on long runs of digits.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"

# One mandatory decimal place and enough optional ones for the smallest double.
PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, null for null. Supports Parquet filter pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), as_column(value))


def parse_decimal(text: Column | str) -> Column:
    """Parse an ASCII decimal (optional sign, point, exponent and padding) as a finite double, or return null."""
    text = as_column(text)
    parsed = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # Modulo infinity preserves finite values and turns an overflow into NaN, without parsing twice.
    return F.nanvl(parsed % math.inf, F.lit(None))


def parse_int32(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer. Return null on invalid input or overflow."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def plain_decimal(value: Column | str) -> Column:
    """Format a double as the shortest string with at least one decimal place and no exponent."""
    return F.call_function(
        "format_number", as_column(value), F.lit(PLAIN_DECIMAL_FORMAT)
    )


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def power_of_two_floor(count: Column | str) -> Column:
    """Return the largest power of two not exceeding ``count``, or 0 for zero and null."""
    count = as_column(count)
    power = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(count)) - 1
    )
    return F.when(count > 0, power).otherwise(0)

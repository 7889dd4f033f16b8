"""UTC calendar arithmetic on timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastewatch.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def epoch_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), period_seconds * MICROS_PER_SECOND)


def epoch_second(timestamp: Column | str) -> Column:
    """Return seconds since the epoch, rounded towards negative infinity."""
    return F.unix_seconds(timestamp)


def minute_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(epoch_period(timestamp, 60) * 60)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(epoch_period(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Format the UTC month as ``yyyy-MM``."""
    return F.substring_index(utc_date(timestamp).cast("string"), "-", 2)


def time_of_day(epoch_seconds: Column | str) -> Column:
    """Format epoch seconds as ``HH:mm:ss``."""
    fields = (
        F.pmod(floor_div(epoch_seconds, unit), F.lit(modulus))
        for unit, modulus in ((3600, 24), (60, 60), (1, 60))
    )
    return F.concat_ws(":", *(F.lpad(field.cast("string"), 2, "0") for field in fields))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)

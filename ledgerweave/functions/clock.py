"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def period_number(timestamp_col: str, seconds: int) -> Column:
    """Return the number of periods of the given length since the Unix epoch, rounded down."""
    micros = F.unix_micros(timestamp_col)
    period_micros = F.lit(seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_day(timestamp_col: str) -> Column:
    return F.date_from_unix_date(period_number(timestamp_col, DAY_SECONDS).cast("int"))


def utc_week_start(timestamp_col: str) -> Column:
    return F.date_sub(utc_day(timestamp_col), F.weekday(utc_day(timestamp_col)))


def utc_hour_start(timestamp_col: str) -> Column:
    return F.timestamp_seconds(
        period_number(timestamp_col, HOUR_SECONDS) * HOUR_SECONDS
    )


def seconds_between(start: str | Column, end: str | Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND

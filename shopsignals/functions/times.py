"""Date and time helpers for ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    trunc,
    unix_date,
    when,
)

MICROS_PER_SECOND = 1_000_000

_LOG_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
_FRACTIONAL_LOG_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?)?\z"
)


def to_day(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(column).cast("date")


def to_epoch_day(column: Column) -> Column:
    """Convert a date or timestamp to days since 1970-01-01."""
    return unix_date(column.cast("date"))


def to_week_start(column: str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_day(column), "week")


def is_date_in(column: str, dates: Iterable[dt.date]) -> Column:
    """Check whether a date column matches one of ``dates``. Supports predicate pushdown."""
    # Use SQL literals: PySpark can't convert dates before year 1000, which unset clocks can produce.
    return col(column).isin([expr(f"DATE '{day.isoformat()}'") for day in dates])


def activity_date() -> Column:
    """Return a log row's event date, falling back to ``load_date`` if ``event_time`` is null."""
    return coalesce(to_day("event_time"), col("load_date"))


def to_epoch_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00, with no time zone conversion."""
    elapsed = col(column) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def to_time_bucket(column: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    elapsed = col(column) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return call_function("div", elapsed.cast("bigint"), lit(bucket_seconds))


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds elapsed from ``start`` to a later ``end``."""
    return (col(end) - col(start)).cast("bigint")


def parse_log_time(text: Column, fractions: bool = False) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``; return null for anything else.

    With ``fractions``, also accept fractional seconds and a ``T`` separator.
    """
    matches_format = text.rlike(
        _FRACTIONAL_LOG_TIME_PATTERN if fractions else _LOG_TIME_PATTERN
    )
    return when(matches_format, text.try_cast("timestamp_ntz"))

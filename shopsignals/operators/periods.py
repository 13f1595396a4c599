"""Date helpers for the event log: distinct dates, the latest load date, and the holdout period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from shopsignals.functions.times import to_epoch_day

HOLDOUT_DAYS = 14


def collect_distinct_dates(df: DataFrame, column: str) -> list[dt.date]:
    """Collect a column's sorted distinct dates. Size is bounded by date range, not row count."""
    return sorted(row[column] for row in df.select(column).distinct().collect())


def get_first_day_number(df: DataFrame, timestamp: Column) -> int | None:
    """Return the epoch day of the earliest ``timestamp``, or None if there is none."""
    return df.agg(to_epoch_day(F.min(timestamp))).first()[0]


def get_latest_load_date(events: DataFrame) -> Column:
    """Return the latest ``load_date`` as a literal for predicate pushdown; null for empty input."""
    return lit(events.agg(F.max("load_date").cast("string")).first()[0]).cast("date")


def is_held_out(events: DataFrame, days: int = HOLDOUT_DAYS) -> Column:
    """Return a predicate matching rows loaded in the last ``days`` days of the event log."""
    return col("load_date") > date_sub(get_latest_load_date(events), days)

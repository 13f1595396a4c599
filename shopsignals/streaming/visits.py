"""Streaming sessionization: group each user's events into visits, ignoring session IDs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.events import counts_by_type, is_shopping_event, not_null
from shopsignals.functions.numbers import sums
from shopsignals.functions.times import to_time_bucket
from shopsignals.operators.periods import get_first_day_number
from shopsignals.plans.joins import union_by_name
from shopsignals.plans.scratch import materialize
from shopsignals.sources.store import Draft, Table
from shopsignals.streaming import runner

VISITS = Table(
    "visits",
    "user_id string, started_at timestamp_ntz, ended_at timestamp_ntz, views bigint, "
    "carts bigint, purchases bigint",
    day_by="ended_at",
)


def start(
    log: DataFrame, output: str, every: str | None = None, idle_minutes: int = 30
) -> StreamingQuery:
    """Maintain a table of visits, split on inactivity gaps longer than ``idle_minutes``.

    A late event may extend a visit or merge two visits. Spark's session windows would sort all of
    a shared account's events in one task. Instead, events are pre-aggregated into time buckets too
    short to contain a gap, leaving at most one row per user and bucket. Each batch reads only its
    own users' visits, and skips those that ended well before its earliest event.
    """
    idle_timeout = dt.timedelta(minutes=idle_minutes)

    def merge(batch: DataFrame, txn: Draft) -> None:
        time_buckets = batch.groupBy(
            "user_id", to_time_bucket("event_time", idle_minutes * 60).alias("slot")
        )
        partial_visits = materialize(
            time_buckets.agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("ended_at"),
                *counts_by_type(),
            )
        )

        def merge_visits(existing: DataFrame) -> DataFrame:
            visits = _assign_visit_ids(
                union_by_name(partial_visits, existing), idle_timeout
            ).groupBy("user_id", "visit")
            return visits.agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *sums("views", "carts", "purchases"),
            )

        start_day = get_first_day_number(
            partial_visits, col("started_at") - lit(idle_timeout)
        )
        txn.update(VISITS, partial_visits.select("user_id"), merge_visits, start_day)

    events = log.filter(is_shopping_event() & not_null("user_id", "event_time"))
    return runner.start(
        events.select("user_id", "event_type", "event_time"), output, merge, every
    )


def _assign_visit_ids(intervals: DataFrame, idle_timeout: dt.timedelta) -> DataFrame:
    """Add a per-user ``visit`` ID that increments after each gap longer than ``idle_timeout``."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "after_pause", col("started_at") > prev_max_end + lit(idle_timeout)
    )
    return flagged.withColumn("visit", count_if("after_pause").over(user_window))

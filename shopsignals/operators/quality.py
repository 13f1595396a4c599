"""Data quality checks and cleaning steps for the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from shopsignals.functions.events import (
    VIEW,
    is_event,
    is_shopping_event,
    not_empty,
    not_null,
)
from shopsignals.functions.times import (
    MICROS_PER_SECOND,
    to_day,
    to_epoch_micros,
    to_time_bucket,
)
from shopsignals.plans.joins import lookup
from shopsignals.plans.ordered import as_of_join
from shopsignals.plans.scratch import materialize
from shopsignals.plans.sizing import aggregate_in_small_tasks
from shopsignals.schemas import EVENT_COLUMNS


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ``load_date`` for each."""
    return aggregate_in_small_tasks(
        events, EVENT_COLUMNS, F.min("load_date").alias("load_date")
    )


def build_quality_report(events: DataFrame) -> DataFrame:
    """Count total, incomplete, unknown-type, late, early and duplicate rows per ``load_date``.

    Among identical events, one row in the earliest load is the original; the rest are duplicates.
    """
    issue_conditions = {
        "no_session": ~not_empty("session_id"),
        "no_user": ~not_empty("user_id"),
        "no_product": ~not_empty("product_id"),
        "unknown_type": col("event_type").isNull() | ~is_shopping_event(),
        "no_time": col("event_time").isNull(),
        "late_rows": to_day("event_time") < col("load_date"),
        "early_rows": to_day("event_time") > col("load_date"),
    }
    load_stats = events.groupBy("load_date").agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    distinct_counts = (
        deduplicate_events(events)
        .groupBy("load_date")
        .agg(count("*").alias("originals"))
    )
    duplicate_count = col("row_count") - coalesce("originals", lit(0))
    return load_stats.join(distinct_counts, "load_date", "left").select(
        *load_stats.columns, duplicate_count.alias("repeated_rows")
    )


def backfill_user_ids(events: DataFrame) -> DataFrame:
    """Return the rows with a null ``user_id``, adding a ``filled_user_id`` inferred from the session.

    Uses the user last seen at or before the row, falling back to the session's first user. Ties on
    timestamp go to the smallest id. Only sessions with multiple users are ambiguous, so only those
    are sorted by time.
    """
    session_time_keys = ["session_id", "event_time"]
    identified_events = events.filter(not_null("user_id", *session_time_keys))
    session_users = (
        identified_events.select("session_id", "user_id")
        .distinct()
        .groupBy("session_id")
        .agg(count("*").alias("users"), F.min("user_id").alias("only_user"))
    )
    columns = ["session_id", "product_id", "event_type", "event_time"]
    anonymous_events = events.filter(col("user_id").isNull()).select(*columns)
    anonymous_events = materialize(
        lookup(anonymous_events, session_users, ["session_id"], "left")
    )

    ambiguous_events = anonymous_events.filter(
        (col("users") > 1) & not_null("event_time")
    )
    nearest_users = _add_nearest_user(
        ambiguous_events.select(*session_time_keys).distinct(), identified_events
    )
    is_unambiguous = (col("users") == 1) & not_null("event_time")
    filled_user_id = when(is_unambiguous, col("only_user")).otherwise(
        col("nearest_user")
    )
    return lookup(anonymous_events, nearest_users, session_time_keys, "left").select(
        *columns, filled_user_id.alias("filled_user_id")
    )


def crawler_sessions(
    events: DataFrame, window_seconds: int = 60, min_peak_views: int = 20
) -> DataFrame:
    """Return sessions with at least ``min_peak_views`` distinct views within ``window_seconds``.

    Time is bucketed by the window length, so a window spans at most two adjacent buckets. One of
    them holds at least half of its views, so a simple count rules out most sessions. For the rest,
    each window partition covers only two buckets, regardless of session length.
    """
    views = events.filter(
        is_event(VIEW) & not_null("session_id", "product_id", "event_time")
    )
    time_bucket = to_time_bucket("event_time", window_seconds)
    candidate_buckets = (
        views.groupBy("session_id", time_bucket)
        .count()
        .filter(col("count") * 2 >= min_peak_views)
    )
    candidate_sessions = materialize(candidate_buckets.select("session_id").distinct())
    views_per_timestamp = (
        lookup(views, candidate_sessions, ["session_id"], "left_semi")
        .groupBy("session_id", "event_time")
        .agg(count_distinct("product_id").alias("views"))
    )
    bucketed_views = views_per_timestamp.select(
        "*",
        to_epoch_micros("event_time").alias("micros"),
        time_bucket.alias("own_slot"),
        explode(array(time_bucket, time_bucket - 1)).alias("slot"),
    )
    window_spec = (
        Window.partitionBy("session_id", "slot")
        .orderBy("micros")
        .rangeBetween(Window.unboundedPreceding, window_seconds * MICROS_PER_SECOND - 1)
    )
    # Two running sums take linear time, whereas a sliding frame is recomputed for every row.
    prior_views = F.sum("views").over(
        window_spec.rangeBetween(Window.unboundedPreceding, 0)
    ) - col("views")
    window_counts = bucketed_views.withColumn(
        "in_span", F.sum("views").over(window_spec) - prior_views
    ).filter(col("slot") == col("own_slot"))
    peak = F.min(struct((-col("in_span")).alias("descending"), "event_time"))
    session_stats = window_counts.groupBy("session_id").agg(
        F.sum("views").alias("views"),
        F.max("in_span").alias("peak_views"),
        peak["event_time"].alias("peak_start"),
    )
    return session_stats.filter(col("peak_views") >= min_peak_views)


def remove_crawlers_and_duplicates(events: DataFrame) -> DataFrame:
    """Drop crawler sessions and deduplicate the remaining events."""
    crawlers = materialize(crawler_sessions(events).select("session_id"))
    return (
        lookup(events, crawlers, ["session_id"], "left_anti")
        .select(*EVENT_COLUMNS)
        .distinct()
    )


def _add_nearest_user(
    session_times: DataFrame, identified_events: DataFrame
) -> DataFrame:
    """Add ``nearest_user`` from ``identified_events`` to each ``session_id`` and ``event_time``."""
    user_timeline = materialize(
        lookup(
            identified_events,
            session_times.select("session_id").distinct(),
            ["session_id"],
            "left_semi",
        )
        .groupBy("session_id", col("event_time").alias("seen_at"))
        .agg(F.min("user_id").alias("user_id"))
    )
    first_seen = user_timeline.groupBy("session_id").agg(
        F.min(struct("seen_at", "user_id")).alias("first")
    )
    matched = as_of_join(
        session_times,
        user_timeline,
        ["session_id"],
        ("event_time", "seen_at"),
        inclusive=True,
    )
    return lookup(matched, first_seen, ["session_id"]).select(
        *session_times.columns,
        coalesce("match.user_id", "first.user_id").alias("nearest_user"),
    )

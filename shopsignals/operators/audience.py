"""Audience segmentation for marketing: engagement bands, weekly cohorts and households."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    unix_date,
    when,
)

from shopsignals.functions.events import (
    PURCHASE,
    is_event,
    is_shopping_event,
    not_empty,
    not_null,
)
from shopsignals.functions.times import activity_date, to_week_start
from shopsignals.operators.affinity import get_weighted_events
from shopsignals.operators.periods import get_latest_load_date
from shopsignals.plans.components import connected_components
from shopsignals.plans.joins import lookup
from shopsignals.plans.scratch import materialize

# Accounts used by many people, which therefore must not link users together.
SHARED_ACCOUNTS = ("guest",)


def is_personal_account(shared_accounts: Sequence[str] = SHARED_ACCOUNTS) -> Column:
    """Return whether ``user_id`` is non-empty and not a shared account."""
    return not_empty("user_id") & ~col("user_id").isin(*shared_accounts)


def assign_engagement_bands(log: DataFrame, num_bands: int = 5) -> DataFrame:
    """Assign users to quantile bands by recency, session count and total score. Ties share a band.

    Exact boundaries are computed from a histogram of each metric, which avoids sorting the users.
    The histograms are small: n events allow only about sqrt(10 n) distinct scores or session counts.
    """
    users = materialize(
        get_weighted_events(log)
        .groupBy("user_id")
        .agg(
            F.max(activity_date()).alias("last_active"),
            count_distinct("session_id").alias("sessions"),
            F.sum("weight").alias("score"),
        )
    )
    metrics = {
        "recency_band": unix_date("last_active").cast("bigint"),
        "frequency_band": col("sessions"),
        "score_band": col("score"),
    }
    histogram = (
        users.withColumns(metrics)
        .unpivot([], list(metrics), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    metric_window = Window.partitionBy("measure")
    cumulative_counts = histogram.withColumns(
        {
            "below": F.sum("count").over(metric_window.orderBy("value")) - col("count"),
            "users": F.sum("count").over(metric_window),
        }
    )
    boundaries = (
        cumulative_counts.groupBy(
            "measure", expr(f"1 + {num_bands} * below div users").alias("band")
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    band_cols = {name: lit(1) for name in metrics}
    for name, band, lower_bound in sorted(boundaries):
        band_cols[name] = when(metrics[name] >= lower_bound, band).otherwise(
            band_cols[name]
        )
    return users.withColumns(band_cols)


def cohort_retention(log: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention, with cohorts by first active week."""
    first_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks = _get_active_weeks(log).withColumn("cohort_week", first_week)
    offset = (datediff("week", "cohort_week") / 7).cast("int")
    cohorts = weeks.groupBy("cohort_week", offset.alias("week_offset")).agg(
        count("*").alias("active_users"), count_if("bought").alias("buyers")
    )
    # All members are active in their first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_users",
        "buyers",
        (col("active_users") / cohort_size).alias("retention"),
    )


def weekly_user_flow(log: DataFrame) -> DataFrame:
    """Count each week's active users by status, and the previous week's users who lapsed.

    An active user is ``new``, ``retained`` from the previous week, or ``returned`` after a gap.
    Weeks after the latest load date are excluded. ``lapsed_users`` is null until the week's last
    day is loaded, since those users may still become active.
    """
    user_window = Window.partitionBy("user_id").orderBy("week")
    weeks = _get_active_weeks(log).select(
        "week",
        datediff("week", lag("week").over(user_window)).alias("days_since"),
        datediff(lead("week").over(user_window), "week").alias("days_until"),
    )
    active_status = (
        when(col("days_since").isNull(), "new")
        .when(col("days_since") == 7, "retained")
        .otherwise("returned")
    )
    lapsed_status = when(~col("days_until").eqNullSafe(7), "lapsed")
    status_by_week = create_map(
        "week", active_status, date_add("week", 7), lapsed_status
    )
    statuses = ("new", "retained", "returned", "lapsed")
    latest_load_date = get_latest_load_date(log)
    weekly_counts = (
        weeks.select(explode(status_by_week).alias("week_start", "move"))
        .filter(col("week_start") <= latest_load_date)
        .filter(not_null("move"))
        .groupBy("week_start")
        .agg(
            *(
                count_if(col("move") == status).alias(f"{status}_users")
                for status in statuses
            )
        )
    )
    is_week_complete = date_add("week_start", 6) <= latest_load_date
    return weekly_counts.withColumn(
        "lapsed_users", when(is_week_complete, col("lapsed_users"))
    )


def assign_households(
    log: DataFrame, shared_accounts: Sequence[str] = SHARED_ACCOUNTS
) -> DataFrame:
    """Assign each user to a household: a connected component of users linked by shared sessions.

    Each user in a session is linked to the session's minimum user id, which connects them all with
    one edge per user instead of one per pair.
    """
    is_linkable = not_empty("session_id") & is_personal_account(shared_accounts)
    session_users = materialize(
        log.filter(is_linkable).select("session_id", "user_id").distinct()
    )
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("first"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = (
        lookup(session_users, shared_sessions, ["session_id"])
        .select("first", col("user_id").alias("second"))
        .filter(col("first") != col("second"))
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    users = session_users.select("user_id").distinct()
    return users.join(components, "user_id", "left").select(
        "user_id",
        coalesce("component", "user_id").alias("household_id"),
        coalesce("size", lit(1)).alias("household_size"),
    )


def _get_active_weeks(log: DataFrame) -> DataFrame:
    """Return one row per user and active ``week``, bounding per-user windows by the week count."""
    return (
        log.filter(is_shopping_event() & not_null("user_id", "event_time"))
        .groupBy("user_id", to_week_start("event_time").alias("week"))
        .agg(bool_or(is_event(PURCHASE)).alias("bought"))
    )

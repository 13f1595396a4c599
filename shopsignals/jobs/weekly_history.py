"""Weekly job that records history so marketing can track the campaign and audit past decisions.

Each run reads only new deliveries. It maintains scores, purchase sessions and cart periods as
state, and updates only the affected users, starting from the earliest affected week. Tables are
partitioned by the week in which a row became final, so completed weeks are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, explode, lit, unix_date

from shopsignals.functions.events import CART, PURCHASE, is_event
from shopsignals.functions.times import to_week_start
from shopsignals.jobs.cart_campaign import TARGET_SCHEMA
from shopsignals.jobs.incremental import merge_deliveries
from shopsignals.operators import history
from shopsignals.operators.affinity import USER_PRODUCT
from shopsignals.plans.actions import run_concurrently
from shopsignals.plans.joins import union_by_name
from shopsignals.plans.scratch import materialize
from shopsignals.reporting import JobError, Report
from shopsignals.sources.store import Draft, Store, Table

PROFILE_HISTORY = Table(
    "profile_history",
    "user_id string, valid_from date, valid_to date, products array<string>",
    day_by="valid_to",
)
CAMPAIGN_CHANGES = Table(
    "campaign_changes",
    "week_start date, user_id string, product_id string, change string, old_flag string, "
    "new_flag string",
    day_by="week_start",
)
CURRENT_CAMPAIGN = Table("current_campaign", TARGET_SCHEMA, bucket_by="user_id")

_SCORES = Table(
    "history_scores",
    "user_id string, product_id string, score bigint",
    bucket_by="user_id",
)
_PURCHASE_SESSIONS = Table(
    "paid_sessions", "session_id string, closed date", bucket_by="session_id"
)
_CART_PERIODS = Table(
    "cart_periods",
    "session_id string, user_id string, product_id string, opened date, closed date",
    day_by="closed",
)


def run(log: DataFrame, output: Store, batches: int = 2) -> Report:
    """Update the profile history, campaign changes and current campaign tables.

    A partially loaded week is revised when the rest arrives, and reruns are idempotent. A delivery
    dated before the latest processed week raises ``JobError``.
    """
    return merge_deliveries(log, output, add_weeks, batches)


def add_weeks(batch: DataFrame, draft: Draft) -> None:
    """Merge one or more weeks of deliveries."""
    weeks = batch.select(to_week_start("load_date").alias("week"))
    since, latest_week = weeks.agg(
        *(unix_date(agg_fn("week")) for agg_fn in (F.min, F.max))
    ).first()
    if since < draft.notes.get("latest_week", since):
        raise JobError("a delivery is dated before the last week of the history")
    draft.notes["latest_week"] = latest_week

    scored_users, cart_users = run_concurrently(
        draft.spark,
        lambda: _add_profile_versions(batch, draft, since),
        lambda: _add_cart_periods(batch, draft, since),
    )
    affected_users = materialize(union_by_name(scored_users, cart_users).distinct())

    # Periods that ended before ``since`` aren't read, so changes are complete only from that week.
    periods = (
        draft.read(table, affected_users, since)
        for table in (_CART_PERIODS, PROFILE_HISTORY)
    )
    changes = materialize(history.campaign_changes(*periods))
    recent_changes = changes.filter(unix_date("week_start") >= since)
    draft.update(CAMPAIGN_CHANGES, affected_users, lambda _: recent_changes, since)
    draft.update(
        CURRENT_CAMPAIGN, affected_users, lambda _: history.replay_changes(changes)
    )


def _add_profile_versions(batch: DataFrame, draft: Draft, since: int) -> DataFrame:
    """Update the profile versions of users whose scores increased, and return those users."""
    deltas = materialize(history.compute_weekly_score_deltas(batch))
    users = materialize(deltas.select("user_id").distinct())
    first_week = date_from_unix_date(lit(since))

    # Scores only increase, so the only candidates are current top products and those with a delta.
    current_versions = draft.read(PROFILE_HISTORY, users, since).filter(
        col("valid_to").isNull()
    )
    top_products = current_versions.select(
        "user_id", explode("products").alias("product_id")
    )
    existing_scores = materialize(
        draft.read(
            _SCORES, only=union_by_name(deltas.select(*USER_PRODUCT), top_products)
        )
    )

    def rebuild_versions(versions: DataFrame) -> DataFrame:
        prior_versions = versions.filter(col("valid_from") < first_week)
        weekly_top_products = history.compute_weekly_top_products(
            union_by_name(deltas, existing_scores.withColumn("week", first_week))
        )
        return history.build_profile_versions(
            union_by_name(prior_versions, weekly_top_products)
        )

    totals = (
        union_by_name(existing_scores, deltas)
        .groupBy(*USER_PRODUCT)
        .agg(F.sum("score").alias("score"))
    )
    run_concurrently(
        draft.spark,
        lambda: draft.update(PROFILE_HISTORY, users, rebuild_versions, since),
        lambda: draft.update(
            _SCORES, existing_scores.select(*USER_PRODUCT), lambda _: totals
        ),
    )
    return users


def _add_cart_periods(batch: DataFrame, draft: Draft, since: int) -> DataFrame:
    """Open and close cart periods, and return the users with a cart in the batch's sessions."""
    draft.append(_PURCHASE_SESSIONS, history.get_first_purchase_weeks(batch))
    sessions = materialize(
        batch.filter(is_event(CART, PURCHASE)).select("session_id").distinct()
    )
    purchase_sessions = draft.read(_PURCHASE_SESSIONS, only=sessions)
    carts = materialize(
        union_by_name(
            draft.read(_CART_PERIODS, sessions, since), history.get_cart_weeks(batch)
        )
    )
    draft.update(
        _CART_PERIODS,
        sessions,
        lambda _: history.cart_periods(carts, purchase_sessions),
        since,
    )
    return carts.select("user_id")

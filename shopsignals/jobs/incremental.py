"""Tables that are updated incrementally from new deliveries instead of rereading the log.

Each ``add_*`` function merges one batch of log rows within a transaction. It rewrites only the
affected partitions, and shuffles only the stored rows that match the batch's keys.
``merge_deliveries`` batches the log by ``load_date``; streaming micro-batches work as well.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    hll_union_agg,
    least,
    lit,
    zeroifnull,
)

from shopsignals.functions.events import counts_by_type, is_shopping_event, not_null
from shopsignals.functions.numbers import sums
from shopsignals.functions.times import to_day, is_date_in
from shopsignals.jobs.serving import PAIRS
from shopsignals.operators.affinity import USER_PRODUCT, get_weighted_events
from shopsignals.operators.baskets import basket_lines
from shopsignals.operators.estimates import build_daily_user_sketches
from shopsignals.operators.exports import require_unique
from shopsignals.operators.periods import collect_distinct_dates
from shopsignals.plans.joins import union_by_name
from shopsignals.plans.pairs import join_in_tiles
from shopsignals.plans.scratch import materialize
from shopsignals.reporting import Report, report
from shopsignals.sources.store import Draft, Store, Table

MergeFunction = Callable[[DataFrame, Draft], None]

_COUNTS_SCHEMA = "views bigint, carts bigint, purchases bigint"

SCORES = Table(
    "scores",
    "user_id string, product_id string, score bigint, first_load_date date, last_load_date date",
    bucket_by="user_id",
)
BASKET_LINES = Table(
    "basket_lines", "session_id string, product_id string", bucket_by="session_id"
)
USER_DAYS = Table(
    "user_days",
    f"event_date date, category string, user_id string, {_COUNTS_SCHEMA}",
    sort_by=("event_date",),
)
DAILY_FUNNEL = Table(
    "daily_funnel",
    f"event_date date, category string, {_COUNTS_SCHEMA}, users bigint",
    day_by="event_date",
)
USER_SKETCHES = Table(
    "user_sketches",
    "event_type string, event_date date, sketch binary",
    key=("event_type", "event_date"),
    bucket_by="event_date",
)


def merge_deliveries(
    log: DataFrame, store: Store, merge_fn: MergeFunction, batches: int = 3
) -> Report:
    """Merge unprocessed deliveries into ``store``, oldest first, in up to ``batches`` commits.

    Each commit checkpoints its load dates together with its changes, keyed by the name of
    ``merge_fn``. A restart therefore never skips or duplicates a delivery, and several tables can
    share a store.
    """
    checkpoint_key = f"deliveries:{merge_fn.__name__}"
    merged_dates = store.notes.get(checkpoint_key, [])
    is_new = ~is_date_in("load_date", map(dt.date.fromisoformat, merged_dates))
    pending_dates = collect_distinct_dates(log.filter(is_new), "load_date")

    batch_size = max(1, math.ceil(len(pending_dates) / batches))
    for start in range(0, len(pending_dates), batch_size):
        batch_dates = pending_dates[start : start + batch_size]
        merged_dates = [*merged_dates, *(day.isoformat() for day in batch_dates)]
        with store.commit(**{checkpoint_key: merged_dates}) as txn:
            merge_fn(log.filter(is_date_in("load_date", batch_dates)), txn)
    return report(
        merge_fn.__name__,
        new_deliveries=len(pending_dates),
        all_deliveries=len(merged_dates),
    )


def add_scores(batch: DataFrame, draft: Draft) -> None:
    """Add a batch's event weights to the user-product scores."""

    def aggregate_scores(scores: DataFrame) -> DataFrame:
        return scores.groupBy(*USER_PRODUCT).agg(
            F.sum("score").alias("score"),
            F.min("first_load_date").alias("first_load_date"),
            F.max("last_load_date").alias("last_load_date"),
        )

    events = get_weighted_events(batch).select(
        *USER_PRODUCT, "weight", "load_date", "load_date"
    )
    deltas = materialize(aggregate_scores(events.toDF(*SCORES.columns)))
    draft.update(
        SCORES,
        deltas.select(*USER_PRODUCT),
        lambda existing: aggregate_scores(union_by_name(existing, deltas)),
    )


def add_co_purchases(batch: DataFrame, draft: Draft) -> None:
    """Add a batch's purchases to the pair counts.

    Only products that are new to a session generate pairs: one with each existing product in the
    session, and one with each other new product. A session therefore counts once per pair,
    regardless of how its purchases are split across batches.
    """
    batch_lines = materialize(basket_lines(batch))
    existing_lines = draft.read(BASKET_LINES, only=batch_lines.select("session_id"))
    lines = union_by_name(
        batch_lines, existing_lines.withColumn("known", lit(True))
    ).groupBy(*BASKET_LINES.columns)
    lines = materialize(lines.agg((count("known") == 0).alias("is_new")))
    new_lines = draft.append(BASKET_LINES, lines.filter("is_new"))

    pair_cols = ("product_id", "partner")
    deltas = materialize(
        join_in_tiles(new_lines, lines.withColumnRenamed(*pair_cols), ["session_id"])
        .filter(~col("is_new") | (col("product_id") < col("partner")))
        .groupBy(
            least(*pair_cols).alias("item_a"), greatest(*pair_cols).alias("item_b")
        )
        .count()
    )

    def apply_deltas(existing: DataFrame) -> DataFrame:
        updated_counts = {
            name: zeroifnull(name) + col("count")
            for name in ("pair_count", "added_count")
        }
        updated_pairs = materialize(
            deltas.join(existing, list(PAIRS.key), "left").withColumns(updated_counts)
        )
        require_unique(updated_pairs, PAIRS.key)
        return updated_pairs

    draft.update(PAIRS, deltas.select(*PAIRS.key), apply_deltas)


def add_funnel_days(batch: DataFrame, draft: Draft) -> None:
    """Recompute the funnel for a batch's event dates, including those of late-arriving rows.

    Distinct user counts aren't additive, so they are recomputed from stored per-user daily counts.
    Those are written in date order, which lets the scan skip unaffected dates.
    """
    group_cols = ["event_date", "category"]
    events = batch.filter(is_shopping_event() & not_null("event_time"))
    user_days = events.groupBy(
        to_day("event_time").alias("event_date"), "category", "user_id"
    )
    appended = draft.append(USER_DAYS, user_days.agg(*counts_by_type()))

    recomputed = (
        draft.read(USER_DAYS)
        .filter(
            is_date_in("event_date", collect_distinct_dates(appended, "event_date"))
        )
        .groupBy(*group_cols)
        .agg(
            *sums("views", "carts", "purchases"),
            count_distinct("user_id").alias("users"),
        )
    )
    draft.update(
        DAILY_FUNNEL, appended.select("event_date").distinct(), lambda _: recomputed
    )


def add_user_sketches(batch: DataFrame, draft: Draft) -> None:
    """Merge a batch's users into the stored HyperLogLog sketch for each event type and day."""
    batch_sketches = materialize(build_daily_user_sketches(batch))

    def merge_sketches(existing: DataFrame) -> DataFrame:
        grouped = union_by_name(existing, batch_sketches).groupBy(*USER_SKETCHES.key)
        return grouped.agg(hll_union_agg("sketch").alias("sketch"))

    draft.update(
        USER_SKETCHES, batch_sketches.select(*USER_SKETCHES.key), merge_sketches
    )

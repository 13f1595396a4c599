"""Streaming alerts for abandoned carts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.events import PURCHASE, is_event, not_null
from shopsignals.functions.times import to_day, to_epoch_micros
from shopsignals.operators.abandonment import filter_cart_events
from shopsignals.operators.campaign import flag_targets
from shopsignals.operators.periods import get_first_day_number
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.scratch import materialize
from shopsignals.sources.store import Draft, Store, Table
from shopsignals.streaming import runner

_CART_SCHEMA = (
    "session_id string, user_id string, product_id string, carted_at timestamp_ntz"
)

ALERTS_TABLE = Table(
    "alerts", f"{_CART_SCHEMA}, campaign_flag string", day_by="carted_at"
)
PENDING_CARTS_TABLE = Table("waiting_carts", _CART_SCHEMA)
CHECKOUTS_TABLE = Table(
    "checkouts", "session_id string, event_time timestamp_ntz", bucket_by="session_id"
)


def start_alerts(
    log: DataFrame,
    profiles: DataFrame,
    output: str,
    every: str | None = None,
    patience: dt.timedelta = dt.timedelta(hours=1),
) -> StreamingQuery:
    """Emit a campaign-flagged alert per cart whose session has no purchase within ``patience``.

    A cart stays pending until the maximum event time passes its deadline. An alert is retracted if
    a qualifying purchase arrives late. Call ``flush_pending_alerts`` when the log has ended.
    """
    is_cancelled = col("event_time") <= col("carted_at") + lit(patience)

    def exclude_purchased(carts_df: DataFrame, checkouts_df: DataFrame) -> DataFrame:
        joined_df = lookup(
            carts_df, _get_first_purchases(checkouts_df), ["session_id"], "left"
        )
        return joined_df.filter(~is_cancelled.eqNullSafe(True)).drop("event_time")

    def merge_batch(batch_df: DataFrame, txn: Draft) -> None:
        checkouts_df = txn.append(
            CHECKOUTS_TABLE, _get_first_purchases(batch_df.filter(is_event(PURCHASE)))
        )
        new_carts_df = filter_cart_events(batch_df).withColumnRenamed(
            "event_time", "carted_at"
        )
        carts_df = union_by_name(
            txn.read(PENDING_CARTS_TABLE),
            new_carts_df.select(*PENDING_CARTS_TABLE.columns),
        )
        stored_checkouts_df = txn.read(
            CHECKOUTS_TABLE, only=carts_df.select("session_id")
        )
        carts_df = materialize(
            exclude_purchased(carts_df.distinct(), stored_checkouts_df)
        )

        deadline = to_epoch_micros("carted_at") + patience // dt.timedelta(
            microseconds=1
        )
        is_due = (deadline < lit(_advance_max_event_time(batch_df, txn))).eqNullSafe(
            True
        )
        due_df = carts_df.filter(is_due)
        # Bound the lookback: a purchase can't retract an alert whose deadline passed before it.
        lookback_df = checkouts_df.withColumn(
            "carted_at", col("event_time") - lit(patience)
        )
        _update_alerts(
            txn,
            union_by_name(due_df, lookback_df),
            lambda alerts_df: _add_due_alerts(
                exclude_purchased(alerts_df, checkouts_df), due_df, profiles
            ),
        )
        txn.replace(PENDING_CARTS_TABLE, carts_df.filter(~is_due))

    return runner.start(
        log.filter(not_null("event_time")).drop("category"), output, merge_batch, every
    )


def flush_pending_alerts(output: Store, profiles: DataFrame) -> None:
    """Emit alerts for all pending carts. The stream can be resumed afterwards."""
    with output.commit() as txn:
        pending_df = txn.read(PENDING_CARTS_TABLE)
        _update_alerts(
            txn,
            pending_df,
            lambda alerts_df: _add_due_alerts(alerts_df, pending_df, profiles),
        )
        txn.replace(PENDING_CARTS_TABLE, pending_df.limit(0))


def _update_alerts(
    txn: Draft, carts_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``transform`` to alerts for the carts' sessions, from the earliest cart date onward."""
    txn.update(
        ALERTS_TABLE,
        carts_df.select("session_id"),
        transform,
        get_first_day_number(carts_df, col("carted_at")),
    )


def _add_due_alerts(
    alerts_df: DataFrame, due_df: DataFrame, profiles: DataFrame
) -> DataFrame:
    new_alerts_df = due_df.join(alerts_df, PENDING_CARTS_TABLE.columns, "left_anti")
    return union_by_name(alerts_df, flag_targets(new_alerts_df, profiles))


def _get_first_purchases(purchases_df: DataFrame) -> DataFrame:
    return purchases_df.groupBy("session_id").agg(
        F.min("event_time").alias("event_time")
    )


def _advance_max_event_time(batch_df: DataFrame, txn: Draft) -> int | None:
    """Update and return the maximum event time seen, in epoch microseconds.

    Events dated after their load date are treated as clock skew and ignored.
    """
    valid_df = batch_df.filter(to_day("event_time") <= col("load_date"))
    max_event_time = greatest(
        F.max(to_epoch_micros("event_time")), lit(txn.notes.get("clock"))
    )
    txn.notes["clock"] = valid_df.agg(max_event_time).first()[0]
    return txn.notes["clock"]

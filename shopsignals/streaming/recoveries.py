"""Streaming cart recovery attribution: join campaign messages to subsequent purchases.

Either side may arrive first, with unbounded lateness. A stream-stream join would therefore keep
both in state indefinitely, and could not split a hot key. Instead, both sides are persisted as
tables keyed by time bucket (``slot``), and each batch is joined only to the buckets it affects.
Shared accounts and best sellers can cause skew on both sides, so the join is tiled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.events import PURCHASE, is_event, not_null
from shopsignals.functions.times import to_time_bucket
from shopsignals.operators.affinity import USER_PRODUCT
from shopsignals.operators.campaign import RESPONSE_WINDOW
from shopsignals.plans.joins import union_by_name
from shopsignals.plans.pairs import join_in_tiles
from shopsignals.schemas import INPUT_SCHEMAS
from shopsignals.sources.store import Draft, Table
from shopsignals.streaming import runner

RECOVERED_CARTS = Table(
    "recovered_carts",
    "send_id bigint, purchased_at timestamp_ntz, user_id string, product_id string, "
    "campaign_flag string, sent_at timestamp_ntz",
)
MESSAGES = Table(
    "messages", f"{INPUT_SCHEMAS['campaign_sends']}, slot bigint", sort_by=("slot",)
)
PURCHASES = Table(
    "purchases",
    "user_id string, product_id string, purchased_at timestamp_ntz, slot bigint",
    sort_by=("slot",),
)

# A bucket spans one response window, so matching purchases are in the message's bucket or the next.
_SLOT_SECONDS = int(RESPONSE_WINDOW.total_seconds())


def start(
    sends: DataFrame, log: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each message-purchase pair whose purchase falls in the message's response window."""
    send_bucket = to_time_bucket("sent_at", _SLOT_SECONDS)
    messages = sends.filter(not_null("sent_at")).withColumn(
        "slot", explode(array(send_bucket, send_bucket + 1))
    )
    purchases = log.filter(
        is_event(PURCHASE) & not_null(*USER_PRODUCT, "event_time")
    ).select(
        *USER_PRODUCT,
        col("event_time").alias("purchased_at"),
        to_time_bucket("event_time", _SLOT_SECONDS).alias("slot"),
    )
    return runner.start(union_by_name(messages, purchases), output, _add_matches, every)


def _add_matches(batch: DataFrame, draft: Draft) -> None:
    time_buckets = [row["slot"] for row in batch.select("slot").distinct().collect()]
    existing_messages = draft.read(MESSAGES).filter(col("slot").isin(time_buckets))
    existing_purchases = draft.read(PURCHASES).filter(col("slot").isin(time_buckets))

    new_messages = draft.append(MESSAGES, batch.filter(not_null("send_id")))
    purchases = PURCHASES.conform(batch.filter(not_null("purchased_at"))).distinct()
    new_purchases = draft.append(
        PURCHASES, purchases.join(existing_purchases, PURCHASES.columns, "left_anti")
    )

    join_keys = [*USER_PRODUCT, "slot"]
    candidates = union_by_name(
        join_in_tiles(
            new_purchases, union_by_name(existing_messages, new_messages), join_keys
        ),
        join_in_tiles(existing_purchases, new_messages, join_keys),
    )
    purchased_at = col("purchased_at")
    sent_at = col("sent_at")
    in_window = (purchased_at > sent_at) & (
        purchased_at <= sent_at + lit(RESPONSE_WINDOW)
    )
    draft.append(RECOVERED_CARTS, candidates.filter(in_window))

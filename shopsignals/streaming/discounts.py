"""Streaming discount decisions based on stored user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shopsignals.operators.lookups import decide_discounts
from shopsignals.plans.ranking import top_k
from shopsignals.sources.store import Draft, Table
from shopsignals.streaming import runner

DECISIONS = Table(
    "decisions",
    "request_id bigint, requested_at timestamp_ntz, user_id string, item_id string, "
    "decision string",
    sort_by=("request_id",),
)


def start(
    requests: DataFrame, profiles: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append one decision per request, regardless of repeated or late retries.

    Each batch is deduplicated against the decisions table, reading only its own request ID range.
    Streaming ``dropDuplicates`` would keep every ID in state and send a retry storm to one task.
    """

    def append_decisions(batch: DataFrame, txn: Draft) -> None:
        min_id, max_id = batch.agg(F.min("request_id"), F.max("request_id")).first()
        existing = txn.read(DECISIONS).filter(col("request_id").between(min_id, max_id))
        first_attempts = top_k(batch, ["request_id"], ["requested_at"], 1)
        new_requests = first_attempts.join(existing, "request_id", "left_anti")
        txn.append(DECISIONS, decide_discounts(new_requests, profiles))

    return runner.start(
        requests.filter(col("request_kind") == "discount"),
        output,
        append_decisions,
        every,
    )

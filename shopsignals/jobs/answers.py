"""Batch lookup job: answer a table of requests from a single snapshot of the serving store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from shopsignals.operators import lookups
from shopsignals.reporting import Report, report
from shopsignals.sources.store import Store, Table

_exported_table = partial(Table, exported=True)

REPLIES = _exported_table(
    "replies",
    "request_id bigint, request_kind string, status string, answer array<string>",
)
RECOMMENDATIONS = _exported_table(
    "recommendations",
    "request_id bigint, user_id string, rank int, product_id string, score bigint",
)
DISCOUNT_DECISIONS = _exported_table(
    "discount_decisions",
    "request_id bigint, user_id string, item_id string, decision string",
)
BOUGHT_TOGETHER = _exported_table(
    "bought_together",
    "request_id bigint, item_id string, rank int, other_item string, count bigint",
)
INTERESTED_USERS = _exported_table(
    "interested_users",
    "request_id bigint, item_id string, rank int, user_id string, score bigint",
)


def run(
    requests: DataFrame,
    profiles: DataFrame,
    pairs: DataFrame,
    output: Store,
    details: bool = True,
) -> Report:
    """Publish one reply per request, and report how many were answered.

    With ``details``, also publish one table per request kind, including scores and counts.
    """
    tables = {REPLIES: lookups.replies(requests, profiles, pairs)}
    if details:
        tables |= {
            RECOMMENDATIONS: lookups.recommendations(requests, profiles),
            DISCOUNT_DECISIONS: lookups.discount_decisions(requests, profiles),
            BOUGHT_TOGETHER: lookups.bought_together(requests, pairs),
            INTERESTED_USERS: lookups.interested_users(requests, profiles),
        }
    with output.commit() as txn:
        txn.replace_all(tables)
    answered_count = count_if(col("status") == lookups.FOUND).alias("answered")
    counts = output.read(REPLIES).agg(count("*").alias("requests"), answered_count)
    return report("answers", **counts.first().asDict())

"""Streaming co-purchase counts, updated incrementally as purchases arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.events import PURCHASE, is_event
from shopsignals.jobs.incremental import add_co_purchases
from shopsignals.streaming import runner


def start(log: DataFrame, output: str, every: str | None = None) -> StreamingQuery:
    """Maintain the co-purchase pair table in the store at ``output``.

    Session purchases are persisted as flat rows in that store. Per-session streaming state would
    hold an entire bulk order in one value and generate all its pairs in one task.
    """
    purchases = log.filter(is_event(PURCHASE)).select(
        "session_id", "product_id", "event_type"
    )
    return runner.start(purchases, output, add_co_purchases, every)

"""Streaming ingestion of the event log: deduplicate events and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.events import is_shopping_event, not_null
from shopsignals.schemas import EVENT_SCHEMA, EVENT_COLUMNS, INPUT_SCHEMAS
from shopsignals.sources.store import Draft, Table
from shopsignals.streaming import runner

CLEAN_EVENTS = Table(
    "clean_events", EVENT_SCHEMA, day_by="event_time", sort_by=("event_time",)
)
INVALID_ROWS = Table("unusable_rows", f"{INPUT_SCHEMAS['shop_log']}, reason string")


def start(log: DataFrame, output: str, every: str | None = None) -> StreamingQuery:
    """Append deduplicated events, and quarantine rows with an unknown type or null event time.

    Each batch is deduplicated against the output table. Duplicates share an event time, so only
    the affected date partitions are read, and they are filtered to the batch's events before any
    shuffle.
    """
    return runner.start(log, output, _add_new_events, every)


def _add_new_events(batch: DataFrame, draft: Draft) -> None:
    reason = when(
        col("event_type").isNull() | ~is_shopping_event(), "unknown_type"
    ).when(col("event_time").isNull(), "no_time")
    flagged = batch.withColumn("reason", reason)
    draft.append(INVALID_ROWS, flagged.filter(not_null("reason")))

    valid = flagged.filter(col("reason").isNull()).select(*EVENT_COLUMNS)
    existing = draft.read(CLEAN_EVENTS, only=valid.select("event_time", "session_id"))
    draft.append(CLEAN_EVENTS, valid.distinct().subtract(existing))

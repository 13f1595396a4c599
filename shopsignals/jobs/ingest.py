"""Ingestion jobs that load delivered files into a typed log table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from shopsignals.functions.numbers import total
from shopsignals.operators import deliveries
from shopsignals.plans.joins import lookup, cross_join_single_rows
from shopsignals.reporting import Report, report
from shopsignals.schemas import EVENT_COLUMNS, INPUT_SCHEMAS
from shopsignals.sources.logs import EVENTS_TABLE, read_log
from shopsignals.sources.store import Store, Table

TYPED_LOG = Table("typed_log", INPUT_SCHEMAS["shop_log"], exported=True)
QUARANTINE = Table(
    "quarantine", "file_name string, line_no bigint, reason string, line_text string"
)
PROCESSED_FILES = Table("seen_files", "file_name string, lines bigint")


def run(lines: DataFrame, output: Store, load_date: dt.date | None = None) -> Report:
    """Load unprocessed files into ``output``. A corrected file needs a new name to be loaded.

    Events, rejected lines and file names are committed atomically, so a restart never loads a file
    twice. Events are tagged with ``load_date`` (today by default) and can be read from ``output``
    with ``read_log``.
    """
    load_metadata = {"load_date": lit(load_date or dt.date.today())}
    with output.commit() as txn:
        new_lines = lookup(lines, txn.read(PROCESSED_FILES), ["file_name"], "left_anti")
        validated = deliveries.validate_lines(new_lines)
        events = txn.append(
            EVENTS_TABLE, deliveries.parse_events(validated).withColumns(load_metadata)
        )
        rejects = txn.append(QUARANTINE, deliveries.get_rejected_lines(validated))
        files = txn.append(
            PROCESSED_FILES,
            new_lines.groupBy("file_name").agg(count("*").alias("lines")),
        )
    counts = cross_join_single_rows(
        files.agg(count("*").alias("files"), total("lines").alias("lines")),
        events.agg(count("*").alias("loaded")),
        rejects.agg(count("*").alias("quarantined")),
    )
    return report("ingest", **counts.first().asDict())


def load_mixed(path: str, output: Store) -> Report:
    """Publish deliveries with mixed formats and layouts as one typed Parquet log.

    Every file must have all six event columns, so that a misnamed column isn't silently dropped.
    """
    with output.commit() as txn:
        log = txn.replace(
            TYPED_LOG, read_log(output.spark, path, required=EVENT_COLUMNS)
        )
        counts = log.agg(count("*"), count_distinct("load_date")).first()
    return report("load_mixed", rows=counts[0], deliveries=counts[1])

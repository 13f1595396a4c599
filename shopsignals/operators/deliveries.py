"""Line-level validation and parsing of delivered CSV event files.

Each line falls into exactly one category: header, empty, valid, or rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, when

from shopsignals.functions import csv_text
from shopsignals.functions.times import parse_log_time
from shopsignals.plans.joins import lookup
from shopsignals.schemas import EVENT_COLUMNS


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its first rejection ``reason``, or null if the line is valid.

    The reasons are 'bad_header' (for the whole file), 'bad_quoting' and 'field_count'.
    """
    text = col("line_text")
    is_header = col("line_no") == 1
    valid_headers = lines.filter(is_header & text.isin(*csv_text.LOG_HEADERS)).select(
        "file_name", lit(True).alias("headed")
    )
    records = lookup(
        lines.filter(~is_header & (text != "")), valid_headers, ["file_name"], "left"
    )
    reason = (
        when(col("headed").isNull(), "bad_header")
        .when(csv_text.has_fields(text, len(EVENT_COLUMNS)), None)
        .when(csv_text.is_well_quoted(text), "field_count")
        .otherwise("bad_quoting")
    )
    return records.select("file_name", "line_no", reason.alias("reason"), "line_text")


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, unchanged, for the sender to fix."""
    return validated_lines.filter(col("reason").isNotNull())


def parse_events(validated_lines: DataFrame) -> DataFrame:
    """Parse the valid lines into events. Unparseable timestamps become null."""
    records = validated_lines.filter(col("reason").isNull()).withColumn(
        "fields", csv_text.split_fields(col("line_text"))
    )
    columns = [
        csv_text.unquote_field(get("fields", position)).alias(name)
        for position, name in enumerate(EVENT_COLUMNS)
    ]
    events = records.select("file_name", "line_no", *columns)
    return events.withColumn("event_time", parse_log_time(col("event_time")))

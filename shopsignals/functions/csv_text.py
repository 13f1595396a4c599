"""Strict validation and parsing of individual CSV lines.

Spark's CSV parser silently repairs stray quotes. Malformed deliveries must be rejected with a
reason instead, so the grammar is defined explicitly here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    trim,
    when,
)

# The two accepted header lines of an event file.
LOG_HEADERS = (
    "session_id,user_id,product_id,event_type,timestamp,category",
    "session_id,user_id,item_id,event_type,timestamp,category",
)

# Possessive quantifiers never backtrack, so long fields match in linear time and constant stack.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def is_well_quoted(line: Column) -> Column:
    """Check that each field has no double quotes, or is fully quoted with inner quotes doubled."""
    return line.rlike(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")


def has_fields(line: Column, field_count: int) -> Column:
    """Check that the line is correctly quoted and has exactly ``field_count`` fields."""
    return line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{field_count - 1}}}\z"
    )


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if the result is empty."""
    inner_text = field.substr(lit(2), length(field) - 2)
    unquoted = when(field.startswith('"'), replace(inner_text, lit('""'), lit('"')))
    return when(~field.isin("", '""'), unquoted.otherwise(field))


def parse_count(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint, else null."""
    return when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), trim(text).try_cast("bigint"))

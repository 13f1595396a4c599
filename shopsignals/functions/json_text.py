"""Strict parsing of profile files, which are either one JSON array or JSON Lines.

By default, ``from_json`` ignores trailing content after the first value and coerces any value to a
string where the schema expects one. Either would let a corrupt export overwrite a valid store. To
prevent this, the text is parsed inside an envelope that must end in a known sentinel, and ids are
read as variants so that their JSON type can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shopsignals.schemas import TOP_PRODUCTS_TYPE

_RAW_PROFILE_SCHEMA = "struct<user_id:variant,top_products:array<struct<product_id:variant,score:bigint>>>"
_ENVELOPE_SCHEMA = f"lists array<array<{_RAW_PROFILE_SCHEMA}>>, error string"
_PROFILES_SCHEMA = f"array<struct<user_id:string,top_products:{TOP_PRODUCTS_TYPE}>>"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "error",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_profile_file(text: Column) -> Column:
    """Parse a JSON array into one profile list, or JSON Lines into one list per non-blank line.

    A list is null if its JSON is malformed or has the wrong types, so ``flatten`` returns the
    file's profiles in order, or null if the file can't be parsed.
    """
    is_array = text.startswith("[")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    arrays = when(is_array, array(text)).otherwise(
        transform(lines, lambda line: concat(lit("["), line, lit("]")))
    )
    envelopes = transform(arrays, _parse_in_envelope)
    return transform(envelopes, lambda envelope: _validate_profiles(envelope, is_array))


def _parse_in_envelope(array_text: Column) -> Column:
    sentinel = xxhash64(array_text).cast("string")
    wrapped = concat(
        lit('{"lists":['), array_text, lit(',[{"user_id":"'), sentinel, lit('"}]]}')
    )
    return struct(
        from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS).alias("json"),
        sentinel.alias("marker"),
    )


def _validate_profiles(envelope: Column, is_array: Column) -> Column:
    lists = envelope["json"]["lists"]
    profiles = get(lists, 0)
    sentinel = get(get(lists, 1), 0)["user_id"].try_cast("string")
    is_fully_parsed = envelope["json"]["error"].isNull() & (
        sentinel == envelope["marker"]
    )
    is_valid = (
        is_fully_parsed
        & (is_array | (size(profiles) == 1))
        & forall(profiles, _is_valid_profile)
    )
    return when(is_valid, profiles.cast(_PROFILES_SCHEMA))


def _is_valid_profile(profile: Column) -> Column:
    entries = profile["top_products"]
    has_valid_product_ids = entries.isNull() | forall(
        entries, lambda entry: _is_string_or_null(entry["product_id"])
    )
    return (
        profile.isNotNull()
        & _is_string_or_null(profile["user_id"])
        & has_valid_product_ids
    )


def _is_string_or_null(value: Column) -> Column:
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")

"""Reader and writer options for lossless CSV and JSON round trips."""

from __future__ import annotations

# CSV with a header row. Quotes are escaped by doubling; there is no other escape character.
CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}

_CSV = {
    **CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS: dict[str, dict[str, str]] = {
    "csv": _CSV,
    # The store loads each JSON file whole, so limit files to a few tens of megabytes.
    "json": {"ignoreNullFields": "false", "maxRecordsPerFile": "100000"},
    "parquet": {},
}

# Null is written as an empty field and the empty string as "". The reader distinguishes them only
# if nullValue is some other string, so use a sentinel built from Unicode noncharacters.
READ_OPTIONS: dict[str, dict[str, str]] = {
    "csv": {
        **_CSV,
        "multiLine": "true",
        "nullValue": "\ufdd0null\ufdd1",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}

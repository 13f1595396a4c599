"""Read an event log from files that may differ in format, column names and column order.

Columns are resolved by name for each file. A file whose columns can't be resolved raises an error
naming that file, since an explicit schema would silently read a missing column as null. Validation
does not collect the file list to the driver.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when
from pyspark.sql.types import StructField, StructType

from shopsignals.functions.times import parse_log_time
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.scratch import materialize
from shopsignals.reporting import JobError, reports_to_dataframe
from shopsignals.schemas import EVENT_COLUMNS, INPUT_SCHEMAS
from shopsignals.sources.files import get_first_lines
from shopsignals.sources.formats import CSV_DIALECT
from shopsignals.sources.store import Store, Table

LOG_FORMATS = ("parquet", "csv", "json")
LOG_COLUMNS = (*EVENT_COLUMNS, "load_date")

# Maps column names used by some producers to the canonical log column names.
HEADER_ALIASES = {"item_id": "product_id", "timestamp": "event_time"}

# Columns required by the basket, affinity and campaign computations.
REQUIRED_COLUMNS = ("session_id", "user_id", "product_id", "event_type")

# The typed event log maintained by the ingest job.
EVENTS_TABLE = Table(
    "events", f"file_name string, line_no bigint, {INPUT_SCHEMAS['shop_log']}"
)

_FORMAT_BY_SUFFIX = {
    "parquet": "parquet",
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
}
_MAX_HEADERS = 1000

# Default values for columns missing from a Parquet file. Both sort after any real value.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff\U0010ffff absent'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+100000-01-01 00:00:00'",
}


def read_log(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Read the log from Parquet, CSV (with header) and JSON Lines files, or an ingest job's output.

    If no format is given, it is detected from each file's suffix, defaulting to Parquet if no file
    has one. Extra columns are ignored, and columns not in ``required`` may be missing.
    ``load_date`` comes from partition directories such as ``load_date=2025-03-03``, falling back to
    a Parquet column.
    """
    if file_format not in (None, *LOG_FORMATS):
        raise ValueError(f"a log's format is one of {LOG_FORMATS}, not {file_format!r}")
    for root in dict.fromkeys(
        [path, path.rstrip("/").removesuffix(f"/{EVENTS_TABLE.name}")]
    ):
        store = Store(spark, root)
        if EVENTS_TABLE.name in store.locations():
            return store.read(EVENTS_TABLE).select(*LOG_COLUMNS)

    readers = {"parquet": _read_parquet, "csv": _read_csv, "json": _read_json}
    formats_by_pattern = (
        {"*": file_format} if file_format else _detect_formats_by_pattern(spark, path)
    )
    log_dfs = [
        readers[fmt](spark, path, pattern, required).select(*LOG_COLUMNS)
        for pattern, fmt in formats_by_pattern.items()
    ]
    return (
        union_by_name(*log_dfs)
        if log_dfs
        else reports_to_dataframe(spark, [], INPUT_SCHEMAS["shop_log"])
    )


def _detect_formats_by_pattern(spark: SparkSession, path: str) -> dict[str, str]:
    files_df = spark.read.format("binaryFile").load(path)
    suffix_col = regexp_extract(
        "path", rf"\.({'|'.join(_FORMAT_BY_SUFFIX)})(\.(gz|bz2))?$", 0
    )
    sample_paths = dict(files_df.groupBy(suffix_col).agg(F.min("path")).collect())
    if sample_paths.keys() == {""}:
        return {
            "*": _FORMAT_BY_SUFFIX.get(path.rstrip("/").rpartition(".")[2], "parquet")
        }
    if "" in sample_paths:
        raise JobError(f"the name of {sample_paths['']} doesn't tell its format")
    return {
        f"*{suffix}": _FORMAT_BY_SUFFIX[suffix.split(".")[1]]
        for suffix in sorted(sample_paths)
    }


def _create_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    return spark.read.option("pathGlobFilter", pattern)


def _read_parquet(
    spark: SparkSession, path: str, pattern: str, required: Sequence[str]
) -> DataFrame:
    schema = StructType.fromDDL(INPUT_SCHEMAS["shop_log"])
    for alias, name in HEADER_ALIASES.items():
        schema.add(alias, schema[name].dataType)
    _require_parquet_columns(_create_reader(spark, pattern), path, schema, required)
    return _resolve_column_aliases(
        _create_reader(spark, pattern).schema(schema).parquet(path)
    )


def _require_parquet_columns(
    reader: DataFrameReader, path: str, schema: StructType, required: Sequence[str]
) -> None:
    """Raise if a required column reads as its sentinel; min/max statistics skip valid files."""
    sentinels = {
        f.name: _MISSING_COLUMN_SENTINELS[f.dataType.simpleString()]
        for f in schema
        if f.name != "load_date"
    }
    fields_with_defaults = [
        StructField(name, schema[name].dataType, metadata={"EXISTS_DEFAULT": sentinel})
        for name, sentinel in sentinels.items()
    ]

    def build_missing_predicate(column: str) -> str:
        names = [name for name in sentinels if HEADER_ALIASES.get(name, name) == column]
        return " AND ".join(f"`{name}` = {sentinels[name]}" for name in names)

    predicates = list(map(build_missing_predicate, required))
    df = reader.schema(StructType(fields_with_defaults)).parquet(path)
    invalid_df = df.filter(" OR ".join(predicates)).selectExpr(
        "_metadata.file_path", *predicates
    )
    if invalid_row := invalid_df.first():
        file_path, *missing_flags = invalid_row
        raise _missing_columns_error(
            file_path,
            [name for name, is_missing in zip(required, missing_flags) if is_missing],
        )


def _read_csv(
    spark: SparkSession, path: str, pattern: str, required: Sequence[str]
) -> DataFrame:
    headers_df = materialize(get_first_lines(_create_reader(spark, pattern).text(path)))
    samples = (
        headers_df.groupBy("first_line").agg(F.min("file_name")).take(_MAX_HEADERS + 1)
    )
    layouts = {
        header: _get_column_positions(header, file_path, required)
        for header, file_path in samples
    }
    if len(layouts) > _MAX_HEADERS:
        raise JobError(f"{path} has more than {_MAX_HEADERS} different headers")

    max_columns = max((len(_parse_header(header)) for header in layouts), default=1)
    fields = [f"field_{index}" for index in range(max_columns)]
    reader = (
        _create_reader(spark, pattern)
        .schema(_build_string_schema(fields))
        .options(**CSV_DIALECT)
    )
    df = reader.csv(path).withColumn("file_name", col("_metadata.file_path"))
    if len(layouts) > 1:
        df = lookup(df, headers_df, ["file_name"])

    def resolve_column(name: str) -> Column:
        value = lit(None).cast("string")
        for header, positions in layouts.items():
            if name in positions:
                matches_header = (
                    col("first_line") == header if len(layouts) > 1 else lit(True)
                )
                value = when(matches_header, col(fields[positions[name]])).otherwise(
                    value
                )
        return value

    return _cast_time_columns(
        df.withColumns({name: resolve_column(name) for name in EVENT_COLUMNS})
    )


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header]))


def _get_column_positions(
    header: str, file_path: str, required: Sequence[str]
) -> dict[str, int]:
    names = _parse_header(header)
    aliases = {
        alias: name for alias, name in HEADER_ALIASES.items() if name not in names
    }
    names = [aliases.get(name, name) for name in names]
    if missing := [name for name in required if name not in names]:
        raise _missing_columns_error(file_path, missing)
    if duplicates := [name for name in EVENT_COLUMNS if names.count(name) > 1]:
        raise JobError(
            f"{file_path} has the columns {', '.join(duplicates)} more than once"
        )
    return {name: names.index(name) for name in EVENT_COLUMNS if name in names}


def _read_json(
    spark: SparkSession, path: str, pattern: str, _: Sequence[str]
) -> DataFrame:
    """Read JSON Lines without checking required columns, since records may omit null fields."""
    schema = _build_string_schema([*EVENT_COLUMNS, *HEADER_ALIASES])
    return _cast_time_columns(
        _resolve_column_aliases(
            _create_reader(spark, pattern).json(path, schema, mode="FAILFAST")
        )
    )


def _resolve_column_aliases(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: coalesce(name, alias) for alias, name in HEADER_ALIASES.items()}
    )


def _cast_time_columns(df: DataFrame) -> DataFrame:
    load_date = col("load_date") if "load_date" in df.columns else lit(None)
    event_time = parse_log_time(col("event_time"), fractions=True)
    return df.withColumns(
        {"event_time": event_time, "load_date": load_date.cast("date")}
    )


def _build_string_schema(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in names)


def _missing_columns_error(file_path: str, names: Sequence[str]) -> JobError:
    return JobError(f"{file_path} lacks the columns {', '.join(names)}")

"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopsignals.schemas import INPUT_SCHEMAS
from shopsignals.session import SLICE_ROWS_KEY, TILE_ROWS_KEY

MONDAY = dt.date(2025, 3, 3)
NOON = dt.datetime(2025, 3, 3, 12)

# Force large-scale code paths on tiny tables, and use a time zone with daylight saving time.
LARGE_SCALE_CONF = {
    TILE_ROWS_KEY: "3",
    SLICE_ROWS_KEY: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def day(offset: int) -> dt.date:
    return MONDAY + dt.timedelta(days=offset)


def make_event(
    session, user, product, event_type, time=NOON, category="toys", loaded=MONDAY
) -> tuple:
    return (session, user, product, event_type, time, category, loaded)


def make_basket(session, products: Iterable, user="u", **details) -> list[tuple]:
    return [
        make_event(session, user, product, "purchase", **details)
        for product in products
    ]


def to_arrow(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame; ``schema`` is a DDL string or the name of an input table."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def create_log_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_df(spark, "shop_log", rows)


def write_shop(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_input_file(data_dir: Path, name: str, rows: Sequence[tuple]) -> None:
    """Add a Parquet part file to an input table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        to_arrow(rows, INPUT_SCHEMAS[name]), table_dir / f"part-{part_number}.parquet"
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting nested lists and structs to tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return sorted(
        map(_normalize_value, rows),
        key=lambda row: repr([v for v in row if type(v) is not float]),
    )


def assert_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""
    expected_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if type(value) is float else value
            for value in row
        )
        for row in collect_sorted_rows(expected)
    ]
    actual_rows = collect_sorted_rows(actual)
    first_difference = next(
        ((a, b) for a, b in zip(actual_rows, expected_rows) if a != b), None
    )
    assert (
        actual_rows == expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {first_difference}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )

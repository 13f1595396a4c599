"""Interleave sources according to target weights using proportionate-fair scheduling.

Each source's documents are shuffled, concatenated and split into equal-sized blocks. Blocks are
assigned to slots by release time and deadline (see ``pfair``), so in any prefix of the mix, each
source deviates from its target share by less than one block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    substring,
    when,
)

from shopsignals.llm.pfair import PfairSchedule
from shopsignals.llm.steps import join_narrow, settle, uniform
from shopsignals.llm.tasks import arrow_schema

Weights = Mapping[str | None, float]

MAX_SOURCES = 10_000

# Target number of rows per hash range when computing prefix sums.
_ROWS_PER_RANGE = 256


def source_sizes(docs: DataFrame, size: Column) -> dict[str | None, tuple[int, int]]:
    """Return the row count and total ``size`` of each source.

    Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    totals = docs.groupBy("source").agg(count("*"), F.sum(_non_negative_size(size)))
    source_stats = totals.orderBy("source").limit(MAX_SOURCES + 1).collect()
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    return {source: (n_rows, total) for source, n_rows, total in source_stats}


def temperature_weights(
    docs: DataFrame, size: Column, exponent: float = 0.7, max_boost: float = 4.0
) -> Weights:
    """Weight each source by its size raised to ``exponent``, which upsamples small sources.

    A source's sampling rate is capped at ``max_boost`` times that of the largest source.
    """
    totals = {
        source: total
        for source, (_, total) in source_sizes(docs, size).items()
        if total
    }
    max_total = max(totals.values(), default=0)
    return {
        source: total * min((max_total / total) ** (1 - exponent), max_boost)
        for source, total in totals.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    block_size: int,
    slots: int | None = None,
    cut_column: str | None = None,
    task_slots: int = 1 << 18,
) -> DataFrame:
    """Mix sources by weight, returning each row of ``docs`` once per block that it overlaps.

    ``size`` is the length of a row: 1 to mix by documents, or its character or token count. The
    row's units from ``span_start`` to ``span_end`` are placed at ``slot_offset`` in the block for
    ``slot``. ``slots`` sets the length of the mix and defaults to enough to hold every row once.
    An exhausted source starts its next ``epoch``, and ``weight`` is its normalised share. If the
    units are characters of a column, pass it as ``cut_column`` to keep only each span's substring,
    which avoids shuffling long texts once per block. ``task_slots`` limits the work per task and
    doesn't affect the result.

    Unused rows are returned once with a null slot, including rows with null or non-positive size
    and rows from a source with no weight. A null source is treated as a separate source, and an
    empty source's weight is redistributed to the others. Duplicate rows are placed consecutively.
    Existing columns with the same names as the added columns are replaced.
    """
    if block_size < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError("blocks must have a size, and weights must not be negative")
    sizes = source_sizes(docs, size)
    if slots is None:
        slots = -(-sum(total for _, total in sizes.values()) // block_size)
    schedule = PfairSchedule(
        [weights.get(name, 0) * (total > 0) for name, (_, total) in sizes.items()]
    )
    assignments = settle(schedule.table(docs.sparkSession, slots, task_slots))
    block_counts = dict(assignments.groupBy("number").count().collect())
    sources = _broadcast_rows(
        docs,
        "name string, number bigint, rows bigint, total bigint, weight double, blocks bigint",
        [
            (
                name,
                index,
                *sizes[name],
                schedule.share(index),
                block_counts.get(index, 0),
            )
            for index, name in enumerate(sizes)
        ],
    )

    sized_docs = docs.select(
        struct("*").alias("row"), _non_negative_size(size).alias("size")
    )
    sized_docs = sized_docs.join(sources, col("row.source").eqNullSafe(col("name")))
    row = col("row")
    span_start = col("first") - col("position")
    if cut_column:
        span_text = substring(
            row[cut_column], span_start + 1, col("end") - col("first")
        )
        row = row.withField(f"`{cut_column}`", span_text)
    spans = _split_into_spans(_with_offsets(sized_docs), block_size).withColumn(
        "row", row
    )
    spans = join_narrow(spans, assignments, ["number", "block"], "left")
    new_cols = {
        "weight": col("weight"),
        "epoch": col("epoch"),
        "slot": col("slot"),
        "slot_offset": col("first") % block_size,
        "span_start": span_start,
        "span_end": col("end") - col("position"),
    }
    doc_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    ]
    return spans.select(
        *doc_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def _non_negative_size(size: Column) -> Column:
    return greatest(size.cast("bigint"), lit(0))


def _broadcast_rows(df: DataFrame, schema: str, rows: Sequence[tuple]) -> DataFrame:
    table_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(table_schema.names, row)) for row in rows], table_schema
    )
    return broadcast(df.sparkSession.createDataFrame(table, schema))


def _with_offsets(df: DataFrame) -> DataFrame:
    """Add each row's ``offset`` within its shuffled source using a three-level prefix sum.

    Rows are ordered by a hash, which splits even the largest source into small hash ranges. Range
    totals are then summed in batches, so each task processes only a small part of a source.
    """
    sort_key = uniform("row.doc_id", "size", lit("mix"))
    range_id = floor(sort_key * ceil(col("rows") / _ROWS_PER_RANGE))
    df = df.withColumns({"rank": sort_key, "stretch": range_id})

    def sum_preceding(keys: list[str], *order_by: str) -> Column:
        window = (
            Window.partitionBy(keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    ranges = df.groupBy("number", "stretch").agg(F.sum("size").alias("size"))
    ranges = settle(ranges.withColumn("batch", floor(sqrt("stretch"))))
    batches = ranges.groupBy("number", "batch").agg(F.sum("size").alias("size"))
    batches = batches.select(
        "number", "batch", sum_preceding(["number"], "batch").alias("base")
    )
    base_offsets = ranges.join(batches, ["number", "batch"]).select(
        "number",
        "stretch",
        (col("base") + sum_preceding(["number", "batch"], "stretch")).alias("base"),
    )
    local_offset = sum_preceding(["number", "stretch"], "rank", "row.doc_id")
    return df.join(base_offsets, ["number", "stretch"]).withColumn(
        "offset", col("base") + local_offset
    )


def _split_into_spans(df: DataFrame, block_size: int) -> DataFrame:
    """Explode rows into one span per ``epoch`` and ``block``, from ``first`` to ``end``.

    Both bounds are offsets within the source.
    """
    required_size = col("blocks") * block_size
    is_used = (col("size") > 0) & (col("offset") < required_size)
    last_epoch = expr(f"(blocks * {block_size} - offset - 1) div nullif(total, 0)")
    epochs = when(is_used, sequence(lit(0), last_epoch))

    position = col("epoch") * col("total") + col("offset")
    with_epochs = df.withColumn("epoch", explode_outer(epochs)).withColumns(
        {"position": position, "end": least(position + col("size"), required_size)}
    )
    blocks = expr(f"sequence(position div {block_size}, (end - 1) div {block_size})")
    return with_epochs.withColumn("block", explode_outer(blocks)).withColumns(
        {
            "first": greatest("position", col("block") * block_size),
            "end": least("end", (col("block") + 1) * block_size),
        }
    )

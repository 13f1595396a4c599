"""Readers for raw input files: log loads and store exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.scratch import materialize
from shopsignals.sources.formats import READ_OPTIONS


def get_first_lines(text_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``first_line`` for each file of an untransformed text source."""
    first_splits_df = _with_line_positions(
        text_df.filter(col("_metadata.file_block_start") == 0)
    )
    return first_splits_df.groupBy("file_name").agg(
        min_by("value", "position").alias("first_line")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are still read in parallel: lines are numbered within each split, then offset by
    the cumulative line count of the file's preceding splits.
    """
    lines_df = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .withColumn("shift", cumulative_lines - col("last_position"))
    )
    return lookup(lines_df, split_offsets_df, ["file_name", "split"]).select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line_text"
    )


def read_profile_texts(
    spark: SparkSession, path: str, export_date: dt.date
) -> DataFrame:
    """Read a profile export as independently parseable JSON documents.

    A JSON array file yields one row. A JSON Lines file yields one per line, so it can be any size.
    """
    text_df = spark.read.text(path)
    array_files_df = (
        get_first_lines(text_df)
        .filter(col("first_line").startswith("["))
        .select("file_name")
    )
    lines_df = _with_line_positions(text_df)
    array_files_df = materialize(array_files_df)

    # Prepend a space so an array inside a JSON Lines file isn't mistaken for a JSON array file.
    jsonl_df = lookup(lines_df, array_files_df, ["file_name"], "left_anti").select(
        "file_name", concat(lit(" "), "value").alias("file_text")
    )
    sorted_lines = sort_array(collect_list(struct("position", "value")))["value"]
    lines_by_file = lookup(
        lines_df, array_files_df, ["file_name"], "left_semi"
    ).groupBy("file_name")
    documents_df = union_by_name(
        jsonl_df, lines_by_file.agg(array_join(sorted_lines, "\n").alias("file_text"))
    )
    return documents_df.withColumn("export_date", lit(export_date))


def read_pair_rows(spark: SparkSession, path: str, export_date: dt.date) -> DataFrame:
    """The records of one pair export (``product_1,product_2,count``), counts still as text."""
    reader = spark.read.schema("product_1 string, product_2 string, count string")
    pairs_df = (
        reader.options(**READ_OPTIONS["csv"]).option("enforceSchema", "false").csv(path)
    )
    return pairs_df.withColumnRenamed("count", "pair_count").withColumn(
        "export_date", lit(export_date)
    )


def _with_line_positions(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "position"
        ),
        "value",
    )

"""Readers for the corpus tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read the ``quality`` or ``toxic`` labels as ``doc_id`` and ``label`` columns."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )

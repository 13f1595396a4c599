"""Top-k ranking. Every sort order ends in an id tiebreaker, so results are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    posexplode,
    row_number,
    sort_array,
    struct,
)

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task applies the
    limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def top_n(df: DataFrame, score_col: str, id_cols: Sequence[str], n: int) -> DataFrame:
    """Return the ``rank``, ids and score of the ``n`` highest-scoring rows, without a full sort."""
    top_rows = df.orderBy(desc(score_col), *id_cols).limit(n)
    entry = struct((-col(score_col)).alias("descending"), *id_cols, score_col)
    entries = top_rows.agg(sort_array(collect_list(entry)).alias("entries"))
    return entries.select(posexplode("entries").alias("position", "entry")).select(
        (col("position") + 1).alias("rank"),
        *(f"entry.{name}" for name in (*id_cols, score_col)),
    )


def collect_in_rank_order(value: Column) -> Column:
    """Collect ``value`` from the output of ``top_k`` into a list ordered by rank."""
    return sort_array(collect_list(struct("rank", value.alias("value"))))["value"]

"""Skew-tolerant joins and helpers that avoid unnecessary joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    first,
    inline,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

# Key sets up to this size are broadcast to avoid shuffling the other side of the join.
BROADCAST_KEY_BYTES = 128 << 20


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits a
    hot key across tasks, but only if both sides come directly from the join's own shuffle and the
    next operator doesn't rely on its partitioning. Joining to an aggregate on the same key, the
    usual case here, meets neither condition and runs the hot key in one task. Adding the key's hash
    to the join condition gives the join its own partitioning, so skew handling always applies.
    """
    key_hash = xxhash64(*on)
    joined = rows.withColumn("_key_hash", key_hash).join(
        table.withColumn("_key_hash", key_hash), [*on, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def estimate_key_bytes(keys_df: DataFrame) -> Column:
    """Return an aggregate expression estimating the bytes ``keys_df`` takes in a hash table."""
    string_cols = [col(name).cast("string") for name in keys_df.columns]
    return zeroifnull(
        F.sum(octet_length(concat_ws("", *string_cols)) + 16 * len(string_cols) + 24)
        * 2
    )


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, key_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into matched and unmatched rows by a null-safe join to ``keys_df``.

    ``key_bytes`` comes from ``estimate_key_bytes``. Up to ``BROADCAST_KEY_BYTES``, the keys are
    broadcast and ``rows`` is not shuffled.
    """
    key_cols = keys_df.columns
    renamed_keys = keys_df.toDF(*(f"_wanted_{name}" for name in key_cols))
    join_conditions = [
        col(left_col).eqNullSafe(col(right_col))
        for left_col, right_col in zip(key_cols, renamed_keys.columns)
    ]

    def join(how: str) -> DataFrame:
        if key_bytes <= BROADCAST_KEY_BYTES:
            return rows.join(broadcast(renamed_keys), join_conditions, how)
        # As in ``lookup``, the hash lets Spark split a hot key. As the leading sort key, it also
        # resolves nearly every sort comparison without comparing the strings.
        same_hash = F.hash(*key_cols) == F.hash(*renamed_keys.columns)
        return rows.join(
            renamed_keys.distinct().hint("merge"), [same_hash, *join_conditions], how
        )

    return join("left_semi"), join("left_anti")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(*single_row_dfs)
    return unioned.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def symmetrize_pairs(pairs: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Emit each row both unchanged and with the two columns swapped, in one pass over ``pairs``."""
    both_directions = array(
        struct(first_col, second_col),
        struct(col(second_col).alias(first_col), col(first_col).alias(second_col)),
    )
    other_cols = [name for name in pairs.columns if name not in (first_col, second_col)]
    return pairs.select(inline(both_directions), *other_cols)

"""Skew-tolerant ranking, lag and as-of joins within groups of any size.

A window function processes a whole group in one task, so group sizes are counted first. Small
groups use a plain window. Large groups are range-partitioned into slices that are scanned in
parallel, each seeded with the aggregate of the preceding slices.

The input is read twice, so materialize it if it is expensive. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.ranking import SortOrder
from shopsignals.plans.scratch import materialize
from shopsignals.session import get_shuffle_partitions, get_slice_rows

AggregateFunction = Callable[[str], Column]


def aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    **agg_funcs: AggregateFunction,
) -> DataFrame:
    """Replace each named column with its aggregate over the preceding rows of the group.

    Each function must also be able to merge partial results: ``F.sum``, ``F.min`` or ``F.max``.
    The first row of a group gets null. Rows that tie on ``order_by`` stay in one task, so it should
    be nearly unique within a group.
    """
    small_groups, large_groups = _split_by_group_size(df, keys)
    aggregated = _scan(small_groups, keys, order_by, agg_funcs)
    if large_groups is not None:
        aggregated = union_by_name(
            aggregated, _scan_in_slices(large_groups, keys, order_by, agg_funcs)
        )
    return aggregated.select(*df.columns)


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group."""
    preceding_counts = aggregate_preceding_rows(
        df.withColumn("rank", lit(1)), keys, order_by, rank=F.sum
    )
    return preceding_counts.withColumn(
        "rank", (coalesce("rank", lit(0)) + 1).cast("int")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Select the distinct ``keys`` and ``order_by`` values and add a ``previous`` struct.

    ``previous`` holds the preceding row's ``order_by`` columns, or null for a group's first row.
    """
    current_row = struct(*order_by)
    small_groups, large_groups = _split_by_group_size(df.select(*keys, *order_by), keys)
    window_spec = Window.partitionBy(*keys).orderBy(*order_by)
    # Duplicates are adjacent after sorting, so small groups are deduplicated with no extra shuffle.
    lagged = small_groups.withColumn(
        "previous", lag(current_row).over(window_spec)
    ).filter(~col("previous").eqNullSafe(current_row))
    if large_groups is not None:
        deduplicated = large_groups.distinct().withColumn("previous", current_row)
        lagged = union_by_name(
            lagged, _scan_in_slices(deduplicated, keys, order_by, {"previous": F.max})
        )
    return lagged


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    forward: bool = False,
    inclusive: bool = False,
) -> DataFrame:
    """Match each left row to the nearest earlier (or later, if ``forward``) right row of its key.

    ``time_cols`` names the left and right time columns. The added ``match`` column is a struct of
    the right row's non-key columns, or null if there is no match. Right rows must be unique per key
    and time, and equal times match only if ``inclusive``. A left row never has multiple matches.
    """
    left_time_col, right_time_col = time_cols
    value_cols = [name for name in right.columns if name not in (*keys, right_time_col)]
    tagged_left = left.withColumns(
        {"_time": col(left_time_col), "_is_probe": lit(True)}
    )
    tagged_right = right.filter(col(right_time_col).isNotNull()).select(
        *keys,
        col(right_time_col).alias("_time"),
        lit(False).alias("_is_probe"),
        struct(right_time_col, *value_cols).alias("match"),
    )
    order_by = [
        desc("_time") if forward else asc("_time"),
        asc("_is_probe") if inclusive else desc("_is_probe"),
        xxhash64(*left.columns),
    ]
    timeline = materialize(union_by_name(tagged_left, tagged_right))
    matched = aggregate_preceding_rows(
        timeline, keys, order_by, match=F.min if forward else F.max
    )
    return matched.filter("_is_probe").select(
        *left.columns, when(col("_time").isNotNull(), col("match")).alias("match")
    )


def _split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and larger groups (``None`` if there are none)."""
    group_sizes = df.groupBy(*keys).count()
    hot_keys = materialize(
        group_sizes.filter(col("count") > get_slice_rows(df.sparkSession)).drop("count")
    )
    if hot_keys.isEmpty():
        return df, None
    return lookup(df, hot_keys, keys, "left_anti"), lookup(
        df, hot_keys, keys, "left_semi"
    )


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_funcs: dict[str, AggregateFunction],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them stable across both reads.
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    seed_rows = _scan(slice_totals, keys, ["_slice"], agg_funcs).withColumn(
        "_opener", lit(True)
    )
    scanned = _scan(
        union_by_name(sliced, seed_rows),
        [*keys, "_slice"],
        [desc("_opener"), *order_by],
        agg_funcs,
    )
    return scanned.filter(col("_opener").isNull()).select(*df.columns)


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_funcs: dict[str, AggregateFunction],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: func(name).over(preceding_window) for name, func in agg_funcs.items()}
    )

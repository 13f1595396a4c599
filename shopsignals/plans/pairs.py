"""Exact co-occurrence counts that scale to heavily skewed groups.

One crawler session or shared account can contain most of the catalogue, producing a quadratic
number of pairs that is too large for a task and often for a cluster. Two optimizations limit the
cost without dropping data:

* When pairs that occur only once aren't needed, each item is excluded from its largest skewed
  group. A pair that shares two groups still co-occurs in another one, and a key lookup adds the
  excluded group back to its count. The pairs of the largest group are never generated.
* The remaining pairs are generated by a salted join, in bounded-size tiles spread over all tasks.

Inputs are read several times, so materialize them. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shopsignals.functions.numbers import sums
from shopsignals.plans.joins import lookup, union_by_name
from shopsignals.plans.ranking import top_k
from shopsignals.plans.scratch import materialize
from shopsignals.session import get_shuffle_partitions, get_tile_rows


class PairingSide(NamedTuple):
    """One side of a pairing: rows that are unique per group and ``item`` columns."""

    rows: DataFrame
    item: Sequence[str]


class CooccurrenceCounts(NamedTuple):
    """The result of ``Pairing.count_shared``.

    ``counts`` holds both items and their exact ``count``. It omits only pairs whose sole common
    group is the left item's excluded group; ``met_in_sat_out`` flags pairs that also share it.
    ``sat_out`` holds the excluded left rows, at most one per item, with the right side's
    ``group_size``.
    """

    counts: DataFrame
    sat_out: DataFrame


class Pairing:
    """Pairs of left and right items that co-occur in a group and satisfy a ``condition``.

    Skewed groups are detected once on construction and reused by every method.
    """

    def __init__(
        self,
        left: PairingSide,
        right: PairingSide,
        group_cols: Sequence[str],
        condition: Column,
    ) -> None:
        self._left = left
        self._right = right
        self._group = group_cols
        self._condition = condition
        self._items = [*left.item, *right.item]
        self._wide = _find_skewed_groups(left.rows, right.rows, group_cols)
        self._all_narrow = self._wide.isEmpty()

    def count_shared(self) -> CooccurrenceCounts:
        """Count the groups shared by each pair. Pairs that share only one group may be omitted."""
        left = self._left
        right = self._right
        group_cols = self._group
        group_sizes = self._wide.select(
            *group_cols, col("_right_rows").alias("group_size")
        )
        skewed_left = lookup(left.rows, group_sizes, group_cols)
        if self._all_narrow:
            counts = self._pair_up(left.rows, right.rows).groupBy(*self._items).count()
            return CooccurrenceCounts(
                counts.withColumn("met_in_sat_out", lit(False)), skewed_left.limit(0)
            )

        largest_groups = top_k(
            skewed_left, left.item, [desc("group_size"), *group_cols], 1
        )
        excluded_rows = materialize(largest_groups.drop("rank"))
        counts = lookup(
            self._count_without(excluded_rows), excluded_rows, left.item, "left"
        )
        skewed_right = lookup(
            right.rows, group_sizes, group_cols, "left_semi"
        ).withColumn("_member", lit(True))
        shares_excluded_group = coalesce(col("_member") & self._condition, lit(False))
        counts = lookup(
            counts, skewed_right, [*group_cols, *right.item], "left"
        ).select(
            *self._items,
            (col("count") + shares_excluded_group.cast("int")).alias("count"),
            shares_excluded_group.alias("met_in_sat_out"),
        )
        return CooccurrenceCounts(counts, excluded_rows)

    def meetings(self, target_pairs: DataFrame) -> DataFrame:
        """Return the joined rows for every co-occurrence of the ``target_pairs``.

        Non-skewed groups generate all their pairs and filter to the targets. Skewed groups instead
        expand each left item to its target partners and look those up in the group.
        """

        def filter_sides_by_skew(how: str) -> list[DataFrame]:
            return [
                lookup(side.rows, self._wide, self._group, how)
                for side in (self._left, self._right)
            ]

        target_pairs = target_pairs.select(*self._items)
        non_skewed_sides = (
            [self._left.rows, self._right.rows]
            if self._all_narrow
            else filter_sides_by_skew("left_anti")
        )
        non_skewed_matches = lookup(
            self._pair_up(*non_skewed_sides), target_pairs, self._items, "left_semi"
        )
        if self._all_narrow:
            return non_skewed_matches

        skewed_left, skewed_right = filter_sides_by_skew("left_semi")
        candidates = join_in_tiles(skewed_left, target_pairs, self._left.item)
        skewed_matches = lookup(
            candidates, skewed_right, [*self._group, *self._right.item]
        )
        return union_by_name(non_skewed_matches, skewed_matches.filter(self._condition))

    def _pair_up(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return _repartition_and_join(left, right, self._group).filter(self._condition)

    def _count_without(self, excluded_rows: DataFrame) -> DataFrame:
        group_cols = self._group
        remaining_left = self._left.rows.join(
            excluded_rows, [*group_cols, *self._left.item], "left_anti"
        )
        size_deltas = excluded_rows.select(*group_cols, lit(-1).alias("_left_rows"))
        group_sizes = (
            union_by_name(self._wide, size_deltas)
            .groupBy(*group_cols)
            .agg(*sums("_left_rows", "_right_rows"))
        )
        pairs = _join_salted_tiles(
            remaining_left, self._right.rows, group_cols, materialize(group_sizes)
        )
        return pairs.filter(self._condition).groupBy(*self._items).count()


def count_pairs(
    memberships: DataFrame, group_col: str, item_col: str, min_count: int = 1
) -> DataFrame:
    """Count the groups containing each item pair (``first < second``), given distinct memberships."""
    left = memberships.select(group_col, col(item_col).alias("first"))
    right = memberships.select(group_col, col(item_col).alias("second"))
    is_ordered = col("first") < col("second")
    if min_count <= 1:
        pairs = join_in_tiles(left, right, [group_col]).filter(is_ordered)
        return pairs.groupBy("first", "second").count()
    pairing = Pairing(
        PairingSide(left, ["first"]),
        PairingSide(right, ["second"]),
        [group_col],
        is_ordered,
    )
    counts = pairing.count_shared().counts
    return counts.filter(col("count") >= min_count).select("first", "second", "count")


def with_totals(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``first_total`` and ``second_total`` from a two-column (item, total) DataFrame."""
    for side in ("first", "second"):
        pairs = lookup(pairs, totals.toDF(side, f"{side}_total"), [side])
    return pairs


def union_count() -> Column:
    """Return the number of groups containing either item of a pair. Requires ``with_totals``."""
    return col("first_total") + col("second_total") - col("count")


def join_in_tiles(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Inner join on ``group_cols``, handling groups that are skewed on both sides.

    The rows of a skewed group are hashed into salt buckets on each side. Every combination of a
    left and a right bucket (a tile) gets its own join key.
    """
    skewed_groups = _find_skewed_groups(left, right, group_cols)
    if skewed_groups.isEmpty():
        return _repartition_and_join(left, right, group_cols)
    return _join_salted_tiles(left, right, group_cols, skewed_groups)


def _join_salted_tiles(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    skewed_groups: DataFrame,
) -> DataFrame:
    tile_rows = get_tile_rows(left.sparkSession)

    def count_buckets(side: str) -> Column:
        return coalesce(ceil(col(f"{side}_rows") / tile_rows), lit(1))

    def add_salt_columns(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_sizes = lookup(df, skewed_groups, group_cols, "left").filter(
            count_buckets(other_side) > 0
        )
        return with_sizes.select(
            *df.columns,
            pmod(xxhash64(*df.columns), count_buckets(side)).alias(side),
            explode(sequence(lit(0), count_buckets(other_side) - 1)).alias(other_side),
        )

    joined = _repartition_and_join(
        add_salt_columns(left, "_left", "_right"),
        add_salt_columns(right, "_right", "_left"),
        [*group_cols, "_left", "_right"],
    )
    return joined.drop("_left", "_right")


def _find_skewed_groups(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the groups that exceed the tile size on either side, with row counts per side."""
    tagged_keys = union_by_name(
        left.select(*group_cols, lit(True).alias("_is_left")),
        right.select(*group_cols, lit(False).alias("_is_left")),
    )
    group_sizes = tagged_keys.groupBy(*group_cols).agg(
        count_if("_is_left").alias("_left_rows"),
        count_if(~col("_is_left")).alias("_right_rows"),
    )
    is_skewed = greatest("_left_rows", "_right_rows") > get_tile_rows(left.sparkSession)
    return materialize(group_sizes.filter(is_skewed))


def _repartition_and_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join using all shuffle partitions, as Spark sizes tasks by input but the output is larger."""
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), list(keys)
    )

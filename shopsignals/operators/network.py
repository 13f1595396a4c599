"""Co-purchase graph analysis: connected components and PageRank centrality."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shopsignals.operators.baskets import basket_lines, compute_basket_sizes
from shopsignals.plans.components import connected_components
from shopsignals.plans.joins import symmetrize_pairs, lookup, union_by_name
from shopsignals.plans.pairs import count_pairs, union_count, with_totals
from shopsignals.plans.scratch import IterationCheckpointer, materialize
from shopsignals.plans.sizing import estimate_num_partitions
from shopsignals.session import get_slice_rows, get_tile_rows

_SLICE_KEYS = ["product_id", "slice"]


def product_groups(
    events: DataFrame, min_baskets: int = 2, min_jaccard: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Group products into connected components, each labelled with its smallest product id.

    An edge requires ``min_baskets`` shared baskets and a Jaccard index of at least ``min_jaccard``.
    """
    lines = materialize(basket_lines(events))
    pairs = with_totals(
        count_pairs(lines, "session_id", "product_id", min_baskets),
        lines.groupBy("product_id").count(),
    )
    meets_threshold = (
        col("count") * min_jaccard.denominator >= union_count() * min_jaccard.numerator
    )
    return connected_components(pairs.filter(meets_threshold)).toDF(
        "product_id", "group_id", "group_size"
    )


def compute_product_pagerank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each product's PageRank ``centrality``, weighting edges by shared basket count.

    Iteration stops when no product's residual exceeds ``tolerance`` times the teleport term, which
    bounds every value's relative error by ``tolerance``. The edges are symmetric, so Chebyshev
    acceleration applies and needs about a third of the steps of plain power iteration.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be in [0, 1) and the tolerance positive")
    with closing(_RandomWalk(materialize(basket_lines(events)))) as walk:
        return _iterate_until_converged(walk, damping, tolerance)


def _iterate_until_converged(
    walk: _RandomWalk, damping: float, tolerance: float
) -> DataFrame:
    num_products, mean_strength = walk.strengths.agg(
        count("*"), avg("strength")
    ).first()

    # Values are scaled to a mean of 1 while iterating.
    teleport = 1 - damping
    initial_value = teleport + damping * col("strength") / lit(mean_strength)
    state = walk.strengths.select(
        "product_id",
        "slices",
        initial_value.alias("value"),
        initial_value.alias("previous"),
    )
    updated_value = teleport + damping * col("inflow")
    weights = _chebyshev_weights(damping)
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(walk.steps_per_table):
            state = walk.step(state).select(
                "product_id",
                "slices",
                (
                    col("previous") + next(weights) * (updated_value - col("previous"))
                ).alias("value"),
                col("value").alias("previous"),
                updated_value.alias("stepped"),
            )
        state = checkpointer(state)
        residual = F.abs(col("stepped") - col("previous"))
        # The second term allows for double-precision rounding, which only matters for huge hubs.
        if state.filter(
            residual > tolerance * teleport + F.abs("stepped") * 1e-14
        ).isEmpty():
            return state.select(
                "product_id", (col("stepped") / num_products).alias("centrality")
            )


class _RandomWalk:
    """Propagates each product's value to its neighbours, weighted by shared basket count.

    Small baskets are aggregated into weighted edges once. Large baskets are never expanded into
    edges: each product receives the basket's pooled contributions minus its own.

    The edges are partitioned once and cached until ``close``, so a step shuffles only values. A
    hot product's edges are salted into ``slices``, and its value is replicated to each slice.
    """

    def __init__(self, lines: DataFrame) -> None:
        sized_lines = materialize(
            lookup(lines, compute_basket_sizes(lines), ["session_id"])
        )
        is_large_basket = col("size") > get_tile_rows(lines.sparkSession)
        weighted_degree = F.sum(col("size") - 1)
        self.strengths = materialize(
            sized_lines.groupBy("product_id").agg(
                weighted_degree.alias("strength"),
                count_if(is_large_basket).alias("pools"),
                ceil(weighted_degree / get_slice_rows(lines.sparkSession)).alias(
                    "slices"
                ),
            )
        )
        edges = symmetrize_pairs(
            count_pairs(
                sized_lines.filter(~is_large_basket), "session_id", "product_id"
            ),
            "first",
            "second",
        ).toDF("product_id", "target", "count")
        # Self-loops subtract a product's own contribution from the pooled totals, and carry its
        # state to the next step to avoid an extra join.
        self_loops = self.strengths.select(
            "product_id",
            col("product_id").alias("target"),
            (-col("pools")).alias("count"),
        )
        salted_edges = materialize(
            lookup(
                union_by_name(edges, self_loops), self.strengths, ["product_id"]
            ).select(
                "product_id",
                pmod(xxhash64("target"), "slices").alias("slice"),
                "target",
                (col("count") / col("strength")).alias("part"),
            )
        )
        self._pooled = None
        if not self.strengths.filter(col("pools") > 0).isEmpty():
            self._pooled = materialize(
                lookup(
                    sized_lines.filter(is_large_basket), self.strengths, ["product_id"]
                )
            )
        # With pooled baskets a step reads its input twice, so fewer steps fit into one query plan.
        self.steps_per_table = 6 if self._pooled is None else 2
        partitioned_edges = salted_edges.repartition(
            estimate_num_partitions(salted_edges.sparkSession, salted_edges.count()),
            *_SLICE_KEYS,
        )
        self._edges = partitioned_edges.sortWithinPartitions(*_SLICE_KEYS).persist()

    def close(self) -> None:
        """Unpersist the cached edges."""
        self._edges.unpersist()

    def step(self, state: DataFrame) -> DataFrame:
        """Run one propagation step, returning each product's input state and its ``inflow``."""
        state_columns = ("slices", "value", "previous")
        is_self_loop = col("target") == col("product_id")
        replicated_state = state.withColumn(
            "slice", explode(sequence(lit(0), col("slices") - 1))
        )
        contributions = self._edges.join(
            replicated_state.hint("merge"), _SLICE_KEYS
        ).select(
            "target",
            (col("value") * col("part")).alias("inflow"),
            *(when(is_self_loop, col(name)).alias(name) for name in state_columns),
        )
        if self._pooled is not None:
            basket_totals = (
                lookup(self._pooled, state, ["product_id"])
                .groupBy("session_id")
                .agg(F.sum(col("value") / col("strength")).alias("inflow"))
            )
            pooled_contributions = lookup(self._pooled, basket_totals, ["session_id"])
            contributions = union_by_name(
                contributions,
                pooled_contributions.select(
                    col("product_id").alias("target"), "inflow"
                ),
            )
        return contributions.groupBy(col("target").alias("product_id")).agg(
            *(F.sum(name).alias(name) for name in ("inflow", *state_columns))
        )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield Chebyshev weights for an iteration with real eigenvalues within ``spectral_radius``."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight

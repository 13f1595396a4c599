"""Community detection on the co-purchase graph by parallel greedy modularity merging.

Modularity compares each edge's weight with the weight expected from its endpoints' degrees, so a
best seller doesn't collapse the graph into one community. In each iteration, every community picks
the neighbour with the highest modularity gain and merges into it if that neighbour has a higher
weighted degree and proposes no move itself. The graph is then contracted, making later iterations
cheaper. Ties are broken by id, so results are deterministic.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, least, when, xxhash64

from shopsignals.functions.numbers import total
from shopsignals.operators.baskets import basket_lines
from shopsignals.plans.actions import run_concurrently
from shopsignals.plans.components import connected_components
from shopsignals.plans.joins import symmetrize_pairs, lookup
from shopsignals.plans.pairs import count_pairs, with_totals
from shopsignals.plans.ranking import top_k
from shopsignals.plans.scratch import materialize

# Convergence threshold: merging stops after an iteration with a modularity gain below this.
MIN_GAIN = Fraction(1, 1000)


class _Graph(NamedTuple):
    """A graph of communities with symmetric edges. Self-loops store intra-community weight."""

    edges: DataFrame
    weight: int
    modularity: Fraction


def detect_product_communities(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Assign a ``community_id`` to each product that shares ``min_baskets`` baskets with another.

    Greedy merging has no quality guarantee, so its result is compared with a baseline that clusters
    each product along its heaviest edge. If the baseline scores higher, merging restarts from it.
    """
    pairs = count_pairs(
        materialize(basket_lines(events)), "session_id", "product_id", min_baskets
    )
    product_graph = _materialize_graph(symmetrize_pairs(pairs, "first", "second"))
    singletons = product_graph.edges.select(
        col("first").alias("node"), col("first").alias("name")
    )
    (membership, graph), (baseline_membership, baseline_graph) = run_concurrently(
        events.sparkSession,
        lambda: _merge_communities(singletons.distinct(), product_graph),
        lambda: _cluster_by_heaviest_edges(product_graph),
    )
    if baseline_graph.modularity > graph.modularity:
        membership, _ = _merge_communities(baseline_membership, baseline_graph)

    membership = materialize(membership)
    community_ids = membership.groupBy("name").agg(F.min("node").alias("community_id"))
    return lookup(membership, community_ids, ["name"]).select(
        col("node").alias("product_id"), "community_id"
    )


def _cluster_by_heaviest_edges(graph: _Graph) -> tuple[DataFrame, _Graph]:
    heaviest_edges = top_k(graph.edges, ["first"], [desc("count"), "second"], 1)
    membership = connected_components(heaviest_edges).select(
        "node", col("component").alias("name")
    )
    return membership, _contract_graph(graph, membership)


def _merge_communities(
    membership: DataFrame, graph: _Graph
) -> tuple[DataFrame, _Graph]:
    """Merge until convergence. ``membership`` maps each product ``node`` to a community ``name``."""
    while not (moves := materialize(_moves(graph))).isEmpty():
        merged_graph = _contract_graph(graph, moves)
        gain = merged_graph.modularity - graph.modularity
        if gain > 0:
            membership = _relabel_nodes(membership, "name", moves)
            graph = merged_graph
        if gain < MIN_GAIN:
            break
    return membership, graph


def _moves(graph: _Graph) -> DataFrame:
    volumes = graph.edges.groupBy("first").agg(F.sum("count"))
    cross_edges = with_totals(
        graph.edges.filter(col("first") != col("second")), volumes
    )
    expected_weight = (
        col("first_total").cast("double") * col("second_total") / graph.weight
    )
    gains = cross_edges.withColumn("gain", col("count") - expected_weight).filter(
        col("gain") > 0
    )
    is_target_larger = (col("second_total") > col("first_total")) | (
        (col("second_total") == col("first_total")) & (col("second") < col("first"))
    )
    # Break ties by hash so a chain of equal-weight edges merges throughout, not only at one end.
    tie_break = xxhash64(least("first", "second"), greatest("first", "second"))
    proposed_moves = (
        top_k(gains, ["first"], [desc("gain"), tie_break, "second"], 1)
        .filter(is_target_larger)
        .select(col("first").alias("node"), col("second").alias("name"))
    )
    return lookup(
        proposed_moves,
        proposed_moves.select(col("node").alias("name")),
        ["name"],
        "left_anti",
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    new_labels = labels.select(col("node").alias(column), col("name").alias("new_name"))
    joined = lookup(df, new_labels, [column], "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)


def _contract_graph(graph: _Graph, labels: DataFrame) -> _Graph:
    edges = _relabel_nodes(
        _relabel_nodes(graph.edges, "first", labels), "second", labels
    )
    return _materialize_graph(
        edges.groupBy("first", "second").agg(F.sum("count").alias("count"))
    )


def _materialize_graph(edges: DataFrame) -> _Graph:
    """Materialize the edges and compute the graph's modularity in exact arithmetic."""
    edges = materialize(edges)
    communities = edges.groupBy("first").agg(
        F.sum("count").cast("decimal(18,0)").alias("volume"),
        total(when(col("first") == col("second"), col("count"))).alias("inner"),
    )
    sums = communities.agg(
        total("volume"), total("inner"), total(col("volume") * col("volume"))
    ).first()
    weight, internal_weight, sum_of_squares = map(int, sums)
    modularity = (
        Fraction(internal_weight * weight - sum_of_squares, weight**2)
        if weight
        else Fraction(0)
    )
    return _Graph(edges, weight, modularity)

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration labels every node with the lowest-hashing node among itself and its neighbours, then
merges nodes with the same label. The graph shrinks by a constant factor per iteration, so even a
long chain converges in a logarithmic number of iterations. High-degree nodes only pass through
aggregations and skew-tolerant joins. The first iteration compares node ids instead of hashes,
which immediately contracts every star centred on its smallest node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shopsignals.plans.joins import symmetrize_pairs, lookup
from shopsignals.plans.scratch import IterationCheckpointer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and its ``size`` for each ``node`` on an edge (``first``, ``second``).

    A component is identified by its smallest node.
    """
    checkpoint = IterationCheckpointer()
    edges = checkpoint(edges.select("first", "second"))
    label_mappings: list[DataFrame] = []
    while not label_mappings or not edges.isEmpty():
        label_mappings.append(
            materialize(_assign_component_labels(edges, seed=len(label_mappings)))
        )
        edges = checkpoint(_contract_edges(edges, label_mappings[-1]))

    # Later mappings are smaller, so composing them in reverse processes each row only once.
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        composed = lookup(mapping, labels.toDF("name", "final_name"), ["name"], "left")
        labels = composed.select("node", coalesce("final_name", "name").alias("name"))
    labels = materialize(labels)

    components = labels.groupBy("name").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(labels, components, ["name"]).select("node", "component", "size")


def _assign_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        rank = xxhash64(lit(seed), endpoint) if seed else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("name"))

    first_key = build_sort_key("first")
    second_key = build_sort_key("second")
    edges_by_node = symmetrize_pairs(edges, "first", "second").groupBy(
        col("first").alias("node")
    )
    return edges_by_node.agg(F.min(least(first_key, second_key))["name"].alias("name"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("first", "second"):
        edges = lookup(edges, labels.toDF(endpoint, f"{endpoint}_name"), [endpoint])
    label_cols = ("first_name", "second_name")
    remaining_edges = edges.filter(col("first_name") != col("second_name"))
    return remaining_edges.select(
        least(*label_cols).alias("first"), greatest(*label_cols).alias("second")
    ).distinct()

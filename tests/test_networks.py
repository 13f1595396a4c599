"""Tests for PageRank against an exact solution and for community detection invariants."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopsignals.queries import networks
from shopsignals.queries.shared_sql import BASKETS_CTE
from tests.helpers import make_basket, collect_sorted_rows, run_sql, write_shop


def build_adjacency_map(data_dir: str, min_baskets: int) -> dict[str, dict[str, int]]:
    adjacency = defaultdict(dict)
    sql = f"WITH {BASKETS_CTE} FROM directed_pairs WHERE count >= {min_baskets}"
    for product, neighbour, count in collect_sorted_rows(run_sql(data_dir, sql)):
        adjacency[product][neighbour] = count
    return adjacency


def write_shop_from_orders(output_dir, orders) -> str:
    rows = [
        row for i, order in enumerate(orders) for row in make_basket(f"s{i}", order)
    ]
    return write_shop(output_dir, shop_log=rows)


def find_connected_components(edges) -> dict[str, str]:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def modularity(graph, labels) -> float:
    volumes, internal_weight = Counter(), 0
    for product, neighbours in graph.items():
        volumes[labels[product]] += sum(neighbours.values())
        internal_weight += sum(
            weight
            for other, weight in neighbours.items()
            if labels[other] == labels[product]
        )
    total_volume = volumes.total() or 1
    return internal_weight / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )


def assert_pagerank(spark, data_dir: str) -> None:
    graph = build_adjacency_map(data_dir, 1)
    num_nodes = len(graph)
    weights = np.array([[graph[p].get(q, 0) for q in graph] for p in graph]).reshape(
        num_nodes, num_nodes
    )
    coefficients = np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(num_nodes, 0.15)) / num_nodes

    actual = dict(collect_sorted_rows(networks.product_pagerank(spark, data_dir)))

    assert actual == pytest.approx(dict(zip(graph, expected)), rel=0.001)


def detect_and_check_communities(
    spark, data_dir: str, min_gain: float = 0.0
) -> dict[str, str]:
    graph = build_adjacency_map(data_dir, 2)
    baseline = find_connected_components(
        (p, min(neighbours, key=lambda q: (-neighbours[q], q)))
        for p, neighbours in graph.items()
    )
    components = find_connected_components(
        (p, q) for p, neighbours in graph.items() for q in neighbours
    )

    rows = collect_sorted_rows(networks.product_communities(spark, data_dir))

    labels = dict(rows)
    assert len(rows) == len(labels) and labels.keys() == graph.keys()
    assert labels == find_connected_components(labels.items())
    assert all(
        components[product] == components[label] for product, label in labels.items()
    )
    assert modularity(graph, labels) >= modularity(graph, baseline) + min_gain - 1e-12
    return labels


def test_pagerank(spark, any_shop):
    assert_pagerank(spark, any_shop)


def test_pagerank_on_graphs_that_converge_slowly(spark, tmp_path):
    chain = [[f"link{n}", f"link{n + 1}"] for n in range(40) for _ in range(1 + n % 3)]
    star = [["hub", f"leaf{n}"] for n in range(200)]

    assert_pagerank(
        spark, write_shop_from_orders(tmp_path, chain + star + [["A", "B"]] * 300)
    )


def test_communities(spark, any_shop):
    detect_and_check_communities(spark, any_shop)


def test_communities_are_deterministic_and_not_merged_by_best_seller(spark, tmp_path):
    cliques = [[f"{prefix}{i}" for i in range(8)] for prefix in "abc"]
    best_seller_orders = [["top", product] for product in itertools.chain(*cliques)]
    data_dir = write_shop_from_orders(tmp_path, cliques * 2 + best_seller_orders * 3)

    labels = detect_and_check_communities(spark, data_dir)

    assert [{labels[product] for product in clique} for clique in cliques] == [
        {"a0"},
        {"b0"},
        {"c0"},
    ]
    assert (
        dict(collect_sorted_rows(networks.product_communities(spark, data_dir)))
        == labels
    )


def test_multiple_products_can_join_hub_community_in_one_iteration(spark, tmp_path):
    """The hubs share their heaviest edge, so the heaviest-edge baseline yields one community."""
    spokes = [[hub, f"{hub}{i}"] for hub in "AB" for i in range(30)]
    data_dir = write_shop_from_orders(tmp_path, spokes * 2 + [["A", "B"]] * 3)

    labels = detect_and_check_communities(spark, data_dir, min_gain=0.4)

    assert Counter(labels.values()) == {"A": 31, "B": 31}

"""Tests for correctness and skew handling in the shared query plan utilities."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from shopsignals.operators import affinity, baskets, lookups
from shopsignals.plans import scratch
from shopsignals.plans.actions import run_concurrently
from shopsignals.plans.components import connected_components
from shopsignals.plans.joins import lookup
from shopsignals.plans.ordered import as_of_join, rank_within_groups, with_previous_row
from shopsignals.plans.pairs import count_pairs, join_in_tiles
from shopsignals.sources.tables import read_table
from tests.helpers import assert_rows, get_executed_plan, create_df, settings

NO_COALESCING_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def create_skewed_df(spark, num_rows: int):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    range_df = spark.range(num_rows, numPartitions=16)
    return range_df.select(key.alias("key"), xxhash64("id").alias("id"))


def test_lookup_allows_aqe_skew_join_between_aggregations(spark, as_if_huge):
    df = create_skewed_df(spark, 60_000)
    joined_df = lookup(df, df.groupBy("key").count(), ["key"], "left")
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }

    with settings(spark, {**NO_COALESCING_CONF, **skew_conf}):
        assert largest_task_share(joined_df) < 0.1
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key", "count").agg(F.max("id"))
        )


def test_skewed_group_ranks_are_exact_and_spread_across_partitions(spark):
    df = create_skewed_df(spark, 180_000)
    expected_rank = row_number().over(Window.partitionBy("key").orderBy(desc("id")))

    with settings(spark, NO_COALESCING_CONF):
        ranked_df = rank_within_groups(df, ["key"], [desc("id")])
        assert largest_task_share(ranked_df) < 0.1
    assert ranked_df.count() == 180_000
    assert (
        ranked_df.withColumn("plain", expected_rank).filter("plain != rank").isEmpty()
    )


def test_with_previous_row_deduplicates_small_and_skewed_groups(spark, as_if_huge):
    rows = [
        ("small", 1),
        ("small", 1),
        ("small", 2),
        *[("hot", 5)] * 50,
        ("hot", 3),
        ("hot", 8),
    ]

    lagged_df = with_previous_row(
        create_df(spark, "key string, time int", rows), ["key"], ["time"]
    )

    assert_rows(
        lagged_df.select("key", "time", col("previous.time").alias("before")),
        [
            ("small", 1, None),
            ("small", 2, 1),
            ("hot", 3, None),
            ("hot", 5, 3),
            ("hot", 8, 5),
        ],
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join_matches_nearest_event(spark, as_if_huge, forward, inclusive):
    rng = random.Random(1)
    probes = [(rng.choice("aaab"), rng.choice([None, *range(30)])) for _ in range(60)]
    events = [("a", time) for time in [None, *rng.sample(range(30), 5)]] + [("c", 1)]

    def find_nearest(key, time):
        if time is None:
            return None
        times = [
            t
            for k, t in events
            if k == key and t is not None and (inclusive or t != time)
        ]
        if forward:
            return min((t for t in times if t >= time), default=None)
        return max((t for t in times if t <= time), default=None)

    matched_df = as_of_join(
        create_df(spark, "key string, asked int", probes),
        create_df(spark, "key string, seen int", events),
        ["key"],
        ("asked", "seen"),
        forward,
        inclusive,
    )

    assert_rows(
        matched_df.select("key", "asked", "match.seen"),
        [(*p, find_nearest(*p)) for p in probes],
    )


def test_tiled_join_spreads_large_group_across_partitions(spark):
    members_df = spark.range(1500).select(lit("bulk").alias("group"), "id")

    with settings(spark, NO_COALESCING_CONF):
        pairs_df = join_in_tiles(
            members_df, members_df.withColumnRenamed("id", "other"), ["group"]
        )
        assert largest_task_share(pairs_df) < 0.2
        assert pairs_df.distinct().count() == pairs_df.count() == 1500**2


@pytest.mark.parametrize("min_count", [1, 2, 3])
def test_pair_counts_are_exact_when_large_groups_overlap(spark, as_if_huge, min_count):
    rng = random.Random(2)
    groups = [
        sorted(rng.sample(range(25), size))
        for size in [1, 2, 3, 3, 4, 9, 9, 20, 25] * 2
    ]
    members = [
        (group_id, item) for group_id, items in enumerate(groups) for item in items
    ]
    expected = Counter(
        pair for items in groups for pair in itertools.combinations(items, 2)
    )

    counts_df = count_pairs(
        create_df(spark, "group int, item int", members), "group", "item", min_count
    )

    assert_rows(
        counts_df, [(*pair, n) for pair, n in expected.items() if n >= min_count]
    )


def test_full_catalogue_basket_avoids_pair_explosion(spark):
    """Generating all five billion pairs in this basket would take hours."""

    def create_purchases(session_id: str, num_products: int):
        return spark.range(num_products).select(
            lit(session_id).alias("session_id"),
            format_string("p%06d", "id").alias("product_id"),
            lit("purchase").alias("event_type"),
        )

    log_df = create_purchases("bulk", 100_000).union(create_purchases("small", 3))

    assert baskets.association_rules(log_df).count() == 6
    assert_rows(
        baskets.product_partners(log_df).groupBy("partner_count").count(),
        [(99_999, 100_000)],
    )


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1999, leaf) for leaf in range(1000, 1300)]
    edges_df = create_df(spark, "first int, second int", [*chain, *star, (5000, 5000)])

    components_df = connected_components(edges_df).groupBy("component", "size").count()

    assert_rows(components_df, [(0, 401, 401), (1000, 301, 301), (5000, 1, 1)])


def test_profiles_push_down_filters_and_apply_top_n_before_shuffle(spark, small_shop):
    scores_df = affinity.compute_product_scores(
        read_table(spark, small_shop, "shop_log")
    )

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(affinity.build_profiles(scores_df))

    assert "In(event_type, [cart,purchase,view])" in plan
    assert (
        "ReadSchema: struct<user_id:string,product_id:string,event_type:string>" in plan
    )
    assert "row_number(), 5, Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_single_lookup_uses_predicate_pushdown(spark, small_shop):
    request_df = lookups.create_single_request(spark, "recommend", "u7")
    profiles_df = read_table(spark, small_shop, "stored_profiles")

    assert "EqualTo(user_id,u7)" in get_executed_plan(
        lookups.recommendations(request_df, profiles_df)
    )


def test_materialized_tables_persist_in_shared_folder_until_scope_exit(spark):
    with scratch.scratch_scope(spark):
        file = Path(urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(scratch.get_shared_folder(spark)).path)
        assert file.exists()
    assert not file.exists()


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer(spark.range(3))
    file = Path(urlparse(first_df.inputFiles()[0]).path)

    second_df = checkpointer(first_df.filter("id > 0"))

    assert not file.exists() and second_df.count() == 2


def test_concurrent_actions_preserve_result_order_and_scratch_scope(spark):
    def materialize_and_get_path() -> Path:
        return Path(urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path)

    with scratch.scratch_scope(spark):
        file, count = run_concurrently(
            spark, materialize_and_get_path, spark.range(5).count
        )
        assert file.exists() and count == 5
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

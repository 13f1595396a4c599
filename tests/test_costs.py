"""Shuffle volume scales with a step's input, not with stored history or group size squared."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest

from shopsignals.jobs import incremental, weekly_history
from shopsignals.operators import campaign, recommend
from shopsignals.session import TILE_ROWS_KEY
from shopsignals.sources.store import Store
from shopsignals.sources.tables import read_table, read_tables, stream_table
from shopsignals.streaming import carts, clean_log, leaders, pairs, recoveries, visits
from tests.event_log import capture_spark_events, sum_shuffle_writes
from tests.helpers import (
    at,
    day,
    append_input_file,
    make_event,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    settings,
)
from tests.test_rules import profile


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_shuffled_rows(
    spark, event_log_dir: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the number of shuffle records written, from the Spark event log."""
    return sum_shuffle_writes(
        capture_spark_events(spark, event_log_dir, action), "Records"
    )


def make_merge_job(merge_fn):
    def run_job(spark, shop: str, output: str) -> None:
        log = read_table(spark, shop, "shop_log")
        incremental.merge_deliveries(log, Store(spark, output), merge_fn, batches=1)

    return run_job


def streaming(start_query, *static_table_names: str):
    def run_job(spark, shop: str, output: str) -> None:
        static_dfs = [create_df(spark, name, []) for name in static_table_names]
        start_query(
            stream_table(spark, shop, "shop_log"), *static_dfs, output
        ).awaitTermination()

    return run_job


INCREMENTAL_JOBS = {
    "scores": make_merge_job(incremental.add_scores),
    "pairs": make_merge_job(incremental.add_co_purchases),
    "history": make_merge_job(weekly_history.add_weeks),
    "live pairs": streaming(pairs.start),
    "alerts": streaming(carts.start_alerts, "stored_profiles"),
    "visits": streaming(visits.start),
    "profiles": streaming(leaders.start_profiles),
    "clean log": streaming(clean_log.start),
}


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_small_batch_shuffle_volume_is_independent_of_store_size(spark, tmp_path, name):
    def make_user_events(num_users: int, suffix: str, load_date) -> list[tuple]:
        steps = [("cart", "a", 0), ("purchase", "b", 90), ("purchase", "c", 90)]
        return [
            make_event(
                f"{event_type}{n}",
                f"u{n}",
                f"{product}{n}{suffix}",
                event_type,
                at(minute),
                loaded=load_date,
            )
            for n in range(num_users)
            for event_type, product, minute in steps
        ]

    def measure_shuffled_rows(num_users: int) -> int:
        shop = tmp_path / str(num_users)
        job_args = (spark, str(shop), str(shop / "output"))
        append_input_file(shop, "shop_log", make_user_events(num_users, "", day(0)))
        INCREMENTAL_JOBS[name](*job_args)
        append_input_file(shop, "shop_log", make_user_events(20, " late", day(1)))
        return count_shuffled_rows(
            spark, shop / "events", lambda: INCREMENTAL_JOBS[name](*job_args)
        )

    assert 0 < measure_shuffled_rows(3000) <= 1.1 * measure_shuffled_rows(300)


def test_similar_users_shuffle_is_linear_in_user_count_for_long_profiles(
    spark, tmp_path
):
    def measure_shuffled_rows(num_users: int) -> int:
        product_lists = (
            [f"{n // 2}-{position}" for position in range(7)] + [f"only {n}"]
            for n in range(num_users)
        )
        rows = [
            profile(
                f"u{n:04}", *((product, 1) for product in ["best", "second", *products])
            )
            for n, products in enumerate(product_lists)
        ]

        def assert_similar_users() -> None:
            similar_users_df = recommend.find_similar_users(
                create_df(spark, "stored_profiles", rows), k=2
            )
            assert collect_sorted_rows(similar_users_df)[198:200] == [
                ("u0099", 1, "u0098", 9),
                ("u0099", 2, "u0000", 2),
            ]

        return count_shuffled_rows(
            spark, tmp_path / str(num_users), assert_similar_users
        )

    assert measure_shuffled_rows(2000) <= 2.1 * measure_shuffled_rows(1000)


def test_join_key_skewed_in_sends_and_purchases_is_split_across_tasks(spark, tmp_path):
    append_input_file(
        tmp_path,
        "campaign_sends",
        [(n, "guest", "A", "flag", at(n)) for n in range(60)],
    )
    purchases = [
        make_event("s", "guest", "A", "purchase", at(100 + n)) for n in range(60)
    ]
    append_input_file(tmp_path, "shop_log", purchases)
    input_streams = [
        stream_table(spark, str(tmp_path), name)
        for name in ("campaign_sends", "shop_log")
    ]

    with settings(spark, {TILE_ROWS_KEY: "10"}):
        recoveries.start(*input_streams, str(tmp_path / "output")).awaitTermination()

    matches_df = Store(spark, tmp_path / "output").read(recoveries.RECOVERED_CARTS)
    rows_per_task = [
        count
        for _, count in matches_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 3600 > 2 * max(rows_per_task)


def test_unique_targets_are_flagged_without_extra_shuffle(spark, small_shop):
    tables = read_tables(spark, small_shop, "shop_log", "stored_profiles")

    flagged_df = campaign.build_campaign(*tables)

    assert get_executed_plan(flagged_df).count("Exchange hashpartitioning") == 5

"""Test that streaming matches batch despite out-of-order events, restarts and replayed batches."""

from __future__ import annotations

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from shopsignals.jobs.serving import PAIRS
from shopsignals.operators.affinity import explode_profiles
from shopsignals.queries import affinity, baskets, lookups, streams
from shopsignals.reporting import JobError
from shopsignals.sources.store import Store
from shopsignals.sources.tables import read_table, stream_table
from shopsignals.streaming import (
    carts,
    clean_log,
    discounts,
    leaders,
    pairs,
    recoveries,
    runner,
    visits,
)
from tests.helpers import (
    assert_rows,
    at,
    append_input_file,
    make_event,
    get_executed_plan,
    create_df,
    run_sql,
)
from tests.odd_shop import generate_edge_case_tables


@contextmanager
def crashing(after_publishing: bool):
    """Fail a micro-batch just before or just after its commit, so that Spark will replay it."""
    original_publish = Store._publish

    def fail_publish(store, manifest):
        if after_publishing:
            original_publish(store, manifest)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(Store, "_publish", fail_publish):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


@pytest.fixture
def bumpy_run(spark, tmp_path):
    """Stream the unordered edge-case dataset in three chunks with two injected failures."""

    def run_with_failures(start_query, *source_tables: str, static_dfs=()) -> Store:
        tables = generate_edge_case_tables()
        output_path = str(tmp_path / "output")

        def process_available_data() -> None:
            stream_dfs = [
                stream_table(spark, str(tmp_path), name) for name in source_tables
            ]
            start_query(*stream_dfs, *static_dfs, output_path).awaitTermination()

        for chunk_index in range(3):
            for name in source_tables:
                append_input_file(tmp_path, name, tables[name][chunk_index::3])
            if chunk_index < 2:
                with crashing(after_publishing=chunk_index == 1):
                    process_available_data()
            process_available_data()
        return Store(spark, output_path)

    return run_with_failures


def test_clean_log_matches_batch(bumpy_run, odd_shop):
    store = bumpy_run(clean_log.start, "shop_log")

    clean_df = store.read(clean_log.CLEAN_EVENTS)
    assert_rows(clean_df, run_sql(odd_shop, streams.CLEAN_EVENTS_SQL))
    invalid_rows_sql = """
        FROM shop_log
        WHERE event_time IS NULL OR coalesce(event_type, '') NOT IN ('view', 'cart', 'purchase')
    """
    assert_rows(
        store.read(clean_log.INVALID_ROWS).drop("reason"),
        run_sql(odd_shop, invalid_rows_sql),
    )


def test_profiles_match_batch(bumpy_run, odd_shop):
    store = bumpy_run(leaders.start_profiles, "shop_log")

    assert_rows(
        store.read(leaders.LIVE_PROFILES), run_sql(odd_shop, affinity.USER_PROFILES_SQL)
    )


def test_trending_matches_batch(bumpy_run, odd_shop):
    entries_df = explode_profiles(
        bumpy_run(leaders.start_trending, "shop_log").read(leaders.TRENDING)
    )

    assert_rows(
        entries_df.select("window_start", "rank", "product_id", "score"),
        run_sql(odd_shop, streams.WINDOW_LEADERS_SQL),
    )


def test_pairs_match_batch(bumpy_run, odd_shop):
    store = bumpy_run(pairs.start, "shop_log")

    assert_rows(
        store.read(PAIRS).drop("added_count"),
        run_sql(odd_shop, baskets.PAIR_COUNTS_SQL),
    )


def test_visits_match_batch(bumpy_run, odd_shop):
    store = bumpy_run(visits.start, "shop_log")

    assert_rows(store.read(visits.VISITS), run_sql(odd_shop, streams.USER_VISITS_SQL))


def test_alerts_match_batch(spark, bumpy_run, odd_shop):
    profiles_df = read_table(spark, odd_shop, "stored_profiles")
    store = bumpy_run(carts.start_alerts, "shop_log", static_dfs=[profiles_df])
    carts.flush_pending_alerts(store, profiles_df)

    assert_rows(
        store.read(carts.ALERTS_TABLE), run_sql(odd_shop, streams.STANDING_ALERTS_SQL)
    )


def test_recoveries_match_batch(bumpy_run, odd_shop):
    store = bumpy_run(recoveries.start, "campaign_sends", "shop_log")

    expected = run_sql(odd_shop, streams.RECOVERED_CARTS_SQL)
    assert_rows(store.read(recoveries.RECOVERED_CARTS), expected)


def test_discounts_match_batch(spark, bumpy_run, odd_shop):
    profiles_df = read_table(spark, odd_shop, "stored_profiles")
    store = bumpy_run(discounts.start, "lookup_requests", static_dfs=[profiles_df])

    expected = run_sql(odd_shop, lookups.TIMED_DISCOUNT_DECISIONS_SQL)
    assert_rows(store.read(discounts.DECISIONS), expected)


def test_alert_fires_after_one_hour_and_is_retracted_by_late_arriving_purchase(
    spark, tmp_path
):
    output_path = str(tmp_path / "output")
    profiles_df = create_df(spark, "stored_profiles", [])

    def ingest_and_count_alerts(*rows) -> int:
        append_input_file(tmp_path, "shop_log", rows)
        log_df = stream_table(spark, str(tmp_path), "shop_log")
        carts.start_alerts(log_df, profiles_df, output_path).awaitTermination()
        return Store(spark, output_path).read(carts.ALERTS_TABLE).count()

    clock_skewed_event = make_event("other", "bo", "B", "view", at(2 * 24 * 60))
    assert (
        ingest_and_count_alerts(
            make_event("s", "ann", "A", "cart", at(0)), clock_skewed_event
        )
        == 0
    )
    assert ingest_and_count_alerts(make_event("other", "bo", "B", "view", at(61))) == 1
    assert (
        ingest_and_count_alerts(make_event("s", "ann", "A", "purchase", at(60.5))) == 1
    )
    assert ingest_and_count_alerts(make_event("s", None, None, "purchase", at(60))) == 0
    assert ingest_and_count_alerts(make_event("s", "ann", "A", "cart", at(0))) == 0


def test_merges_use_adaptive_execution_to_handle_skew(spark, odd_shop, tmp_path):
    plans = []

    def process_stateless_batch(batch_df, txn) -> None:
        plans.append(get_executed_plan(batch_df.groupBy("user_id").count()))

    def process_stateful_batch(batch_df, txn) -> None:
        process_stateless_batch(runner.materialize_batch(batch_df, txn), txn)

    log_df = stream_table(spark, odd_shop, "shop_log")
    runner.start(
        log_df, str(tmp_path / "plain"), process_stateless_batch, None
    ).awaitTermination()
    runner.start(
        log_df.distinct(), str(tmp_path / "state"), process_stateful_batch, None
    ).awaitTermination()

    assert [plan.startswith("AdaptiveSparkPlan") for plan in plans] == [True, True]


def test_existing_output_without_checkpoint_is_rejected(spark, odd_shop, store):
    with store.commit(batch=7):
        pass

    with pytest.raises(JobError, match="_checkpoint"):
        pairs.start(stream_table(spark, odd_shop, "shop_log"), store.root)

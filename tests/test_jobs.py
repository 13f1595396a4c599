"""Tests for batch job outputs, failure recovery and idempotency."""

from __future__ import annotations

import csv
import itertools
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr

from shopsignals.jobs import (
    affinity_profiles,
    all_phases,
    answers,
    cart_campaign,
    erasure,
    handover,
    incremental,
    ingest,
    market_basket,
    serving,
    staging,
    weekly_history,
)
from shopsignals.queries import baskets, campaign, loading, lookups, upkeep
from shopsignals.reporting import JobError
from shopsignals.sources.logs import read_log
from shopsignals.sources.store import Store
from shopsignals.sources.tables import read_table, read_tables
from tests.helpers import (
    assert_rows,
    make_basket,
    day,
    make_event,
    create_df,
    create_log_df,
    run_sql,
)


def read_csv_rows(store: Store, table_name: str) -> list[list[str]]:
    """Read a published CSV table without Spark and return the header followed by all records."""
    paths = sorted(Path(store.root, table_name).rglob("*.csv"))
    files = [list(csv.reader(path.read_text().splitlines())) for path in paths]
    return [files[0][0], *(record for lines in files for record in lines[1:])]


@contextmanager
def stopped_at_commit(number: int):
    """Interrupt the job at the given commit, after writing its files but before publishing them."""
    original_publish = Store._publish
    commit_counter = itertools.count(1)

    def publish_or_interrupt(store, manifest):
        if next(commit_counter) == number:
            raise InterruptedError
        original_publish(store, manifest)

    with mock.patch.object(Store, "_publish", publish_or_interrupt), pytest.raises(
        InterruptedError
    ):
        yield


def test_basket_job_overwrites_output_and_reports_metrics(spark, store):
    market_basket.run(create_log_df(spark, make_basket("old", "XY")), store)
    rows = (
        make_basket("s1", "BCC")
        + make_basket("s2", "ABC")
        + [make_event("s3", "u", "A", "view")]
    )

    metrics = market_basket.run(create_log_df(spark, rows), store)

    assert metrics == {
        "rows_loaded": 7,
        "purchase_events": 6,
        "multi_product_sessions": 2,
    }
    assert read_csv_rows(store, "top_products_csv") == [
        ["product_id", "count"],
        ["B", "2"],
        ["C", "2"],
        ["A", "1"],
    ]
    assert read_csv_rows(store, "top_pairs_csv") == [
        ["product_1", "product_2", "count"],
        ["B", "C", "2"],
        ["A", "B", "1"],
        ["A", "C", "1"],
    ]


def test_basket_job_writes_nothing_without_multi_product_baskets(spark, store):
    with pytest.raises(JobError):
        market_basket.run(create_log_df(spark, make_basket("s1", "AA")), store)

    assert not Path(store.root).exists()


def test_affinity_job_exports_all_users_in_every_format(spark, store):
    log_df = create_log_df(
        spark, [make_event("s", f"u{i}", "A", "cart") for i in range(6000)]
    )

    metrics = affinity_profiles.run(log_df, store)

    assert metrics["unique_users"] == 6000
    assert metrics["top_10_products"] == [{"product_id": "A", "user_count": 6000}]
    for file_format in affinity_profiles.PROFILE_EXPORTS:
        assert affinity_profiles.read_export(store, file_format).count() == 6000
    header, *records = read_csv_rows(store, "top_products_csv")
    assert header == ["user_id", "product_id", "score", "rank"]
    assert len(records) == 6000 and ["u7", "A", "3", "1"] in records


def test_campaign_job_writes_csv_per_flag_even_when_empty(spark, store):
    rows = [make_event("s1", "ann", "A", "cart")] * 2 + [
        make_event("s2", "bo", "B", "cart")
    ]
    profiles_df = create_df(spark, "stored_profiles", [("bo", [])])

    metrics = cart_campaign.run(
        create_log_df(spark, rows + make_basket("s2", "B")), profiles_df, store
    )

    header = ["user_id", "product_id", "campaign_flag"]
    record = ["ann", "A", "Standard_Reminder"]
    assert read_csv_rows(store, "campaign_csv") == [header, record]
    assert read_csv_rows(store, "standard_reminder_csv") == [header, record]
    assert read_csv_rows(store, "high_discount_csv") == [header]
    assert [segment["pct"] for segment in metrics.pop("segments")] == [0.0, 100.0]
    assert metrics == {
        "cart_events": 3,
        "purchase_sessions": 1,
        "abandonment_events": 2,
        "abandonment_pairs": 1,
        "profiles_read": 1,
    }


def test_send_list_union_contains_all_messages(spark, odd_shop, store):
    tables = read_tables(
        spark, odd_shop, "shop_log", "stored_profiles", "campaign_sends"
    )

    cart_campaign.publish_send_list(*tables, store)

    discounts_df, reminders_df = map(
        store.read, cart_campaign.MESSAGES_CSV_BY_FLAG.values()
    )
    assert_rows(
        discounts_df.union(reminders_df),
        run_sql(odd_shop, campaign.CAMPAIGN_SEND_LIST_SQL),
    )


def test_lookup_job_handles_all_request_types(spark, odd_shop, store):
    tables = read_tables(
        spark, odd_shop, "lookup_requests", "stored_profiles", "stored_pairs"
    )

    metrics = answers.run(*tables, store)

    assert 0 < metrics["answered"] < metrics["requests"] == 250
    for table, sql in [
        (answers.REPLIES, lookups.REPLIES_SQL),
        (answers.RECOMMENDATIONS, lookups.USER_RECOMMENDATIONS_SQL),
        (answers.DISCOUNT_DECISIONS, lookups.DISCOUNT_DECISIONS_SQL),
        (answers.BOUGHT_TOGETHER, lookups.BOUGHT_TOGETHER_SQL),
        (answers.INTERESTED_USERS, lookups.INTERESTED_USERS_SQL),
    ]:
        assert_rows(store.read(table), run_sql(odd_shop, sql))


def test_pipeline_recovers_from_interruption_in_every_phase(spark, odd_shop, tmp_path):
    log_df = read_table(spark, odd_shop, "shop_log")
    output_dir = str(tmp_path)
    all_phases.run(
        create_log_df(spark, [make_event("s", "earlier", "A", "cart")]),
        output_dir,
        "monday",
    )

    for commit in (1, 2, 2, 2):
        with stopped_at_commit(commit):
            all_phases.run(log_df, output_dir, "tuesday")
    reports = all_phases.run(log_df, output_dir, "tuesday")

    assert [phase for phase, metrics in reports.items() if metrics] == ["campaign"]
    assert_rows(
        Store(spark, f"{output_dir}/campaign").read(cart_campaign.CAMPAIGN_CSV),
        run_sql(odd_shop, campaign.FRESH_PROFILE_CAMPAIGN_SQL),
    )
    top_pairs_sql = f"""
        SELECT product_1, product_2, count, 0 FROM ({baskets.TOP_PRODUCTS_AND_PAIRS_SQL})
        WHERE list_name = 'pairs'
    """
    assert_rows(
        Store(spark, f"{output_dir}/store").read(serving.PAIRS),
        run_sql(odd_shop, top_pairs_sql),
    )


def test_rejected_or_interrupted_load_leaves_both_tables_unchanged(spark, store):
    def load_export(profiles_json: str, count: str) -> str:
        files_df = create_df(spark, "profile_files", [("f", day(0), profiles_json)])
        pairs_df = create_df(spark, "pair_rows", [("A", "B", count, day(0))])
        return serving.load_exports(store, files_df, pairs_df)[0]["status"]

    assert load_export('{"user_id": "ann"}', "1") == "loaded"
    assert load_export('{"user_id": "bo"}', "two") == "bad_count"
    with stopped_at_commit(1):
        load_export('{"user_id": "bo"}', "2")

    assert_rows(Store(spark, store.root).read(serving.PROFILES), [("ann", None)])
    assert_rows(Store(spark, store.root).read(serving.PAIRS), [("A", "B", 1, 0)])


def test_upsert_with_duplicate_user_leaves_table_unchanged(spark, store):
    serving.load_tables(
        store, profiles=create_df(spark, "stored_profiles", [("ann", None)])
    )

    with pytest.raises(JobError, match="bo"):
        serving.upsert_profiles(
            store, create_df(spark, "stored_profiles", [("bo", []), ("bo", [])])
        )

    assert_rows(Store(spark, store.root).read(serving.PROFILES), [("ann", None)])


def test_staging_reports_unreadable_files_and_skipped_records(spark, odd_shop, store):
    pairs_df = create_df(
        spark, "pair_rows", [("A", "B", "1", day(0)), ("", "B", "1", day(0))]
    )

    files_df = read_table(spark, odd_shop, "profile_files")
    assert staging.stage_profiles(files_df, store) == {"unreadable_files": 2}
    assert staging.stage_pairs(pairs_df, store) == {"rows_read": {"2025-03-03": 2}}


def test_ingest_loads_or_quarantines_each_record_exactly_once(spark, odd_shop, store):
    lines_df = read_table(spark, odd_shop, "log_lines")

    assert ingest.run(lines_df.filter("file_name = 'file-0'"), store)["files"] == 1
    with stopped_at_commit(1):
        ingest.run(lines_df, store)
    assert ingest.run(lines_df, store)["files"] == 4
    assert ingest.run(lines_df, store) == {
        "files": 0,
        "lines": 0,
        "loaded": 0,
        "quarantined": 0,
    }

    loaded_df, quarantined_df = (
        store.read(table).select("file_name", "line_no")
        for table in (ingest.EVENTS_TABLE, ingest.QUARANTINE)
    )
    expected_df = lines_df.filter("line_no > 1 AND line_text != ''").drop("line_text")
    assert_rows(loaded_df.union(quarantined_df), expected_df)


@pytest.mark.parametrize(
    "merge, table, sql",
    [
        (incremental.add_scores, incremental.SCORES, upkeep.DATED_SCORES_SQL),
        (incremental.add_co_purchases, serving.PAIRS, upkeep.MERGED_PAIRS_SQL),
        (
            incremental.add_funnel_days,
            incremental.DAILY_FUNNEL,
            upkeep.DAILY_FUNNEL_SQL,
        ),
    ],
    ids=["scores", "pairs", "funnel"],
)
def test_restart_merges_each_delivery_exactly_once(
    spark, odd_shop, store, merge, table, sql
):
    log_df, pairs_df = read_tables(spark, odd_shop, "shop_log", "stored_pairs")
    serving.load_tables(store, pairs=pairs_df)

    with stopped_at_commit(2):
        incremental.merge_deliveries(log_df, store, merge, batches=4)
    store = Store(spark, store.root)
    incremental.merge_deliveries(log_df, store, merge, batches=2)

    assert incremental.merge_deliveries(log_df, store, merge)["new_deliveries"] == 0
    assert_rows(store.read(table), run_sql(odd_shop, sql))


def test_task_retries_do_not_create_duplicates(spark, odd_shop, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    log_df, lines_df = (
        df.mapInArrow(fail_first_attempt, df.schema)
        for df in read_tables(spark, odd_shop, "shop_log", "log_lines")
    )

    incremental.merge_deliveries(log_df, store, incremental.add_scores, batches=2)
    ingest.run(lines_df, store)

    assert_rows(
        store.read(incremental.SCORES), run_sql(odd_shop, upkeep.DATED_SCORES_SQL)
    )
    events_df = store.read(ingest.EVENTS_TABLE).drop("load_date")
    assert_rows(events_df, run_sql(odd_shop, loading.LOADED_EVENTS_SQL))


def test_late_event_rewrites_only_its_date_partition(spark, store):
    on_time_events = [
        make_event("s", "u", "A", "view", loaded=day(0)),
        make_event("s", "u", "A", "cart"),
    ]
    log_df = create_log_df(
        spark, [*on_time_events, make_event("s", "u", "A", "view", loaded=day(9))]
    ).withColumn(
        "event_time", expr("event_time + make_dt_interval(int(event_type = 'cart'))")
    )

    first_delivery_df = log_df.filter(col("load_date") == day(0))
    incremental.merge_deliveries(first_delivery_df, store, incremental.add_funnel_days)
    monday_path, tuesday_path = store.locations()["daily_funnel"]
    incremental.merge_deliveries(log_df, store, incremental.add_funnel_days)

    assert (
        store.superseded() == [monday_path]
        and tuesday_path in store.locations()["daily_funnel"]
    )
    assert_rows(
        store.read(incremental.DAILY_FUNNEL),
        [(day(0), "toys", 2, 0, 0, 1), (day(1), "toys", 0, 1, 0, 1)],
    )


def test_weekly_job_updates_partial_weeks_incrementally(spark, odd_shop, store):
    log_df = read_table(spark, odd_shop, "shop_log")

    first_week_paths = []
    for start, end in itertools.pairwise([-9, 6, 8, 14, 23, 24, 30, 99]):
        batch_df = log_df.filter(col("load_date").between(day(start), day(end - 1)))
        weekly_history.run(batch_df, store, batches=1)
        first_week_paths.append(store.locations()["campaign_changes"][0])

    assert weekly_history.run(log_df, store)["new_deliveries"] == 0
    assert len(set(first_week_paths[1:])) == 1
    for table, sql in [
        (weekly_history.CURRENT_CAMPAIGN, campaign.FRESH_PROFILE_CAMPAIGN_SQL),
        (weekly_history.PROFILE_HISTORY, upkeep.PROFILE_HISTORY_SQL),
        (weekly_history.CAMPAIGN_CHANGES, upkeep.CAMPAIGN_CHANGES_SQL),
    ]:
        assert_rows(store.read(table), run_sql(odd_shop, sql))
    with pytest.raises(JobError, match="before the last week"):
        weekly_history.run(
            create_log_df(spark, [make_event("s", "u", "A", "cart", loaded=day(-30))]),
            store,
        )


def test_multiple_ingests_produce_exact_downstream_counts(spark, store, tmp_path):
    def ingest_file(index: int) -> None:
        header = "session_id,user_id,item_id,event_type,timestamp,category"
        lines = [(f"file-{index}", 1, header), (f"file-{index}", 2, "s,ann,A,view,,")]
        ingest.run(create_df(spark, "log_lines", lines), store, day(index))

    with stopped_at_commit(1):
        ingest_file(0)
    for index in range(9):
        ingest_file(index)
    scores_store = Store(spark, str(tmp_path / "scores"))
    incremental.merge_deliveries(
        read_log(spark, store.root), scores_store, incremental.add_scores
    )

    assert read_log(spark, f"{store.root}/events").count() == 9
    assert_rows(
        scores_store.read(incremental.SCORES), [("ann", "A", 9, day(0), day(8))]
    )


def test_resumed_handover_publishes_only_latest_files(spark, odd_shop, tmp_path):
    lines_df = read_table(spark, odd_shop, "log_lines")
    output_dir = str(tmp_path)
    handover.run(lines_df.filter("file_name = 'file-0'"), output_dir)

    for commit in (1, 3):
        with stopped_at_commit(commit):
            handover.run(lines_df, output_dir)
    reports = handover.run(lines_df, output_dir)

    assert reports["ingest"]["files"] == 0 and reports["baskets"] is None
    _, *records = read_csv_rows(Store(spark, f"{output_dir}/campaign"), "campaign_csv")
    assert_rows(records, run_sql(odd_shop, loading.DELIVERED_CAMPAIGN_SQL))


def test_erasure_redacts_user_ids_and_preserves_events(spark, store, tmp_path):
    rows = [
        *make_basket("s1", "AB", "gone"),
        make_event("s2", "edge", "A", "wish", loaded=day(1)),
    ]
    log_df = create_log_df(
        spark, [*rows, make_event("s3", None, "A", "view", loaded=day(28))]
    )
    profiles_df = create_df(
        spark, "stored_profiles", [("gone", None), ("edge", None), ("never", None)]
    )
    sends_df = create_df(
        spark, "campaign_sends", [(1, "gone", "A", "High_Discount", None)]
    )
    requests_df = create_df(
        spark, "lookup_requests", [(1, "x", "never"), (1, "x", "never"), (2, "x")]
    )

    with stopped_at_commit(1):
        erasure.run(log_df, profiles_df, sends_df, requests_df, store)
    erasure.run(log_df, profiles_df, sends_df, requests_df, store)

    expected_receipt = [("gone", day(0), 2, 1, 1, 0), ("never", None, 0, 1, 0, 2)]
    assert_rows(spark.read.parquet(f"{store.root}/receipt"), expected_receipt)
    redacted_dfs = [store.read(table) for table in erasure.REDACTED_TABLES.values()]
    user_ids = [
        sorted((row.user_id for row in df.collect()), key=str) for df in redacted_dfs
    ]
    assert user_ids == [[None, None, None, "edge"], ["edge"], [], [None]]
    assert_rows(redacted_dfs[0].drop("user_id"), log_df.drop("user_id"))
    assert (
        erasure.run(*redacted_dfs, Store(spark, str(tmp_path / "again")))["users"] == 0
    )

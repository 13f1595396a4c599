"""Large batches look up their stored rows without broadcasting all their keys."""

from __future__ import annotations

from shopsignals.jobs import weekly_history
from shopsignals.plans.joins import BROADCAST_KEY_BYTES, split_by_keys
from tests.event_log import broadcast_rows, capture_spark_events
from tests.helpers import assert_rows, day, make_event, create_df, create_log_df


def test_keys_above_size_threshold_are_not_broadcast(spark, tmp_path):
    schema = "user_id string, product_id string"
    matched_rows = [("u", "A"), ("u", "A"), (None, "B")]
    unmatched_rows = [("B", None), ("", "B"), (None, None)]
    df = create_df(spark, schema, matched_rows + unmatched_rows)
    keys_df = create_df(spark, schema, matched_rows)

    def assert_split() -> None:
        matched_df, unmatched_df = split_by_keys(df, keys_df, BROADCAST_KEY_BYTES + 1)
        assert_rows(matched_df, matched_rows)
        assert_rows(unmatched_df, unmatched_rows)

    assert not broadcast_rows(
        capture_spark_events(spark, tmp_path / "events", assert_split)
    )


def test_weekly_update_looks_up_score_increments_in_store_once(spark, tmp_path, store):
    def make_week_events(week_index: int) -> list[tuple]:
        return [
            make_event(
                f"s{n}",
                f"u{n % 2}",
                f"{2 - week_index}-{n:04}",
                "view",
                loaded=day(7 * week_index),
            )
            for n in range(2000)
        ]

    weekly_history.run(create_log_df(spark, make_week_events(0)), store)
    log = create_log_df(spark, make_week_events(0) + make_week_events(1))

    events = capture_spark_events(
        spark, tmp_path / "events", lambda: weekly_history.run(log, store)
    )

    assert sum(broadcast_rows(events)) < 1.5 * 2000
    assert store.read(weekly_history.PROFILE_HISTORY).count() == 4

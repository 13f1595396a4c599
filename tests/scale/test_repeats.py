"""Duplicate event detection is exact, and task size does not grow with the log."""

from __future__ import annotations

import pytest

from shopsignals.operators import monitoring, quality
from shopsignals.session import TASK_ROWS_KEY
from tests.event_log import capture_spark_events, get_task_metrics
from tests.helpers import assert_rows, at, day, make_event, create_log_df, settings


@pytest.fixture
def log(spark):
    """Yield 8,000 events, with 100 redelivered a day later, plus one event delivered 3,000 times."""
    rows = [make_event(f"s{n}", "u", "A", "view") for n in range(8000)]
    rows += [make_event(f"s{n}", "u", "A", "view", loaded=day(1)) for n in range(100)]
    rows += [
        make_event("stuck", None, "A", "view", at(1), loaded=day(1 + n % 2))
        for n in range(3000)
    ]
    with settings(spark, {TASK_ROWS_KEY: "500"}):
        yield create_log_df(spark, rows)


def max_shuffle_read_rows(spark, base_dir, action) -> int:
    events = capture_spark_events(spark, base_dir / "events", action)
    return max(get_task_metrics(events, "Shuffle Read Metrics", "Total Records Read"))


def test_counts_duplicates_with_bounded_task_size(spark, tmp_path, log):
    def assert_duplicate_counts() -> None:
        report_df = quality.build_quality_report(log).select(
            "load_date", "row_count", "repeated_rows"
        )
        assert_rows(
            report_df, [(day(0), 8000, 0), (day(1), 1600, 1599), (day(2), 1500, 1500)]
        )

    assert max_shuffle_read_rows(spark, tmp_path, assert_duplicate_counts) <= 1000


def test_counts_delivery_delays_with_bounded_task_size(spark, tmp_path, log):
    def assert_delay_counts() -> None:
        expected = [("view", 0, 8000, 8000 / 8001), ("view", 1, 1, 1.0)]
        assert_rows(monitoring.delivery_delays(log), expected)

    assert max_shuffle_read_rows(spark, tmp_path, assert_delay_counts) <= 1000

"""Tests for matching views to later purchases in a session with many products."""

from __future__ import annotations

from shopsignals.plans.sizing import materialize_in_small_tasks
from shopsignals.queries import behaviour
from tests.event_log import broadcast_rows, capture_spark_events
from tests.helpers import assert_rows, at, make_event, run_sql, write_shop


def test_time_prefixes_of_crawler_views_are_not_broadcast(spark, tmp_path):
    log = [make_event("crawl", "u", f"p{n}", "view", at(n)) for n in range(1000)]
    log += [make_event("crawl", "u", f"p{n}", "purchase", at(n)) for n in (300, 700)]
    shop = write_shop(tmp_path, shop_log=log)

    def assert_matches_sql() -> None:
        expected = run_sql(shop, behaviour.VIEWED_THEN_BOUGHT_SQL)
        assert_rows(behaviour.viewed_then_bought(spark, shop), expected)

    assert max(
        broadcast_rows(
            capture_spark_events(spark, tmp_path / "events", assert_matches_sql)
        )
    ) <= len(log)


def test_materialize_in_small_tasks_preserves_session_config_and_cache(spark):
    cached_df = spark.range(10).cache()
    original_conf = spark.conf.getAll
    try:
        result = materialize_in_small_tasks(
            lambda df: df.selectExpr("sum(id) AS total"), cached_df
        )

        assert_rows(result, [(45,)])
        assert result.sparkSession is spark and spark.conf.getAll == original_conf
        assert cached_df.storageLevel.useMemory
    finally:
        cached_df.unpersist()

"""The similar-user search scales by adding tasks rather than increasing task size."""

from __future__ import annotations

import random

from shopsignals.queries import lookups
from shopsignals.session import TASK_ROWS_KEY
from tests.event_log import capture_spark_events, max_sort_or_hash_rows
from tests.helpers import assert_rows, run_sql, settings, write_shop
from tests.test_rules import profile

SMALL_TASKS_CONF = {
    TASK_ROWS_KEY: "4000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


def test_rows_per_task_stay_bounded_with_five_times_the_users(spark, tmp_path_factory):
    def measure_max_task_rows(num_users: int) -> int:
        data_dir = tmp_path_factory.mktemp("profiles")
        rng = random.Random(1)
        product_lists = (
            ["best", *map(str, rng.sample(range(num_users // 8), 3))]
            for _ in range(num_users)
        )
        rows = [
            profile(f"u{n}", *((p, 1) for p in products))
            for n, products in enumerate(product_lists)
        ]
        shop = write_shop(data_dir, stored_profiles=rows)

        def assert_matches_sql() -> None:
            expected = run_sql(shop, lookups.SIMILAR_USERS_SQL)
            assert_rows(lookups.similar_users(spark, shop), expected)

        return max_sort_or_hash_rows(
            capture_spark_events(spark, data_dir / "events", assert_matches_sql)
        )

    with settings(spark, SMALL_TASKS_CONF):
        # 800 is the minimum user count that fills the Spark session's four partitions.
        assert measure_max_task_rows(4000) <= 2 * measure_max_task_rows(800)

"""PageRank shuffles edges during setup and only rank values during iteration."""

from __future__ import annotations

from shopsignals.session import SLICE_ROWS_KEY, TILE_ROWS_KEY
from tests.event_log import capture_spark_events, sum_shuffle_writes
from tests.helpers import settings
from tests.test_networks import assert_pagerank, write_shop_from_orders


def test_edges_are_not_reshuffled_between_iterations(spark, tmp_path):
    cliques = [[f"p{79 * n + offset}" for offset in range(80)] for n in range(5)]
    chain = [[f"link{n}", f"link{n + 1}"] for n in range(20)]
    shop = write_shop_from_orders(
        tmp_path, [*cliques, *chain, [f"p{n}" for n in range(0, 400, 4)]]
    )
    conf = {
        TILE_ROWS_KEY: "80",
        SLICE_ROWS_KEY: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    initial_cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    with settings(spark, conf):
        events = capture_spark_events(
            spark, tmp_path / "events", lambda: assert_pagerank(spark, shop)
        )

    assert sum_shuffle_writes(events, "Records") < 6 * len(cliques) * 80 * 79
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_cached_rdd_ids

"""Embeddings match a plain averaging reference without shuffling one vector per session."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from shopsignals.models.embeddings import CENTERING, learn_embeddings
from shopsignals.session import SLICE_ROWS_KEY
from tests.event_log import capture_spark_events, sum_shuffle_writes
from tests.helpers import make_basket, create_log_df, collect_sorted_rows, settings


def test_shuffles_less_than_one_vector_per_session(spark, tmp_path):
    num_sessions = 50_000
    log = spark.range(2 * num_sessions).selectExpr(
        "string(id DIV 2) AS session_id",
        "string(pmod(xxhash64(id), 60)) AS product_id",
        "'view' AS event_type",
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        events = capture_spark_events(
            spark, tmp_path / "events", lambda: learn_embeddings(log).collect()
        )

    assert sum_shuffle_writes(events, "Bytes") < num_sessions * 32 * 4


@pytest.mark.parametrize("longest_list", [1, 4, 100])
def test_embeddings_match_numpy_reference_for_short_and_long_sessions(
    spark, longest_list
):
    incidence = np.random.default_rng(1).random((60, 12)) < np.linspace(0.02, 0.6, 12)
    product_ids = np.array([f"p{n:02}" for n in range(12)])
    log_rows = [
        row
        for n, mask in enumerate(incidence)
        for row in make_basket(f"s{n}", product_ids[mask].tolist())
    ]
    log_rows += log_rows[:20] + make_basket("only rare", ["rare"])
    is_frequent = incidence.sum(axis=0) >= 5
    incidence, product_ids = (
        incidence[:, is_frequent],
        product_ids[is_frequent].tolist(),
    )
    initial_vector_cols = [xxhash64(lit(f"axis_{n}"), "id") / 2.0**63 for n in range(4)]
    ids_df = spark.range(1).select(explode(lit(product_ids)).alias("id"))
    expected = np.array(ids_df.select(*initial_vector_cols).collect())
    for _ in range(3):
        session_means = (
            incidence @ expected / np.maximum(incidence.sum(axis=1), 1)[:, None]
        )
        expected = incidence.T @ session_means / incidence.sum(axis=0)[:, None]
        expected -= CENTERING * expected.mean(axis=0)
        expected /= np.linalg.norm(expected, axis=1)[:, None]

    with settings(spark, {SLICE_ROWS_KEY: str(longest_list)}):
        actual = dict(
            collect_sorted_rows(
                learn_embeddings(create_log_df(spark, log_rows), dimensions=4)
            )
        )

    assert list(actual) == product_ids
    assert np.allclose(list(actual.values()), expected, atol=1e-5)

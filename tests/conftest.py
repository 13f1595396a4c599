"""Fixtures for the shared Spark session and the shop test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shopsignals.session import build_session
from shopsignals.sources.store import Store
from tests.helpers import LARGE_SCALE_CONF, settings, write_shop
from tests.odd_shop import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shopsignals-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("odd_shop"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small_shop", "odd_shop", "empty_shop"])
def any_shop(request) -> str:
    """Parametrize over the typical, edge-case (with large-scale config) and empty datasets."""
    if request.param == "odd_shop":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))

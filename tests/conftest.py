"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfrank.plans import settings
from shelfrank.session import create_session
from tests import made_up

# The tests run thousands of tiny stages, which do not benefit from the optimizing JIT compiler.
QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Lower the thresholds so that a few hundred rows trigger the cluster-scale query plans.
CLUSTER_LIMITS = {
    settings.BROADCAST_BYTES.name: "-1",
    settings.HOT_KEY_ROWS.name: "25",
    settings.TILE_ROWS.name: "8",
    settings.BUSY_BASKET.name: "10",
    settings.PRUNING_GAIN.name: "-1000000000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": QUICK_START_JVM,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session that forces salting, tiling and pruning, and disables broadcast joins."""
    session = spark.newSession()
    for name, value in CLUSTER_LIMITS.items():
        session.conf.set(name, value)
    return session


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_shop(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_shop(tmp_path_factory.mktemp("empty"))

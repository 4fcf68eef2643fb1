"""A Spark session fixture that simulates cluster-scale partitioning on small inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.conftest import CLUSTER_LIMITS

MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """Return a session with hot-key salting, no broadcast joins, and small partitions and Arrow batches."""
    session = spark.newSession()
    for name, value in (CLUSTER_LIMITS | MULTI_PARTITION_CONF).items():
        session.conf.set(name, value)
    return session

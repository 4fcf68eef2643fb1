"""Create a Spark session with recommended settings. The jobs also run with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reduce overhead in iterative jobs, which plan the same stages repeatedly.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Checkpoints are written and read row by row with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Observed size metrics arrive as listener events, which must not be dropped under load.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "500000",
    # Let Spark delete its checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start or reuse a session. Master, memory and ``spark.checkpoint.dir`` are the caller's."""
    conf = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("shelfrank").config(map=conf).getOrCreate()

"""Simulate executor loss by dropping shuffle output from running jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister the first map output of each new shuffle as soon as it exists. Yield the affected shuffle IDs.

    This forces Spark to recompute the lost map output and combine it with the remaining outputs.
    """
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    affected_ids = set()
    stop_event = threading.Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    def drop_map_outputs(existing_ids: set[int]) -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                shuffle_status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    shuffle_status.isDefined()
                    and shuffle_status.get().numAvailableMapOutputs()
                ):
                    if first_map_status := shuffle_status.get().mapStatuses()[0]:
                        tracker.unregisterMapOutput(
                            shuffle_id, 0, first_map_status.location()
                        )
                        affected_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield affected_ids
        finally:
            stop_event.set()
    future.result()

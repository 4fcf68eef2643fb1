"""Size thresholds for choosing between physical plans. They do not affect exact results."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 2_000_000
_MAX_TASKS = 200_000


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the Spark configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size of a table that may be broadcast.
BROADCAST_BYTES = Setting("spark.shelfrank.broadcastBytes", 32 * 1024 * 1024)
# A key with more rows than this is split across several tasks.
HOT_KEY_ROWS = Setting("spark.shelfrank.hotKeyRows", 500_000)
# Rows per tile side when partitioning a basket's pairs; also the length of a packed list.
TILE_ROWS = Setting("spark.shelfrank.tileRows", 1024)
# Baskets with more products than this skip pair expansion where possible.
BUSY_BASKET = Setting("spark.shelfrank.busyBasket", 1024)
# A top-k search prunes only if that saves more than this many rows.
PRUNING_GAIN = Setting("spark.shelfrank.pruningGain", 1_000_000)
# Approximate number of posting list entries per item block in a search.
BLOCK_ROWS = Setting("spark.shelfrank.blockRows", 3_000_000)


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the partition count for a stage that processes ``num_rows`` rows.

    Used where adaptive query execution cannot size a stage: for cached tables, and for stages that
    produce far more rows than they read.
    """
    min_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MIN_ROWS_PER_TASK)
    )
    return max(1, min_tasks, min(math.ceil(num_rows / _MAX_ROWS_PER_TASK), _MAX_TASKS))

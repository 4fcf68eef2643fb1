"""Partitioning and join helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.plans.lineage import MeasuredFrame, checkpointed, materialize
from shelfrank.plans.skew import ShardedGroups, salted_join

# Bytes of query blocks that a task buffers at a time when they are too large to broadcast.
_WAVE_BYTES = 32 * 1024 * 1024
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_counted(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting hot keys based on its ``occurrences``."""
    measured = materialize(lookup, largest=F.coalesce(F.max("occurrences"), F.lit(0)))
    groups = ShardedGroups.of(
        measured, key, weight=F.col("occurrences"), largest=measured.metrics["largest"]
    )
    return salted_join(rows, measured.frame, groups)


def range_partition(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and sort rows, adding the partition id as ``slice``.

    Range boundaries are sampled, so the result is checkpointed to give every consumer the same
    partitions, even after executor loss. End ``order_by`` with an id column to split hot keys.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    return checkpointed(
        partitioned.withColumns(
            {"slice": F.spark_partition_id(), "row_in_slice": local_index}
        )
    )


def with_global_index(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based global row index as ``place``. Only one offset per partition is broadcast."""
    partitioned = range_partition(rows, *order_by)
    offset = F.sum("count").over(Window.orderBy("slice")) - F.col("count")
    offsets = (
        partitioned.groupBy("slice").count().select("slice", offset.alias("before"))
    )
    global_index = (F.col("before") + F.col("row_in_slice")).alias("place")
    return partitioned.join(F.broadcast(offsets), "slice").select(
        *rows.columns, global_index
    )


def join_query_blocks(shards: DataFrame, blocks: MeasuredFrame) -> DataFrame:
    """Cross join index shards, keyed by ``shard``, with query blocks, keyed by ``block``.

    Blocks are broadcast if their measured size is small, which avoids shuffling the index. Otherwise
    both sides are hash-bucketed and replicated over a grid, where each cell streams one bucket of
    shards (``lane``) against one bucket of blocks (``wave``).
    """
    n_block_buckets = (
        1 if blocks.is_small else max(1, math.ceil(blocks.size / _WAVE_BYTES))
    )
    n_shard_buckets = (
        1 if blocks.is_small else get_shuffle_partitions(shards.sparkSession)
    )
    left = shards.withColumn("lane", _hash_bucket(n_shard_buckets, "shard")).withColumn(
        "wave", _explode_buckets(n_block_buckets)
    )
    right = blocks.frame.withColumn(
        "wave", _hash_bucket(n_block_buckets, "block")
    ).withColumn("lane", _explode_buckets(n_shard_buckets))
    right = right.hint("broadcast" if blocks.is_small else "merge")
    return left.join(right, ["wave", "lane"]).drop("wave", "lane")


def _hash_bucket(count: int, key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def _explode_buckets(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

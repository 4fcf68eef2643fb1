"""Top-k ranking and prefix sums that never sort a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfrank.plans.lineage import materialize
from shelfrank.plans.settings import HOT_KEY_ROWS, task_count
from shelfrank.plans.skew import ShardedGroups, join_null_safe

# Up to this limit, Spark keeps only each group's top rows before the shuffle (WindowGroupLimit).
_MAX_PUSHDOWN_LIMIT = 999
_NUMBERS_PER_ROW = 4096

Order = Sequence[Column | str]


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    limit: int,
    name: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1. Empty ``group_cols`` ranks globally.

    Each map task emits at most ``limit`` rows per group, so a hot key costs no more than any
    other. Limits too large for pushdown fall back to range-partitioned numbering.
    """
    if limit < 0:
        raise ValueError(f"A list cannot have a negative length: {limit}")
    if limit <= _MAX_PUSHDOWN_LIMIT:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return rows.withColumn(name, row_number).where(F.col(name) <= limit)
    indexed_df = with_exclusive_prefix_sum(rows, group_cols, order_by, F.lit(1), name)
    return indexed_df.where(F.col(name) < limit).withColumn(
        name, (F.col(name) + 1).cast("int")
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value: Column,
    name: str,
) -> DataFrame:
    """Add a column with the sum of ``value`` over the preceding rows in the same group.

    If a group is too large for one task, the input is range-partitioned. Only a partition's first
    group can start in an earlier partition, so at most one offset per partition is broadcast.
    """
    spark = rows.sparkSession
    materialized = materialize(rows)
    fits_in_task = materialized.rows <= HOT_KEY_ROWS.of(spark) or (
        group_cols and ShardedGroups.of(materialized, *group_cols).hot is None
    )
    if fits_in_task:
        return materialized.frame.withColumn(
            name, _exclusive_prefix_sum(value, group_cols, order_by)
        )

    partitioned_df = materialize(
        materialized.frame.repartitionByRange(
            max(2, task_count(spark, materialized.rows)), *group_cols, *order_by
        ).withColumn("_slice", F.spark_partition_id())
    ).frame
    partition_cols = ["_slice", *group_cols]
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(F.sum(value).alias("_amount"))
        .select(
            *partition_cols,
            _exclusive_prefix_sum(F.col("_amount"), group_cols, ["_slice"]).alias(
                "_carried"
            ),
        )
        .where(F.col("_carried") != 0)
    )
    return (
        join_null_safe(partitioned_df, F.broadcast(offsets_df), partition_cols, "left")
        .withColumn(
            name,
            _exclusive_prefix_sum(value, partition_cols, order_by)
            + F.coalesce("_carried", F.lit(0)),
        )
        .drop("_slice", "_carried")
    )


def _exclusive_prefix_sum(
    value: Column, group_cols: Sequence[str], order_by: Order
) -> Column:
    preceding_window: WindowSpec = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))


def repeat_rows(
    rows: DataFrame, times: Column, name: str, tasks: int | None = None
) -> DataFrame:
    """Repeat each row, numbering its copies from 1. Large repeat counts are chunked across ``tasks``."""
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(times.cast("long"), F.lit(1)), F.lit(_NUMBERS_PER_ROW)
    )
    chunks_df = rows.where(times > 0).withColumn("_first", F.explode(chunk_starts))
    chunks_df = (
        chunks_df.hint("rebalance") if tasks is None else chunks_df.repartition(tasks)
    )
    chunk_end = F.least(F.col("_first") + (_NUMBERS_PER_ROW - 1), times)
    return chunks_df.withColumn(name, F.explode(F.sequence("_first", chunk_end))).drop(
        "_first"
    )


def with_index(rows: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Add a zero-based global row index in the given order."""
    return with_exclusive_prefix_sum(rows, [], order_by, F.lit(1), name)

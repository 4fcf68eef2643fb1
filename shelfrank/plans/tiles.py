"""A many-to-many join that partitions large groups into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.plans.lineage import materialize
from shelfrank.plans.settings import TILE_ROWS, task_count
from shelfrank.plans.skew import lookup_join


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    member: str,
    group_size: str,
    largest: int,
    work: int,
) -> DataFrame:
    """Join two DataFrames on ``key``, exposing their columns as ``left.*`` and ``right.*``.

    Large groups are partitioned into a grid by the hash of ``member``. Each tile has its own join
    key, which distributes the group's matches across the cluster. In both inputs, the ``group_size``
    column is an upper bound on the key's row count in ``right``, and ``largest`` is an upper bound
    on that column. ``work`` is the estimated output row count and determines the number of tasks.
    """
    spark = left.sparkSession
    tile_size = TILE_ROWS.of(spark)
    join_keys = [key]
    if largest > tile_size:
        is_large = F.col(group_size) > tile_size
        grid_heights = materialize(
            left.where(is_large)
            .groupBy(key)
            .agg(F.ceil(F.count("*") / tile_size).alias("_height"))
        )
        # A large group with no rows on the left has a null height, so it produces no tiles.
        height = F.when(is_large, F.col("_height")).otherwise(1)
        width = F.ceil(F.col(group_size) / tile_size)

        def assign_tiles(
            df: DataFrame, tile_row: Column, tile_col: Column
        ) -> DataFrame:
            joined_df = lookup_join(df, grid_heights, key, "left")
            return joined_df.select(
                *df.columns, tile_row.alias("_row"), tile_col.alias("_column")
            )

        left = assign_tiles(
            left, F.pmod(F.xxhash64(member), height), _explode_range(width)
        )
        right = assign_tiles(
            right, _explode_range(height), F.pmod(F.xxhash64(member), width)
        )
        join_keys = [key, "_row", "_column"]

    left, right = (
        df.repartition(task_count(spark, work), *join_keys) for df in (left, right)
    )
    return left.alias("left").join(right.hint("merge").alias("right"), join_keys)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))

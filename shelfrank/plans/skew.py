"""Joins and per-group aggregations that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    TimestampType,
)

from shelfrank.plans.lineage import MeasuredFrame, as_dataframe, materialize, measure
from shelfrank.plans.settings import BROADCAST_BYTES, HOT_KEY_ROWS, task_count

# Caps the broadcast list of hot keys. Any omitted key has under 1/10,000 of the rows.
_MOST_HOT_KEYS = 10_000
_MOST_SHARDS = 16_384
_STREAM_SHARDS = 16
_KEY_BUCKETS = 8192
_STABLE_TYPES = (StringType, IntegralType, BooleanType, DateType, TimestampType)


@dataclass(frozen=True)
class ShardedGroups:
    """A table's grouping keys and the shard count for each hot key."""

    keys: tuple[str, ...]
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        table: DataFrame | MeasuredFrame,
        *keys: str,
        weight: Column | None = None,
        largest: float | None = None,
    ) -> ShardedGroups:
        """Detect the hot keys of a table, optionally counting each row as ``weight`` rows.

        ``largest`` is a known upper bound on group size. The scan is skipped if it rules out hot keys.
        """
        rows = as_dataframe(table)
        threshold = HOT_KEY_ROWS.of(rows.sparkSession)
        if largest is None and weight is None and isinstance(table, MeasuredFrame):
            largest = table.rows
        if largest is not None and largest <= threshold:
            return cls(keys)
        group_size = F.count("*") if weight is None else F.sum(weight)
        hot_keys = materialize(
            rows.groupBy(*keys)
            .agg(F.ceil(group_size / threshold).alias("_shards"))
            .where(F.col("_shards") > 1)
            .orderBy(F.desc("_shards"))
            .limit(_MOST_HOT_KEYS)
            .withColumn("_shards", F.least("_shards", F.lit(_MOST_SHARDS)))
        )
        return cls(keys, hot_keys.frame if hot_keys.rows else None)

    @classmethod
    def of_many(cls, rows: DataFrame, *keys: str) -> ShardedGroups:
        """Like ``of``, for high-cardinality keys that are rarely skewed.

        No key has more rows than its hash bucket, so per-key counts are computed only if a bucket is oversized.
        """
        bucket_counts_df = rows.groupBy(
            F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
        ).count()
        return cls.of(
            rows, *keys, largest=bucket_counts_df.agg(F.max("count")).first()[0] or 0
        )

    @property
    def shard(self) -> str:
        return "_".join(("_shard", *self.keys))

    @property
    def shard_keys(self) -> list[str]:
        """The columns that identify a task-sized shard: the keys, plus the salt column if any key is hot."""
        return [*self.keys] if self.hot is None else [*self.keys, self.shard]

    def split(self, rows: DataFrame) -> DataFrame:
        """Salt hot keys by assigning each of their rows to one shard.

        The salt is a hash of the row, so it is deterministic across task retries. Floating point
        columns are excluded, because a recomputed sum may differ in its least significant bits.
        """
        if self.hot is None or self.shard in rows.columns:
            return rows
        stable_cols = [
            c.name for c in rows.schema if isinstance(c.dataType, _STABLE_TYPES)
        ]
        return self._sharded(
            rows, F.pmod(F.xxhash64(*stable_cols), F.coalesce("_shards", F.lit(1)))
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key to all of its shards."""
        if self.hot is None:
            return table
        last_shard = F.coalesce("_shards", F.lit(1)) - 1
        return self._sharded(table, F.explode(F.sequence(F.lit(0), last_shard)))

    def apply(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        num_partitions: int,
    ) -> DataFrame:
        """Apply a ``transform`` that aggregates and ranks within groups.

        Non-skewed groups are repartitioned once and need no further shuffle. Hot groups go through
        the same transform in shards, with a partial aggregate before each shuffle.
        """
        if self.hot is None:
            return transform(rows.repartition(num_partitions, *self.keys))
        regular_df, hot_df = (
            join_null_safe(rows, F.broadcast(self.hot), self.keys, how)
            for how in ("left_anti", "left_semi")
        )
        sharded_df = (
            self.split(hot_df)
            .repartition(num_partitions, *self.shard_keys)
            .drop(self.shard)
        )
        return transform(
            regular_df.repartition(num_partitions, *self.keys)
        ).unionByName(transform(sharded_df))

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row, using a window or, for hot keys, partial aggregation."""
        shard_window = Window.partitionBy(*self.shard_keys)
        windowed_df = self.split(rows).withColumns(
            {
                name: aggregate.over(shard_window)
                for name, aggregate in aggregates.items()
            }
        )
        if self.hot is None:
            return windowed_df
        # The limit drops no rows; it only caps Spark's size estimate for this side of the join.
        # Without it, the estimate is squared on each iteration of a loop until planning stalls.
        hot_totals_df = (
            join_null_safe(rows, F.broadcast(self.hot), self.keys)
            .groupBy(*self.keys, "_shards")
            .agg(
                F.struct(
                    *[aggregate.alias(name) for name, aggregate in aggregates.items()]
                ).alias("_hot")
            )
            .limit(_MOST_HOT_KEYS)
        )
        is_hot = F.col("_shards").isNotNull()
        return (
            join_null_safe(windowed_df, F.broadcast(hot_totals_df), self.keys, "left")
            .withColumns(
                {
                    name: F.when(is_hot, F.col("_hot")[name]).otherwise(F.col(name))
                    for name in aggregates
                }
            )
            .drop("_hot", "_shards", self.shard)
        )

    def _sharded(self, rows: DataFrame, shard: Column) -> DataFrame:
        joined_df = join_null_safe(rows, F.broadcast(self.hot), self.keys, "left")
        return joined_df.withColumn(self.shard, shard).drop("_shards")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The key columns come from ``left``."""
    key_aliases = {key: f"_twin_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    rows: DataFrame | MeasuredFrame,
    table: DataFrame | MeasuredFrame,
    on: str | Sequence[str],
    how: str = "inner",
    groups: Callable[[], ShardedGroups] | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, with a lookup ``table`` that has few rows per key.

    The table is broadcast if its measured size allows. Otherwise both sides are shuffled, with
    the hot keys of ``rows`` salted. Detecting hot keys takes an extra pass over ``rows``, unless
    the ``groups`` callback supplies them.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not isinstance(table, MeasuredFrame):
        table = measure(table)
    if table.is_small:
        return as_dataframe(rows).join(table.for_join(), keys, how)
    return salted_join(
        as_dataframe(rows),
        table.frame,
        groups() if groups else ShardedGroups.of(rows, *keys),
        how,
    )


def salted_join(
    rows: DataFrame, table: DataFrame, groups: ShardedGroups, how: str = "inner"
) -> DataFrame:
    """Join on the keys of ``groups``, salting hot keys in ``rows`` and replicating their matches in ``table``.

    Forces a sort-merge join, since Spark underestimates the size of exploded rows and might
    otherwise broadcast them.
    """
    replicated_df = groups.replicate(table).hint("merge")
    return (
        groups.split(rows)
        .join(replicated_df, groups.shard_keys, how)
        .drop(groups.shard)
    )


def point_lookup(
    lookup_keys: MeasuredFrame,
    table: DataFrame,
    on: Sequence[str],
    largest: int | None = None,
) -> DataFrame:
    """Join ``lookup_keys`` with a large table that has one row per key, dropping unmatched keys.

    A small key set is broadcast to avoid shuffling the table. ``largest`` is an optional upper
    bound on how often one key occurs in ``lookup_keys``.
    """
    if lookup_keys.is_small:
        return lookup_keys.for_join().join(table, list(on))
    return salted_join(
        lookup_keys.frame, table, ShardedGroups.of(lookup_keys, *on, largest=largest)
    )


def stream_lookup(
    stream_df: DataFrame, table: MeasuredFrame, on: str, salt_by: str
) -> DataFrame:
    """Like an inner ``lookup_join``, for a stream whose hot keys cannot be known in advance.

    If the table is too large to broadcast, every key is salted with a hash of the ``salt_by`` column.
    """
    if table.is_small:
        return stream_df.join(table.for_join(), on)
    salted_df = stream_df.withColumn(
        "_shard", F.pmod(F.xxhash64(salt_by), _STREAM_SHARDS)
    )
    replicated_df = table.frame.withColumn(
        "_shard", F.explode(F.lit(list(range(_STREAM_SHARDS))))
    )
    return salted_df.join(replicated_df.hint("merge"), [on, "_shard"]).drop("_shard")


class RepeatedLookup:
    """A ``lookup_join`` for iterative jobs that partitions and caches ``rows`` once.

    Each join broadcasts or shuffles only the lookup table. If tables of ``table_bytes`` can be
    broadcast, ``rows`` is partitioned by ``downstream_groups`` for the step after the join.
    Otherwise it is partitioned by the salted join key.
    """

    def __init__(
        self,
        rows: MeasuredFrame,
        key: str,
        table_bytes: int,
        downstream_groups: ShardedGroups,
    ):
        spark = rows.frame.sparkSession
        self._broadcast = table_bytes <= BROADCAST_BYTES.of(spark)
        self._groups = (
            ShardedGroups((key,)) if self._broadcast else ShardedGroups.of(rows, key)
        )
        self._partitions = task_count(spark, rows.rows)
        partitioning = downstream_groups if self._broadcast else self._groups
        self._rows = (
            partitioning.split(rows.frame)
            .repartition(self._partitions, *partitioning.shard_keys)
            .sortWithinPartitions(*partitioning.shard_keys)
            .persist()
        )

    def join(self, table: DataFrame) -> DataFrame:
        keys = self._groups.shard_keys
        if self._broadcast:
            return self._rows.join(F.broadcast(table), keys)
        replicated_df = self._groups.replicate(table).repartition(
            self._partitions, *keys
        )
        return self._rows.join(replicated_df.hint("merge"), keys).drop(
            self._groups.shard
        )

    def close(self) -> None:
        self._rows.unpersist()

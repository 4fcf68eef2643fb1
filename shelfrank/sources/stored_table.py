"""A file-backed table that supports overwrite, append and merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from shelfrank.plans.lineage import MeasuredFrame, materialize
from shelfrank.plans.ordering import top_per_group
from shelfrank.plans.parallel import union_all
from shelfrank.plans.skew import join_null_safe
from shelfrank.sources import schemas
from shelfrank.sources.versions import SNAPSHOT, Version, Versions

_APPEND, _MERGE = "append", "merge"
# Compact the table into a new snapshot after this many merges to keep reads cheap.
_MOST_PENDING_MERGES = 16


class StoredTable:
    """A merge-on-read table made up of the latest snapshot and subsequent appends and merges.

    A merge writes only the changed rows. Writes accept an optional streaming ``batch`` ID;
    batches that are already committed are skipped, which makes replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._versions = Versions(spark, path)
        self._schema = schemas.parse_schema(schema)
        self._key = list(key)
        self._format = file_format

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def holds_batch(self, batch: int | None) -> bool:
        """Return whether ``batch`` is committed. Batch IDs increase, so only the latest is checked."""
        batch_ids = (
            version.batch
            for version in self._versions.newest_first()
            if version.batch is not None
        )
        return batch is not None and next(batch_ids, -1) >= batch

    def create(self, rows: DataFrame) -> StoredTable:
        """Create the table from ``rows`` if it does not exist."""
        return self if self.exists() else self.replace(rows)

    def replace(self, rows: DataFrame, batch: int | None = None) -> StoredTable:
        return self._write(rows.select(*self._schema.names), SNAPSHOT, batch)

    def append(self, rows: DataFrame, batch: int | None = None) -> StoredTable:
        """Append rows. Only supported for tables without a key."""
        if self._key:
            raise ValueError("Rows enter a table with a key by merge.")
        return self._write(rows.select(*self._schema.names), _APPEND, batch)

    def merge(self, changes_df: DataFrame, batch: int | None = None) -> StoredTable:
        """Upsert one row per key, or delete the key if the optional ``deleted`` column is true."""
        if not self._key:
            raise ValueError("Only a table with a key can be merged into.")
        is_deleted = (
            F.col("deleted").eqNullSafe(True)
            if "deleted" in changes_df.columns
            else F.lit(False)
        )
        self._write(
            changes_df.select(*self._schema.names, is_deleted.alias("_deleted")),
            _MERGE,
            batch,
        )
        if (
            sum(version.kind == _MERGE for version in self._current())
            >= _MOST_PENDING_MERGES
        ):
            self._commit(self.read(), SNAPSHOT, self._versions.latest().batch)
        return self

    def merge_changes(self, rows: DataFrame) -> StoredTable:
        """Upsert only the new or changed ``rows``, skipping the write if there are none."""
        incoming = materialize(rows.select(*self._schema.names))
        changes = materialize(incoming.frame.subtract(self.read(keys=incoming)))
        return self.merge(changes.frame) if changes.rows else self

    def read(
        self, before_batch: int | None = None, keys: MeasuredFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state before ``before_batch`` started writing.

        ``keys`` restricts the read to matching rows, which avoids shuffling the table for a small batch.
        """

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if keys is None:
                return rows
            return join_null_safe(
                rows, keys.select(*self._key).for_join(), self._key, "left_semi"
            )

        versions = self._current(before_batch)
        base_df = filter_by_keys(
            self._scan([v.path for v in versions if v.kind != _MERGE], self._schema)
        )
        merge_versions = [version for version in versions if version.kind == _MERGE]
        if not merge_versions:
            return base_df
        change_schema = StructType(
            [*self._schema, StructField("_deleted", BooleanType())]
        )
        changes_df = union_all(
            self._scan([version.path], change_schema).withColumn(
                "_version", F.lit(version.number)
            )
            for version in merge_versions
        )
        latest_df = changes_df = filter_by_keys(changes_df)
        if len(merge_versions) > 1:
            latest_df = top_per_group(
                changes_df, self._key, [F.desc("_version")], 1, "_age"
            )
        unchanged_df = join_null_safe(
            base_df, changes_df.select(*self._key), self._key, "left_anti"
        )
        return unchanged_df.unionByName(
            latest_df.where("NOT _deleted").select(*self._schema.names)
        )

    def _current(self, before_batch: int | None = None) -> list[Version]:
        """Return the latest snapshot and all subsequent versions, newest first."""
        active_versions: list[Version] = []
        for version in self._versions.newest_first():
            if None in (before_batch, version.batch) or version.batch < before_batch:
                active_versions.append(version)
                if version.kind == SNAPSHOT:
                    break
        return active_versions

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return schemas.create_empty_df(self._spark, schema)
        return self._spark.read.format(self._format).schema(schema).load(paths)

    def _write(self, rows: DataFrame, kind: str, batch: int | None) -> StoredTable:
        if not self.holds_batch(batch):
            self._commit(rows, kind, batch)
        return self

    def _commit(self, rows: DataFrame, kind: str, batch: int | None) -> None:
        with self._versions.new(kind, batch) as path:
            rows.write.format(self._format).option("ignoreNullFields", False).save(path)


def publish(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, rows.schema, file_format=file_format)
    return table.replace(rows).read()

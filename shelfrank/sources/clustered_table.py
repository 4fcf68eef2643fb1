"""An immutable table clustered by one key, so that selective lookups avoid a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.sources.stored_table import StoredTable

_MAX_IN_LIST_KEYS = 1000


class ClusteredTable:
    """A write-once table at ``path``. If it already exists, it is reused and ``rows`` is ignored."""

    def __init__(self, rows: DataFrame, path: str, key: str):
        sorted_df = rows.repartitionByRange(
            key, F.xxhash64(*rows.columns)
        ).sortWithinPartitions(key)
        self._rows = (
            StoredTable(rows.sparkSession, path, rows.schema).create(sorted_df).read()
        )
        self._key = key

    def around(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key occurs in ``batch_df``.

        A short key list is pushed down to the Parquet reader, which skips non-matching row groups.
        A longer one would hit most row groups anyway, so filtering is left to the caller's join.
        """
        keys = [
            key
            for (key,) in batch_df.select(self._key)
            .dropna()
            .distinct()
            .take(_MAX_IN_LIST_KEYS + 1)
        ]
        return (
            self._rows
            if len(keys) > _MAX_IN_LIST_KEYS
            else self._rows.where(F.col(self._key).isin(keys))
        )

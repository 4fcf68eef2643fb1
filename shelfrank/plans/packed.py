"""Serialize small rows into compressed Arrow IPC blobs, so Spark shuffles blocks and tasks work on arrays."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Batch size for returning unpacked rows to Spark.
ROWS_PER_BATCH = 65_536


def pack(columns: pa.Table | Mapping[str, Any]) -> bytes:
    table = pa.table(columns).combine_chunks()
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(blobs: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more packed blobs into a single table, preserving order."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(blob.as_buffer(), options=options).read_all()
        for blob in blobs
    )


def to_numpy_arrays(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. Numeric nulls become NaN."""
    return [table[name].to_numpy() for name in names]


def hash_to_block(num_blocks: int, *keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_blocks)).cast("int")


def repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each of ``num_blocks`` consecutive ``block`` values to its own partition."""
    return df.toDF(*df.columns).repartitionById(num_blocks, "block")


def group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    return repartition_by_block(df, num_blocks).groupBy("block")

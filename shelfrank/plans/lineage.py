"""Truncate lineage by writing to shared storage, collecting size metrics in the same pass."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shelfrank.plans.settings import BROADCAST_BYTES

_WORD_BYTES = 8
_folder_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_dir(sc.master))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_local_dir(master: str) -> str:
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfrank-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class MeasuredFrame:
    """A DataFrame with its row count, in-memory size in bytes and any custom metrics."""

    frame: DataFrame
    rows: int
    size: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES.of(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if its measured size is within the threshold."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def where(self, condition: Column | str) -> MeasuredFrame:
        """Filter rows. The statistics remain valid as upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def select(self, *columns: Column | str) -> MeasuredFrame:
        """Select or rename columns. The statistics remain valid as upper bounds."""
        return replace(self, frame=self.frame.select(*columns))


def as_dataframe(table: DataFrame | MeasuredFrame) -> DataFrame:
    return table.frame if isinstance(table, MeasuredFrame) else table


def measure(frame: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Compute statistics without materializing the DataFrame. Use when it is cheap to rescan."""
    return _to_measured_frame(
        frame, frame.agg(*_build_metric_aggregates(frame, metrics)).first().asDict()
    )


def fingerprint(frame: DataFrame) -> str:
    """Return a checksum of the DataFrame that is independent of row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*frame.columns, *map(F.isnull, frame.columns)).cast(
        "decimal(38, 0)"
    )
    return "{}_{}".format(*frame.agg(F.count("*"), F.sum(row_hash)).first())


def checkpointed(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to a reliable checkpoint, which survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def settled(frame: DataFrame) -> DataFrame:
    """Checkpoint a loop iteration and clean up its shuffle files without waiting for garbage collection."""
    checkpoint_df = checkpointed(frame)
    frame.rdd.cleanShuffleDependencies()
    return checkpoint_df


class Checkpoints:
    """Named checkpoints for iterative jobs. Writing one deletes the previous checkpoint of the same name.

    Spark would otherwise keep the files until driver garbage collection. Only directories written here are deleted.
    """

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._written: dict[str, str] = {}

    def store(self, name: str, frame: DataFrame) -> DataFrame:
        checkpoint_df = settled(frame)
        self.drop(name)
        self._written[name] = (
            checkpoint_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpoint_df

    def drop(self, *names: str) -> None:
        for name in self._written.keys() & names:
            path = self._context._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(self._context._jsc.hadoopConfiguration()).delete(
                path, True
            )


def materialize(
    frame: DataFrame, checkpoint_fn: Callable = checkpointed, /, **metrics: Column
) -> MeasuredFrame:
    """Checkpoint and measure a DataFrame in one pass. For large inputs, ``checkpoint_fn`` can be ``settled``."""
    observation = Observation()
    checkpoint_df = checkpoint_fn(
        frame.observe(observation, *_build_metric_aggregates(frame, metrics))
    )
    return _to_measured_frame(checkpoint_df, observation.get)


def materialize_for(spark: SparkSession, frame: DataFrame) -> MeasuredFrame:
    """Materialize a DataFrame from another session so that it can be read with the settings of ``spark``."""
    materialized = materialize(frame)
    view_name = f"handover_{uuid.uuid4().hex}"
    materialized.frame.createGlobalTempView(view_name)
    try:
        return replace(
            materialized,
            frame=spark.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            ),
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def materialize_as_table(frame: DataFrame) -> MeasuredFrame:
    """Like ``materialize``, but write Parquet files instead of a checkpoint.

    A checkpoint inherits its plan's size estimate, which grows with each iterative self-join
    until planning stalls. Reading back from Parquet resets the estimate to the actual size.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    observation = Observation()
    frame.observe(observation, *_build_metric_aggregates(frame, {})).write.parquet(path)
    return _to_measured_frame(
        spark.read.schema(frame.schema).parquet(path), observation.get
    )


def _build_metric_aggregates(
    frame: DataFrame, metrics: Mapping[str, Column]
) -> list[Column]:
    size_exprs = [
        _size_sql(f"`{column.name}`", column.dataType) for column in frame.schema
    ]
    return [
        F.expr("count(*) AS _rows"),
        F.expr(f"sum({_WORD_BYTES}L + {' + '.join(size_exprs)}) AS _size"),
        *[aggregate.alias(name) for name, aggregate in metrics.items()],
    ]


def _to_measured_frame(frame: DataFrame, values: Mapping[str, Any]) -> MeasuredFrame:
    metrics = dict(values)
    return MeasuredFrame(
        frame, metrics.pop("_rows"), metrics.pop("_size") or 0, metrics
    )


def _size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's size in bytes: one word plus any variable-length payload."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _size_sql(f"{expr}.`{subfield.name}`", subfield.dataType)
            for subfield in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_size = _size_sql("element", data_type.elementType)
        payload_size = (
            f"aggregate({expr}, 0L, (total, element) -> total + {element_size})"
        )
    else:
        return str(_WORD_BYTES)
    return f"{_WORD_BYTES} + coalesce({payload_size}, 0)"

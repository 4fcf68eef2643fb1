"""A block-partitioned sparse matrix for repeated matrix-vector multiplication.

The cells are packed into row blocks once. A vector has one entry per column and is hash-partitioned
by column id. In each step a block receives only the entries its cells reference, deduplicated and
without ids, so a step shuffles at most one entry per cell and never the matrix itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.functions.arrays import find_runs, get_start_offsets
from shelfrank.plans.lineage import MeasuredFrame, checkpointed, settled
from shelfrank.plans.packed import (
    ROWS_PER_BATCH,
    to_numpy_arrays,
    hash_to_block,
    group_by_block,
    repartition_by_block,
    pack,
    unpack,
)
from shelfrank.plans.parallel import union_all
from shelfrank.plans.settings import task_count
from shelfrank.plans.skew import ShardedGroups

# ``data`` is one serialized vector partition: a table of ``id``, ``value`` and any additional columns.
VECTOR = pa.schema({"block": pa.int32(), "data": pa.binary()})
# State between iterations: ``data`` holds the values sent to the matrix blocks, and ``carried`` the other columns.
STATE = pa.schema([*VECTOR, ("carried", pa.binary()), ("total", pa.float64())])
_ROUTES = pa.schema(
    {
        "block": pa.int32(),
        **dict.fromkeys(["fixed", "receivers", "positions"], pa.binary()),
    }
)
_PARCELS = pa.schema({"block": pa.int32(), "sender": pa.int32(), "data": pa.binary()})
_PACKED = _PARCELS.append(pa.field("rows", pa.binary()))


class BlockMatrix:
    """A sparse matrix partitioned into row blocks and cached inside a ``with`` block.

    ``cells`` holds the key of ``rows``, a ``column`` and a ``weight``. The few ``hot_rows`` are sharded across blocks.
    """

    def __init__(self, cells: MeasuredFrame, rows: ShardedGroups, column: str):
        self.count = num_blocks = task_count(cells.frame.sparkSession, cells.rows)
        (row_key,) = rows.keys
        self.row_type = cells.frame.schema[row_key].dataType
        self.hot_rows = (
            [] if rows.hot is None else [row[row_key] for row in rows.hot.collect()]
        )
        block_cells = rows.split(cells.frame).select(
            hash_to_block(num_blocks, row_key).alias("row_home"),
            (F.lit(0) if rows.hot is None else F.col(rows.shard)).alias("shard"),
            F.col(row_key).alias("row"),
            F.col(column).alias("id"),
            "weight",
        )
        block_cells = block_cells.withColumn(
            "block", ((F.col("row_home") + F.col("shard")) % num_blocks).cast("int")
        )
        block_cells = repartition_by_block(
            block_cells.drop("row_home", "shard"), num_blocks
        ).withColumn("home", hash_to_block(num_blocks, "id"))
        self._packed = settled(
            block_cells.groupBy("block").applyInArrow(
                _packed, from_arrow_schema(_PACKED)
            )
        )
        self._cells, self._used = (
            repartition_by_block(
                self._packed.where(predicate), num_blocks
            ).sortWithinPartitions("block")
            for predicate in ("rows IS NOT NULL", "rows IS NULL")
        )

    def __enter__(self) -> Self:
        self._cells.persist()
        self._used.persist()
        return self

    def __exit__(self, *error: object) -> None:
        self._cells.unpersist()
        self._used.unpersist()

    def vector(self, entries: DataFrame) -> DataFrame:
        """Pack ``id``, ``value`` and any additional columns into a vector. Missing entries are read as null."""

        def pack_partition(rows: pa.Table) -> pa.Table:
            return pa.table(
                [rows["block"][:1], [pack(rows.drop_columns("block"))]], schema=VECTOR
            )

        by_block = group_by_block(
            entries.withColumn("block", hash_to_block(self.count, "id")), self.count
        )
        return by_block.applyInArrow(pack_partition, from_arrow_schema(VECTOR))

    def apply(
        self, vector: DataFrame, step: Callable[..., pa.Table], schema: pa.Schema
    ) -> DataFrame:
        """Call ``step(block, messages)`` for each block.

        ``block`` is a single row: ``data`` holds its packed cells (row, column, weight) sorted by row,
        and ``rows`` holds the packed row ids. The ``data`` of ``messages`` holds the packed ``value``
        of each column. Row and column indices are zero-based and local to the block.
        """

        def apply_step(messages: pa.Table, block: pa.Table) -> pa.Table:
            sender_order = np.argsort(messages["sender"].to_numpy())
            return step(
                block, pa.concat_tables(messages.slice(i, 1) for i in sender_order)
            )

        return self._met(
            self._met(vector, self._used, _build_messages, _PARCELS),
            self._cells,
            apply_step,
            schema,
        )

    def scan(
        self,
        entries: DataFrame,
        step: Callable[[pa.Table], Iterator[pa.RecordBatch]],
        schema: pa.Schema,
        excluded_rows: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``step`` to each block's cells (row, column, weight, value), sorted by row, and return its output.

        Values are looked up in ``entries`` (id, value). Rows whose ids are in ``excluded_rows`` are skipped.
        """

        def scan_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            block, messages = (
                table.filter(pc.is_valid(table[name])) for name in ("rows", "sender")
            )
            if len(block):
                cells = unpack(block["data"])
                values = unpack(messages.sort_by("sender")["data"])["value"]
                cells = cells.append_column("value", values.take(cells["column"]))
                if "row" in table.column_names:
                    is_excluded = pc.is_in(
                        unpack(block["rows"])["id"],
                        table["row"].drop_null().combine_chunks(),
                    )
                    cells = cells.filter(pc.invert(is_excluded).take(cells["row"]))
                if len(cells):
                    yield from step(cells)

        inputs = [
            self._packed.where("rows IS NOT NULL"),
            self._met(self.vector(entries), self._used, _build_messages, _PARCELS),
        ]
        if excluded_rows is not None:
            inputs.append(
                excluded_rows.toDF("row").withColumn(
                    "block", hash_to_block(self.count, "row")
                )
            )
        return group_by_block(union_all(inputs), self.count).applyInArrow(
            scan_block, from_arrow_schema(schema)
        )

    @contextmanager
    def round_trips(
        self, fixed: DataFrame, terms: Callable[[pa.Table, np.ndarray], np.ndarray]
    ) -> Iterator[Callable]:
        """Yield ``run_iteration(state, update_fn, include_carried)``, which returns the next ``STATE``.

        Each iteration sums ``terms(cells, values)`` by column. ``update_fn(fixed_entries, carried, sums)`` then returns
        the next values, the columns to carry forward, and a total. Ids stay in the vector ``fixed``, which must have an
        entry for every column: they are resolved once, and every state stores its entries in the same order.
        If ``include_carried`` is false, the previous carried columns are not shuffled and ``update_fn`` gets None.
        """
        routes = settled(self._met(fixed, self._used, _build_routing_table, _ROUTES))
        routes = repartition_by_block(routes, self.count).sortWithinPartitions("block")

        def compute_partial_sums(messages: pa.Table, block: pa.Table) -> pa.Table:
            messages = messages.sort_by("sender")
            cells = unpack(block["data"])
            values = [unpack([data])["value"].to_numpy() for data in messages["data"]]
            column_indices = cells["column"].to_numpy()
            sums = np.bincount(
                column_indices, terms(cells, np.concatenate(values)[column_indices])
            )
            payloads = _pack_slices(sums, np.array([*map(len, values)]))
            return pa.table(
                [messages["sender"], messages["block"], payloads], schema=_PARCELS
            )

        def run_iteration(
            state: DataFrame, update_fn: Callable[..., tuple], include_carried: bool
        ) -> DataFrame:
            value_messages = self._met(
                state.select("block", "data"), routes, _build_routed_messages, _PARCELS
            )
            messages = self._met(
                value_messages, self._cells, compute_partial_sums, _PARCELS
            )
            if include_carried:
                messages = union_all(
                    [messages, state.select("block", F.col("carried").alias("data"))]
                )
            return settled(self._met(messages, routes, _make_updater(update_fn), STATE))

        self._cells.persist()
        routes.persist()
        try:
            yield run_iteration
        finally:
            self._cells.unpersist()
            routes.unpersist()

    def named(
        self,
        fixed: DataFrame,
        states: Sequence[DataFrame],
        combine_fn: Callable[..., dict],
    ) -> DataFrame:
        """Build a vector from the ids in ``fixed`` and ``combine_fn`` applied to the states' carried columns, in order."""

        def combine_states(states: pa.Table, fixed: pa.Table) -> pa.Table:
            columns = combine_fn(
                unpack([carried]) for carried in states.sort_by("step")["carried"]
            )
            return pa.table(
                [
                    fixed["block"],
                    [pack({"id": unpack(fixed["data"])["id"], **columns})],
                ],
                schema=VECTOR,
            )

        state_history = union_all(
            state.select("block", "carried", F.lit(i).alias("step"))
            for i, state in enumerate(states)
        )
        return self._met(
            state_history,
            repartition_by_block(fixed, self.count),
            combine_states,
            VECTOR,
        )

    def _met(
        self,
        df: DataFrame,
        partitioned_df: DataFrame,
        step: Callable,
        schema: pa.Schema,
    ) -> DataFrame:
        cogrouped = group_by_block(df, self.count).cogroup(
            partitioned_df.groupBy("block")
        )
        return cogrouped.applyInArrow(step, from_arrow_schema(schema))


def unpack_vector(
    vector: DataFrame, schema: str, transform_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Unpack each vector partition and return the rows that ``transform_fn`` produces from it."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["data"]:
                yield from transform_fn(unpack([data])).to_batches(ROWS_PER_BATCH)

    return vector.select("data").mapInArrow(unpack_batches, schema)


def init_state(fixed: DataFrame, init_fn: Callable[[pa.Table], tuple]) -> DataFrame:
    """Build the initial ``STATE``. ``init_fn(entries)`` returns the values, the columns to carry forward, and a total."""

    def init_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["block"], batch["data"]):
                yield from _pack_state(block, *init_fn(unpack([data]))).to_batches()

    return checkpointed(fixed.mapInArrow(init_partitions, from_arrow_schema(STATE)))


def _pack_state(
    block: pa.Scalar, values: np.ndarray, carried: dict[str, np.ndarray], total: float
) -> pa.Table:
    return pa.table(
        [[block.as_py()], [pack({"value": values})], [pack(carried)], [total]],
        schema=STATE,
    )


def _build_routing_table(fixed: pa.Table, used: pa.Table) -> pa.Table:
    """Record which blocks reference a vector partition, and the positions of the entries each block needs."""
    entries, used = unpack(fixed["data"]), used.sort_by("sender")
    ids = [unpack([data])["id"].combine_chunks() for data in used["data"]]
    route_fields = (
        entries.drop_columns("id"),
        {"block": used["sender"], "size": np.array([*map(len, ids)], int)},
        {
            "at": pc.index_in(
                pa.chunked_array(ids, entries["id"].type),
                entries["id"].combine_chunks(),
            )
        },
    )
    return pa.table(
        [fixed["block"], *([pack(field)] for field in route_fields)], schema=_ROUTES
    )


def _build_routed_messages(state: pa.Table, route: pa.Table) -> pa.Table:
    receivers, sizes = to_numpy_arrays(unpack(route["receivers"]), "block", "size")
    values = unpack(state["data"])["value"].take(unpack(route["positions"])["at"])
    return pa.table(
        [
            receivers,
            pa.repeat(state["block"][0], len(sizes)),
            _pack_slices(values, sizes),
        ],
        schema=_PARCELS,
    )


def _make_updater(
    update_fn: Callable[..., tuple],
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def update_state(messages: pa.Table, route: pa.Table) -> pa.Table:
        carried_messages = messages.filter(pc.is_null(messages["sender"]))
        sum_messages = messages.drop_null()
        fixed = unpack(route["fixed"])
        carried = unpack(carried_messages["data"]) if len(carried_messages) else None
        sums = np.zeros(len(fixed))
        if len(sum_messages):
            partial_sums = unpack(sum_messages.sort_by("sender")["data"])["value"]
            sums = np.bincount(
                unpack(route["positions"])["at"].to_numpy(),
                partial_sums.to_numpy(),
                len(fixed),
            )
        return _pack_state(route["block"][0], *update_fn(fixed, carried, sums))

    return update_state


def _packed(cells: pa.Table) -> pa.Table:
    """Pack a block's cells with local indices, along with the ids it needs from each vector partition."""
    block_id = cells["block"][0].as_py()
    used = (
        cells.group_by(["home", "id"], use_threads=False)
        .aggregate([])
        .sort_by("home")
        .combine_chunks()
    )
    encoded_rows = cells["row"].combine_chunks().dictionary_encode()
    column_indices = pc.index_in(cells["id"], used["id"].combine_chunks())
    indexed_cells = pa.table(
        {
            "row": encoded_rows.indices,
            "column": column_indices,
            "weight": cells["weight"],
        }
    ).sort_by("row")
    partition_ids = used["home"].to_numpy()
    id_requests = [
        {
            "block": partition_ids[start],
            "sender": block_id,
            "data": pack({"id": used["id"].slice(start, size)}),
        }
        for start, size in zip(*find_runs(partition_ids))
    ]
    block_record = {
        "block": block_id,
        "data": pack(indexed_cells),
        "rows": pack({"id": encoded_rows.dictionary}),
    }
    return pa.Table.from_pylist([block_record, *id_requests], _PACKED)


def _build_messages(vector: pa.Table, used: pa.Table) -> pa.Table:
    if not len(used):
        return _PARCELS.empty_table()
    entries = unpack(vector["data"]).combine_chunks()
    ids = [unpack([data]) for data in used["data"]]
    values = entries["value"].take(
        pc.index_in(pa.concat_tables(ids)["id"], entries["id"].combine_chunks())
    )
    return pa.table(
        [
            used["sender"],
            used["block"],
            _pack_slices(values, np.array([*map(len, ids)])),
        ],
        schema=_PARCELS,
    )


def _pack_slices(
    values: np.ndarray | pa.ChunkedArray, sizes: np.ndarray
) -> list[bytes]:
    return [
        pack({"value": values[start : start + size]})
        for start, size in zip(get_start_offsets(sizes), sizes)
    ]

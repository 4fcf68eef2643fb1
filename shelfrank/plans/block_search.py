"""Exact top-k of a sparse matrix product whose postings are too numerous to shuffle as rows.

As in ``DotSearch``, a query has coefficients for some keys, each key has a posting list of items
with values, and a score is the item's boost times the sum of coefficient * value.

Items are partitioned into blocks with roughly equal numbers of postings. All postings of an item are
in the same block, so one task can compute complete scores from a query block and an item block. Item
blocks are searched in stages of increasing size, highest boosts first. After each stage, a query's
k-th best score becomes its threshold (``floor``), and later stages return only items that reach it.

Query blocks are cross joined with item blocks. A task deserializes its item block once per bundle of
query blocks. This needs no intermediate writes, but the number of block pairs is the product of the
two block counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.functions.arrays import (
    find_sorted_indices,
    top_k_per_group,
    to_sort_keys,
    running_min,
    find_runs,
    spans,
    stable_argsort,
    get_start_offsets,
    sum_by_key,
)
from shelfrank.functions.numbers import SCORE_DIGITS
from shelfrank.plans.item_block import ItemBlock
from shelfrank.plans.lineage import Checkpoints, MeasuredFrame, materialize
from shelfrank.plans.ordering import with_exclusive_prefix_sum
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
from shelfrank.plans.settings import BLOCK_ROWS, task_count
from shelfrank.plans.skew import lookup_join

PIECES = pa.schema({"block": pa.int32(), "piece": pa.binary()})
_ITEM_BLOCK = pa.schema(dict.fromkeys(["items", "lists", "entries"], pa.binary()))
_QUERY_BLOCK = pa.schema(
    {"block": pa.int32(), **dict.fromkeys(["names", "probes", "limits"], pa.binary())}
)
_FOUND = pa.schema({"block": pa.int32(), "found": pa.binary()})
_KEPT = pa.schema(
    {"block": pa.int32(), **dict.fromkeys(["names", "found", "limits"], pa.binary())}
)
_STAGE_GROWTH = 4
# When sizing blocks, a probe counts as this many postings to account for the results it produces.
_PROBE_ROWS = 4
# Above this many shelves, one owner has too many queries to fit in a single block.
_MOST_SHELVES_TOGETHER = 64


def assign_item_positions(items: DataFrame) -> MeasuredFrame:
    """Assign a unique ``place`` to each row of ``item``, ``boost``, ``shelf`` and ``load``.

    ``load`` is a positive upper bound on the item's posting count. Shelves are numbered from 0. A row
    with a null boost never appears in the results, but its ``place`` can be used as a key.
    """
    load = F.least("load", F.lit(BLOCK_ROWS.of(items.sparkSession)))
    return materialize(
        with_exclusive_prefix_sum(
            items, [], [F.desc("boost"), F.desc("load"), "item"], load, "place"
        ).drop("load"),
        last=F.max(F.when(F.col("boost").isNotNull(), F.col("place"))),
        shelves=F.max("shelf") + 1,
    )


def piece(
    key: np.ndarray, place: np.ndarray, value: np.ndarray, block_size: int
) -> pa.RecordBatch:
    """Sum values by key and place, and serialize them as one ``PIECES`` row. All places must be in one block.

    Key deltas are small and places and values repeat, so Parquet's encodings compress them well.
    """
    codes, sums = sum_by_key(key * block_size + place % block_size, value)
    entries = pa.table(
        {
            "step": np.diff(codes // block_size, prepend=0),
            "offset": codes % block_size,
            "value": sums,
        }
    )
    encodings = {
        "use_dictionary": ["offset", "value"],
        "column_encoding": {"step": "BYTE_STREAM_SPLIT"},
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        entries,
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        **encodings,
    )
    return pa.record_batch(
        [[place[0] // block_size], [sink.getvalue().to_pybytes()]], PIECES
    )


def _unpack_entries(
    chunk: pa.BinaryScalar, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a chunk written by ``piece`` into its composite (key, offset) codes and values."""
    entries = pq.ParquetFile(pa.BufferReader(chunk.as_buffer())).read(use_threads=False)
    key_deltas, offsets, values = to_numpy_arrays(entries, "step", "offset", "value")
    return np.cumsum(key_deltas) * block_size + offsets, values


def pack_posting_chunks(entries: DataFrame, rows: int) -> DataFrame:
    """Pack (key, place, value) entries into ``PIECES`` rows. ``rows`` is the estimated input row count."""
    block_size = BLOCK_ROWS.of(entries.sparkSession)
    num_tasks = task_count(entries.sparkSession, rows)

    def pack_group(group: pa.Table) -> pa.Table:
        columns = to_numpy_arrays(group.sort_by("place"), "key", "place", "value")
        starts, _ = find_runs(columns[1] // block_size)
        parts = zip(*(np.split(column, starts[1:]) for column in columns))
        return pa.Table.from_batches([piece(*part, block_size) for part in parts])

    bucketed = entries.select(
        "key",
        "place",
        F.col("value").cast("double"),
        hash_to_block(num_tasks, "place").alias("block"),
    )
    return group_by_block(bucketed, num_tasks).applyInArrow(
        pack_group, from_arrow_schema(PIECES)
    )


@dataclass(frozen=True)
class BlockSearch:
    """Top-k search over ``items`` from ``assign_item_positions`` and their posting chunks, ``pieces``.

    Keys are numeric. Null terms are skipped, and a score with only null terms is null and sorts last.
    Scores are compared to ``digits`` significant digits (full precision if None), and ties go to the lower
    item id. With ``even``, tied scores are clamped so that none exceeds the one ranked above it.
    """

    items: MeasuredFrame
    pieces: DataFrame
    digits: int | None = SCORE_DIGITS
    even: bool = False

    def top(self, probes: DataFrame, query: Sequence[str]) -> DataFrame:
        """Return the exact top-k items: the ``query`` columns, position, item, dot, boost and score.

        ``probes`` contains the query columns, ``key``, ``coefficient``, and the query's ``shelf`` and
        ``length`` (k). Results are limited to the query's shelf and exclude items whose ``place`` is one of its keys.
        """
        key = (F.col("key") * self._shelves + F.col("shelf")).alias("key")
        active_probes = materialize(
            probes.where("length > 0").select(*query, key, "coefficient", "length")
        )
        blocks = _build_query_blocks(
            active_probes.frame,
            list(query),
            self._query_block_count(active_probes.rows),
        )
        return self._top(
            blocks, active_probes.rows, active_probes.frame.select(*query).schema
        )

    def top_for_owners(
        self, probes: DataFrame, rows: int, queries: MeasuredFrame, query: Sequence[str]
    ) -> DataFrame:
        """Like ``top``, for ``queries`` that share their owner's ``probes``. ``rows`` estimates the total probe count.

        The first ``query`` column identifies the owner. ``queries`` also contains ``shelf``, ``length`` and a ``scale``
        for the coefficients. Both tables are shuffled once, into the blocks where they are packed.
        """
        if self._shelves > _MOST_SHELVES_TOGETHER:
            scaled = lookup_join(probes, queries, query[0]).withColumn(
                "coefficient", F.col("coefficient") * F.col("scale")
            )
            return self.top(scaled, query)
        blocks = _build_query_blocks_by_owner(
            probes,
            queries.frame,
            list(query),
            self._shelves,
            self._query_block_count(rows),
        )
        return self._top(blocks, rows, queries.frame.select(*query).schema)

    def _query_block_count(self, rows: int) -> int:
        spark = self.pieces.sparkSession
        return max(
            task_count(spark, rows // _PROBE_ROWS),
            math.ceil(rows * _PROBE_ROWS / self._span),
        )

    def _top(self, blocks: DataFrame, rows: int, names: StructType) -> DataFrame:
        spark = blocks.sparkSession
        num_blocks = self._query_block_count(rows)
        checkpoints = Checkpoints(spark)
        queries = checkpoints.store("queries", blocks)
        start = 0
        end = min(
            math.ceil(spark.sparkContext.defaultParallelism / num_blocks), self._count
        )
        chunks = (
            self.pieces
            if end == self._count
            else checkpoints.store("pieces", self.pieces)
        )

        top_k = queries.withColumn("found", F.lit(None).cast("binary"))
        stage_queries = queries.select("block", "probes", "limits")
        while start < self._count:
            if start:
                stage_queries = queries.select("block", "probes").join(
                    top_k.select("block", "limits").hint("merge"), "block"
                )
            cores_per_block = spark.sparkContext.defaultParallelism / (end - start)
            num_bundles = min(
                num_blocks, math.ceil(max(cores_per_block, rows / self._span))
            )
            item_blocks = self._item_blocks(chunks, start, end)
            # A single bundle needs no checkpoint: each item block is searched in the task that builds it.
            item_blocks = (
                checkpoints.store("items", item_blocks)
                if num_bundles > 1
                else item_blocks
            )
            tiles = (
                _bundle_query_blocks(stage_queries, num_bundles)
                .hint("shuffle_replicate_nl")
                .crossJoin(item_blocks)
            )
            cogrouped = group_by_block(self._found(tiles), num_blocks).cogroup(
                group_by_block(top_k.select(*_KEPT.names), num_blocks)
            )
            top_k = checkpoints.store(
                "kept",
                cogrouped.applyInArrow(
                    _make_merger(self.digits), from_arrow_schema(_KEPT)
                ),
            )
            checkpoints.drop("items")
            start = end
            end = min(end * _STAGE_GROWTH, self._count)
        checkpoints.drop("queries", "pieces")

        score_fields = [
            StructField(name, DoubleType()) for name in ("dot", "boost", "score")
        ]
        result_fields = [
            StructField("position", IntegerType()),
            self.items.frame.schema["item"],
            *score_fields,
        ]
        return top_k.mapInArrow(
            partial(_unpack_results, self.even),
            StructType([*names, *result_fields]).toNullable(),
        )

    def values(self, lookups: DataFrame) -> DataFrame:
        """Add the posting ``value`` for each row's ``key`` and ``place``, dropping unmatched rows."""
        block_size = self._span

        def lookup_values(
            rows: pa.Table, codes: np.ndarray, values: np.ndarray
        ) -> pa.Table:
            key, place = to_numpy_arrays(rows, "key", "place")
            indices = find_sorted_indices(codes, key * block_size + place % block_size)
            return rows.filter(indices >= 0).append_column(
                "value", pa.array(values[indices[indices >= 0]], from_pandas=True)
            )

        schema = StructType(
            [*lookups.schema, StructField("value", DoubleType())]
        ).toNullable()
        return self._with_entries(
            lookups, self.pieces, 0, self._count, lookup_values, schema
        )

    @property
    def _span(self) -> int:
        return BLOCK_ROWS.of(self.pieces.sparkSession)

    @property
    def _count(self) -> int:
        return (self.items.metrics["last"] or 0) // self._span + 1

    @property
    def _shelves(self) -> int:
        return self.items.metrics["shelves"] or 1

    def _with_entries(
        self,
        rows: DataFrame,
        pieces: DataFrame,
        start: int,
        end: int,
        step: Callable,
        schema: StructType,
    ) -> DataFrame:
        """Apply ``step`` to the ``rows`` and postings of each block in ``[start, end)``.

        Chunks are aggregated incrementally, so memory for a hot item scales with its distinct postings
        rather than with the terms summed into them.
        """
        block_size, columns = self._span, rows.columns

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            row_batches, postings, num_pending = [], [], 0
            for batch in batches:
                row_batches.append(
                    batch.select(columns).filter(pc.is_null(batch["piece"]))
                )
                for chunk in batch["piece"].drop_null():
                    postings.append(_unpack_entries(chunk, block_size))
                    num_pending += len(postings[-1][0])
                    if num_pending > block_size:
                        postings = [sum_by_key(*map(np.concatenate, zip(*postings)))]
                        num_pending = 0
            if postings:
                postings = sum_by_key(*map(np.concatenate, zip(*postings)))
                yield from step(
                    pa.Table.from_batches(row_batches), *postings
                ).to_batches()

        combined = union_all(
            [rows.withColumn("block", F.expr(f"int(place div {block_size})")), pieces]
        )
        return group_by_block(
            combined.where(F.col("block").between(start, end - 1)), end - start
        ).applyInArrow(process_block, schema)

    def _item_blocks(self, pieces: DataFrame, start: int, end: int) -> DataFrame:
        block_size = self._span
        num_shelves = self._shelves

        def build_item_block(
            items: pa.Table, codes: np.ndarray, values: np.ndarray
        ) -> pa.Table:
            items = items.sort_by("place")
            place, shelf = to_numpy_arrays(items, "place", "shelf")
            index_by_offset = np.zeros(block_size, np.int32)
            index_by_offset[place % block_size] = np.arange(len(place))
            item_idx = index_by_offset[codes % block_size]
            key = codes // block_size * num_shelves + shelf[item_idx]
            order = stable_argsort(key)
            starts, sizes = find_runs(key[order])
            parts = (
                items.append_column("tie", pc.rank(items["item"]).cast(pa.int32())),
                {"key": key[order[starts]], "size": sizes},
                {"item": item_idx[order], "value": values[order]},
            )
            return pa.table([[pack(part)] for part in parts], schema=_ITEM_BLOCK)

        items = self.items.frame.where("boost IS NOT NULL").select(
            "item", "place", "boost", "shelf"
        )
        return self._with_entries(
            items, pieces, start, end, build_item_block, from_arrow_schema(_ITEM_BLOCK)
        )

    def _found(self, tiles: DataFrame) -> DataFrame:
        num_shelves, digits = self._shelves, self.digits

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in (batch.slice(row, 1) for row in range(len(batch))):
                    item_block = ItemBlock(
                        *(unpack(tile[name]) for name in _ITEM_BLOCK.names),
                        num_shelves,
                        digits,
                    )
                    for query_block in tile["bundle"].flatten():
                        candidates = item_block.best(
                            unpack([query_block["probes"]]),
                            unpack([query_block["limits"]]),
                        )
                        yield pa.record_batch(
                            [[query_block["block"].as_py()], [pack(candidates)]], _FOUND
                        )

        return tiles.mapInArrow(search_tiles, from_arrow_schema(_FOUND))


def _build_query_blocks(probes: DataFrame, query: list[str], count: int) -> DataFrame:
    """Hash queries into ``count`` blocks, each with its packed ``names``, ``limits`` and ``probes`` sorted by key."""

    def pack_block(rows: pa.Table) -> pa.Table:
        aggregations = [("length", "max"), ("key", "list"), ("coefficient", "list")]
        queries = (
            rows.group_by(query, use_threads=False)
            .aggregate(aggregations)
            .combine_chunks()
        )
        flattened = {
            name: pc.list_flatten(queries[f"{name}_list"])
            for name in ("key", "coefficient")
        }
        parts = (
            queries.select(query),
            pa.table(
                {"query": pc.list_parent_indices(queries["key_list"]), **flattened}
            ).sort_by("key"),
            {"length": queries["length_max"], "floor": np.full(len(queries), -np.inf)},
        )
        return pa.table(
            [rows["block"][:1], *([pack(part)] for part in parts)], schema=_QUERY_BLOCK
        )

    grouped = group_by_block(
        probes.withColumn("block", hash_to_block(count, *query)), count
    )
    return grouped.applyInArrow(pack_block, from_arrow_schema(_QUERY_BLOCK))


def _build_query_blocks_by_owner(
    probes: DataFrame, queries: DataFrame, query: list[str], shelves: int, count: int
) -> DataFrame:
    """Like ``_build_query_blocks``, but join queries to probes on the owner, the first ``query`` column."""
    owner_col = query[0]

    def pack_block(probes: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(probes) or not len(queries):
            return _QUERY_BLOCK.empty_table()
        owners = probes[owner_col].combine_chunks().dictionary_encode()
        owner_idx = pc.index_in(queries[owner_col], owners.dictionary)
        queries = queries.filter(pc.is_valid(owner_idx))
        owner_idx = owner_idx.drop_null().to_numpy()
        if not len(queries):
            return _QUERY_BLOCK.empty_table()
        counts = np.bincount(owners.indices.to_numpy())
        probe_idx = stable_argsort(owners.indices.to_numpy())[
            spans(get_start_offsets(counts)[owner_idx], counts[owner_idx])
        ]
        query_idx = np.repeat(np.arange(len(queries)), counts[owner_idx])
        (key, coefficient), (shelf, scale) = to_numpy_arrays(
            probes, "key", "coefficient"
        ), to_numpy_arrays(queries, "shelf", "scale")
        key = key[probe_idx] * shelves + shelf[query_idx]
        coefficient = coefficient[probe_idx] * scale[query_idx]
        parts = (
            queries.select(query),
            pa.table({"query": query_idx, "key": key, "coefficient": coefficient}).take(
                stable_argsort(key)
            ),
            {"length": queries["length"], "floor": np.full(len(queries), -np.inf)},
        )
        return pa.table(
            [queries["block"][:1], *([pack(part)] for part in parts)],
            schema=_QUERY_BLOCK,
        )

    grouped_probes, grouped_queries = (
        group_by_block(
            df.where(F.col(owner_col).isNotNull()).withColumn(
                "block", hash_to_block(count, owner_col)
            ),
            count,
        )
        for df in (probes, queries.where("length > 0"))
    )
    return grouped_probes.cogroup(grouped_queries).applyInArrow(
        pack_block, from_arrow_schema(_QUERY_BLOCK)
    )


def _bundle_query_blocks(query_blocks: DataFrame, count: int) -> DataFrame:
    """Group query blocks into ``count`` partitions, each with one row holding them in a ``bundle`` array."""
    bucketed = query_blocks.select(
        (F.col("block") % count).alias("block"),
        F.struct(*query_blocks.columns).alias("asking"),
    )
    return (
        group_by_block(bucketed, count)
        .agg(F.collect_list("asking").alias("bundle"))
        .select("bundle")
    )


def _make_merger(digits: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that merges a stage's candidates into a query block's top k and updates its thresholds."""

    def merge_top_k(new: pa.Table, current: pa.Table) -> pa.Table:
        if not len(new):
            return current.cast(_KEPT)
        candidates = unpack([*new["found"], *current["found"].drop_null()])
        k = unpack(current["limits"])["length"].to_numpy()
        query, dot, boost = to_numpy_arrays(candidates, "query", "dot", "boost")
        item_ids = candidates["item"].combine_chunks().dictionary_encode()
        sort_keys = to_sort_keys(dot * boost, digits)
        top_idx, position = top_k_per_group(
            query,
            sort_keys,
            pc.rank(item_ids.dictionary).take(item_ids.indices).to_numpy(),
            k,
        )
        kth_idx = top_idx[position == k[query[top_idx]]]
        thresholds = np.full(len(k), -np.inf)
        thresholds[query[kth_idx]] = sort_keys[kth_idx]
        parts = (candidates.take(top_idx), {"length": k, "floor": thresholds})
        return pa.table(
            [current["block"], current["names"], *([pack(part)] for part in parts)],
            schema=_KEPT,
        )

    return merge_top_k


def _unpack_results(
    even: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in map(pa.RecordBatch.drop_null, batches):
        for packed in zip(batch["names"], batch["found"]):
            query_ids, results = (unpack([part]) for part in packed)
            query, dot, boost = to_numpy_arrays(results, "query", "dot", "boost")
            position = np.arange(1, len(query) + 1) - np.repeat(*find_runs(query))
            columns = {
                name: query_ids[name].take(query) for name in query_ids.column_names
            }
            columns |= {"position": position.astype(np.int32), "item": results["item"]}
            score = running_min(dot * boost, position) if even else dot * boost
            for name, values in (("dot", dot), ("boost", boost), ("score", score)):
                columns[name] = pa.array(values, pa.float64(), from_pandas=True)
            yield from pa.table(columns).to_batches(ROWS_PER_BATCH)

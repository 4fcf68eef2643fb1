"""The one-hop neighbourhood, in the co-review graph, of the products seen by a set of users."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.functions.arrays import (
    find_runs,
    split_by_cost,
    spans,
    stable_argsort,
    get_start_offsets,
)
from shelfrank.operators.interactions import Baskets
from shelfrank.plans.block_search import (
    PIECES,
    BlockSearch,
    piece,
    pack_posting_chunks,
    assign_item_positions,
)
from shelfrank.plans.lineage import MeasuredFrame, materialize, settled
from shelfrank.plans.ordering import with_index
from shelfrank.plans.packed import to_numpy_arrays
from shelfrank.plans.parallel import union_all
from shelfrank.plans.settings import BLOCK_ROWS
from shelfrank.plans.skew import ShardedGroups, lookup_join, point_lookup

# Approximate number of entries the search reads from a posting list per user.
_READS_PER_LIST = 40
_PAIR_BATCH_SIZE = 1_000_000
# A product's role flags are sent to its baskets packed into the two bits below its position.
_SOURCE, _TARGET, _ROLES = 1, 2, 4


@dataclass(frozen=True)
class Neighbourhood:
    """The outgoing edges of the ``seen`` products (user_id, product_id).

    Regular ``baskets`` are expanded into pairwise edges. A large basket is kept as a *hub* when that is
    cheaper: instead of one pair for every two products, it is stored as a single posting list, scaled
    for each user by the total weight of that user's seen products in the basket.
    """

    seen: MeasuredFrame
    sources: MeasuredFrame
    baskets: Baskets
    hubs: MeasuredFrame | None

    @classmethod
    def of(cls, baskets: Baskets, seen: MeasuredFrame) -> Neighbourhood:
        user_counts = materialize(
            seen.frame.groupBy("product_id").agg(F.count("*").alias("demand"))
        )
        hubs = None
        if baskets.any_busy:
            cost_saving = F.sum(
                F.col("basket_size") - _READS_PER_LIST * F.col("demand")
            )
            hub_users = materialize(
                lookup_join(
                    baskets.linked.where(baskets.is_busy), user_counts, "product_id"
                )
                .groupBy("user_id")
                .agg(cost_saving.alias("saving"))
                .where(F.col("saving") > 0)
                .select("user_id")
            )
            if hub_users.rows:
                hubs = materialize(
                    lookup_join(baskets.linked, hub_users, "user_id").select(
                        F.col("user_id").alias("hub"),
                        "product_id",
                        "weight",
                        "basket_size",
                    )
                )
        return cls(seen, user_counts.select("product_id"), baskets, hubs)

    def best(
        self,
        boosts: DataFrame,
        queries: MeasuredFrame,
        query_cols: Sequence[str],
        even: bool = False,
    ) -> DataFrame:
        """Return the top unseen neighbours by total edge weight times boost, in ``BlockSearch.top`` format.

        ``boosts`` has product_id, boost and shelf. ``queries`` has the ``query_cols`` (user_id first),
        plus shelf, length and a ``scale`` factor applied to all of the query's edge weights.
        """
        search, user_frames = replace(self._search(boosts), even=even), [self.seen]
        positions = search.items.select(
            F.col("item").alias("product_id"), "place", "boost"
        )
        if self.seen.is_small and not positions.is_small:
            seen_positions = point_lookup(self.seen, positions.frame, ["product_id"])
        else:
            seen_positions = lookup_join(self.seen, positions, "product_id")
        probes = seen_positions.select(
            "user_id", F.col("place").alias("key"), F.lit(1.0).alias("coefficient")
        )
        if self.hubs is not None:
            # Use negative keys for hubs so they cannot collide with product positions.
            hub_indices = with_index(
                self.hubs.frame.select("hub").distinct(), ["hub"], "key"
            )
            hubs = materialize(
                lookup_join(
                    self.hubs, hub_indices.withColumn("key", -1 - F.col("key")), "hub"
                ).drop("hub")
            )
            postings = lookup_join(
                hubs, positions.where("boost IS NOT NULL"), "product_id"
            ).withColumnRenamed("weight", "value")
            search = replace(
                search,
                pieces=union_all(
                    [search.pieces, pack_posting_chunks(postings, hubs.rows)]
                ),
            )
            hub_probes = lookup_join(self.seen, hubs, "product_id").groupBy(
                "user_id", "key"
            )
            hub_probes = materialize(
                hub_probes.agg(F.sum("weight").alias("coefficient"))
            )
            probes, user_frames = union_all([probes, hub_probes.frame]), [
                *user_frames,
                hub_probes,
            ]
        n_probes = sum(part.rows for part in user_frames)
        if (search.items.metrics["shelves"] or 1) > 1:
            probe_counts = (
                union_all(part.frame.select("user_id") for part in user_frames)
                .groupBy("user_id")
                .count()
            )
            n_probes = (
                probe_counts.join(queries.for_join(), "user_id")
                .agg(F.sum("count"))
                .first()[0]
                or 0
            )
        return search.top_for_owners(probes, n_probes, queries, query_cols)

    def weights_of(self, pairs: DataFrame) -> DataFrame:
        """Return (src, dst, edge_weight) for the distinct (seen product, other product) ``pairs`` that are linked."""
        requested = materialize(pairs, settled)
        dst_products = requested.frame.select(
            F.col("dst").alias("product_id")
        ).distinct()
        search = self._search(
            dst_products.withColumns({"boost": F.lit(1.0), "shelf": F.lit(0)})
        )
        src_keys = search.items.select(
            F.col("item").alias("src"), F.col("place").alias("key")
        )
        dst_positions = search.items.select(F.col("item").alias("dst"), "place")
        lookups = lookup_join(
            lookup_join(requested, src_keys, "src"),
            dst_positions,
            "dst",
            groups=partial(ShardedGroups.of, requested, "dst"),
        )
        pairwise_edges = search.values(lookups).select(
            "src", "dst", F.col("value").alias("edge_weight")
        )
        if self.hubs is None:
            return pairwise_edges
        sources = self.hubs.select("hub", F.col("product_id").alias("src"), "weight")
        targets = self.hubs.select(
            "hub", F.col("product_id").alias("dst"), F.col("weight").alias("dst_weight")
        )
        hub_edges = lookup_join(
            lookup_join(requested, sources, "src"), targets, ["hub", "dst"]
        ).select(
            "src", "dst", (F.col("weight") * F.col("dst_weight")).alias("edge_weight")
        )
        return (
            union_all([pairwise_edges, hub_edges])
            .groupBy("src", "dst")
            .agg(F.sum("edge_weight").alias("edge_weight"))
        )

    def _search(self, boosts: DataFrame) -> BlockSearch:
        """Index the non-hub edges into the products in ``boosts``, keying posting lists by source position."""
        loads, hub_users = self.baskets.loads, None
        if self.hubs is not None:
            hub_users = self.hubs.frame.select("hub").distinct()
            load_adjustments = self.hubs.frame.select(
                "product_id", (1 - F.col("basket_size")).alias("load")
            )
            loads = (
                union_all([loads, load_adjustments])
                .groupBy("product_id")
                .agg(F.sum("load").alias("load"))
            )
        is_target = F.col("boost").isNotNull()
        items = assign_item_positions(
            loads.join(
                self.sources.frame.withColumn("is_source", F.lit(True)),
                "product_id",
                "left",
            )
            .join(boosts, "product_id", "left")
            .fillna(False, "is_source")
            .where(F.col("is_source") | is_target)
            .withColumnRenamed("product_id", "item")
        )
        role_flags = (
            F.col("is_source").cast("int") * _SOURCE + is_target.cast("int") * _TARGET
        )
        packed_positions = items.frame.select(
            F.col("item").alias("id"),
            (F.col("place") * _ROLES + role_flags).alias("value"),
        )
        generate_chunks = partial(
            _generate_edge_chunks, BLOCK_ROWS.of(boosts.sparkSession)
        )
        return BlockSearch(
            items,
            self.baskets.matrix.scan(
                packed_positions, generate_chunks, PIECES, hub_users
            ),
        )


def _generate_edge_chunks(span: int, cells: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield each basket's source-to-target edge weight contributions as ``BlockSearch`` posting chunks."""
    basket, weight = to_numpy_arrays(cells, "row", "weight")
    position, role_flags = np.divmod(cells["value"].fill_null(0).to_numpy(), _ROLES)
    sources = np.flatnonzero(role_flags & _SOURCE)
    targets = np.flatnonzero(role_flags & _TARGET)
    targets = targets[stable_argsort(position[targets])]
    counts = np.bincount(basket[sources], minlength=basket.max() + 1)
    starts, counts = get_start_offsets(counts)[basket], counts[basket]
    for block in np.split(targets, find_runs(position[targets] // span)[0][1:]):
        for batch in (
            block[batch_slice]
            for batch_slice in split_by_cost(counts[block], _PAIR_BATCH_SIZE)
        ):
            src = sources[spans(starts[batch], counts[batch])]
            dst = np.repeat(batch, counts[batch])
            src, dst = src[src != dst], dst[src != dst]
            if len(src):
                yield piece(
                    position[src], position[dst], weight[src] * weight[dst], span
                )

"""Graph structure: connected components, communities, hop distances and the k-core."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import zero_if_null
from shelfrank.operators.graph import symmetrize_links, nodes
from shelfrank.operators.interactions import PAIR, Baskets
from shelfrank.operators.overlaps import find_overlapping_pairs
from shelfrank.plans.lineage import (
    MeasuredFrame,
    checkpointed,
    materialize,
    materialize_as_table,
)
from shelfrank.plans.ordering import top_per_group
from shelfrank.plans.parallel import union_all
from shelfrank.plans.skew import ShardedGroups, lookup_join

# Checkpoint the union of BFS levels once it exceeds this many inputs, to keep the query plan small.
_MAX_UNION_INPUTS = 32
# Maximum number of removals applied as lazy filters before the remaining cells are rematerialized.
_MAX_FILTERS = 4


def components(baskets: Baskets) -> DataFrame:
    """Return connected components as (node, component, component_size), labelled by minimum product id.

    Each basket is connected as a star around its minimum product id rather than as a clique. The graph
    is then contracted by mapping each node to the lowest-hash node among itself and its neighbours.
    Reseeding the hash each iteration contracts any graph, even long chains, in O(log n) steps (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    star_edges = baskets.by_user.with_totals(
        baskets.linked.frame.select(*PAIR), dst=F.min("product_id")
    )
    links = _deduplicate_links(star_edges.withColumnRenamed("product_id", "src"))
    labels = materialize(nodes(baskets).withColumn("label", F.col("node")))
    iteration = 0
    while links.rows:
        iteration += 1
        src_key, dst_key = (
            F.struct(F.xxhash64(F.lit(iteration), c), F.col(c).alias("id"))
            for c in ("src", "dst")
        )
        mapping = materialize(
            symmetrize_links(links.frame)
            .groupBy("src")
            .agg(F.min(F.least(src_key, dst_key))["id"].alias("to"))
        )
        links = _deduplicate_links(
            _remap_column(_remap_column(links, mapping, "src"), mapping, "dst")
        )
        labels = materialize(_remap_column(labels, mapping, "label"))
    node_components = ShardedGroups.of(labels, "label").with_totals(
        labels.frame, component=F.min("node"), component_size=F.count("*")
    )
    return node_components.select("node", "component", "component_size")


def _deduplicate_links(edges: DataFrame) -> MeasuredFrame:
    endpoints = [
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    ]
    return materialize_as_table(
        edges.where(F.col("src") != F.col("dst")).select(*endpoints).distinct()
    )


def _remap_column(
    df: DataFrame | MeasuredFrame, mapping: MeasuredFrame, column: str
) -> DataFrame:
    lookup = mapping.select(F.col("src").alias(column), "to")
    return (
        lookup_join(df, lookup, column, "left")
        .withColumn(column, F.coalesce("to", column))
        .drop("to")
    )


def detect_communities(baskets: Baskets, max_iterations: int = 10) -> DataFrame:
    """Return (node, community, community_size) using label propagation over overlapping product pairs.

    Updates are synchronous: each node takes the most frequent label among itself and its
    neighbours, with ties broken by the lowest label.
    """
    links = symmetrize_links(materialize(find_overlapping_pairs(baskets)).frame)
    self_loops = links.select("src", F.col("src").alias("dst")).distinct()
    adjacency = materialize(union_all([links, self_loops]))
    labels = materialize(self_loops.withColumnRenamed("dst", "community"))
    for _ in range(max_iterations):
        votes = (
            lookup_join(adjacency, labels.select("src", "community"), "src")
            .groupBy("dst", "community")
            .agg(
                F.count("*").alias("votes"),
                F.max(F.col("src") == F.col("dst")).alias("kept"),
            )
        )
        top_labels = top_per_group(votes, ["dst"], [F.desc("votes"), "community"], 1)
        labels = materialize(
            top_labels.select(F.col("dst").alias("src"), "community", "kept"),
            changed=F.count_if(~F.col("kept")),
        )
        if not labels.metrics["changed"]:
            break
    communities = ShardedGroups.of(labels, "community").with_totals(
        labels.frame, community_size=F.count("*")
    )
    return communities.select(F.col("src").alias("node"), "community", "community_size")


def compute_hop_distances(
    baskets: Baskets, products: DataFrame, leaders: DataFrame
) -> DataFrame:
    """Return (product_id, hops, nearest_leader) for each catalogued product, with nulls if unreachable.

    Runs a multi-source breadth-first search from ``leaders`` over the baskets. Each step aggregates
    only the cells of the frontier and its adjacent users, so steps along sparse chains are cheap.
    """
    catalogue = products.select("product_id")
    # Cells are only ever removed, so no new hot keys can appear beyond those of the baskets.
    groups = {
        "product_id": lambda: baskets.by_product,
        "user_id": lambda: baskets.by_user,
    }
    unvisited = _RemainingCells(baskets.linked.select(*PAIR))
    degrees = unvisited.cells.frame.groupBy("product_id").count()
    uncatalogued = materialize(
        degrees.join(catalogue, "product_id", "left_anti"), cells=F.sum("count")
    )
    if uncatalogued.rows:
        unvisited.strike(
            uncatalogued,
            "product_id",
            uncatalogued.metrics["cells"],
            groups["product_id"],
        )

    def expand_frontier(
        ids: MeasuredFrame, join_key: str, neighbour_key: str
    ) -> MeasuredFrame:
        by_neighbour = lookup_join(
            unvisited.cells, ids, join_key, groups=groups[join_key]
        ).groupBy(neighbour_key)
        nearest = by_neighbour.agg(
            F.min("nearest_leader").alias("nearest_leader"), F.count("*").alias("count")
        )
        return materialize(nearest, cells=zero_if_null(F.sum("count"))).select(
            neighbour_key, "nearest_leader"
        )

    frontier = materialize(
        leaders.select("product_id", F.col("product_id").alias("nearest_leader"))
    )
    levels = []
    for hops in count():
        levels.append(frontier.frame.withColumn("hops", F.lit(hops)))
        if len(levels) > _MAX_UNION_INPUTS:
            levels = [checkpointed(union_all(levels))]
        users = expand_frontier(frontier, "product_id", "user_id")
        unvisited.strike(
            frontier, "product_id", users.metrics["cells"], groups["product_id"]
        )
        frontier = expand_frontier(users, "user_id", "product_id")
        if not frontier.rows:
            break
    return catalogue.join(union_all(levels).distinct(), "product_id", "left").select(
        "product_id", "hops", "nearest_leader"
    )


def compute_k_core(baskets: Baskets, min_degree: int = 5) -> DataFrame:
    """Return the largest set of (user_id, product_id) where every user and product has degree >= ``min_degree``.

    Low-degree products and users are pruned alternately. After the first iteration, degrees are
    recomputed only for those affected by the previous removal.
    """
    core = _RemainingCells(
        baskets.cells.where(F.col("basket_size") >= min_degree).select(*PAIR)
    )
    candidates = core.cells.frame
    key = "product_id"
    other_key = "user_id"
    while True:
        degrees = candidates.groupBy(key).count()
        low_degree_ids = materialize(
            degrees.where(F.col("count") < min_degree), cells=F.sum("count")
        )
        if not low_degree_ids.rows:
            return core.cells.frame.select(*PAIR)
        affected_ids = materialize(
            lookup_join(core.cells, low_degree_ids, key, "left_semi")
            .select(other_key)
            .distinct()
        )
        core.strike(low_degree_ids, key, low_degree_ids.metrics["cells"])
        candidates, key, other_key = (
            lookup_join(core.cells, affected_ids, other_key, "left_semi"),
            other_key,
            key,
        )


class _RemainingCells:
    """Tracks the user-product cells that remain as users or products are incrementally removed.

    Small removals are applied lazily as anti joins. The cells are rematerialized once half of them
    have been removed, ``_MAX_FILTERS`` is exceeded, or a removal is too large to broadcast.
    """

    def __init__(self, cells: MeasuredFrame):
        self.cells = cells
        self._struck: list[int] = []

    def strike(
        self,
        ids: MeasuredFrame,
        key: str,
        cell_count: int,
        groups: Callable[[], ShardedGroups] | None = None,
    ) -> None:
        remaining = lookup_join(self.cells, ids.select(key), key, "left_anti", groups)
        self._struck.append(cell_count)
        if (
            ids.is_small
            and len(self._struck) <= _MAX_FILTERS
            and 2 * sum(self._struck) < self.cells.rows
        ):
            self.cells = replace(self.cells, frame=remaining)
        else:
            self.cells, self._struck = materialize(remaining), []

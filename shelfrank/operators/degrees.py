"""Compute product degrees and the category-level graph without self-joining large baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import zero_if_null
from shelfrank.functions.weights import zero_if_negligible
from shelfrank.operators.graph import (
    build_basket_pairs,
    build_co_review_graph,
    symmetrize_links,
)
from shelfrank.operators.interactions import Baskets
from shelfrank.plans.lineage import MeasuredFrame, materialize
from shelfrank.plans.ordering import top_per_group
from shelfrank.plans.parallel import union_all
from shelfrank.plans.settings import BUSY_BASKET
from shelfrank.plans.skew import ShardedGroups, lookup_join


def count_neighbours(baskets: Baskets) -> DataFrame:
    """Return the degree of each linked product as (src, edge_count)."""
    counts = _count_edges_by_label(
        baskets, baskets.linked.frame.withColumn("label", F.lit(0))
    )
    return counts.select("src", "edge_count")


def build_category_graph(baskets: Baskets, products: DataFrame) -> DataFrame:
    """Aggregate the edges between catalogue products by source and destination category.

    Weights do not require product pairs: each user contributes their two category totals multiplied together.
    """
    # Wrap the category in a struct to make it a null-safe join key.
    labels = products.select("product_id", F.struct("category").alias("label"))
    cells = materialize(lookup_join(baskets.linked, labels, "product_id")).frame
    label_cols = ["src_label", "dst_label"]
    counts = (
        _count_edges_by_label(baskets, cells)
        .groupBy(*label_cols)
        .agg(F.sum("edge_count").alias("edge_count"))
    )

    user_categories = cells.groupBy("user_id", F.col("label").alias("product_id")).agg(
        F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * F.col("weight")).alias("squares"),
    )
    self_loops = user_categories.select(
        "product_id", "product_id", F.col("weight") * F.col("weight") - F.col("squares")
    )
    weights = (
        build_co_review_graph(Baskets.from_edges(user_categories))
        .union(self_loops)
        .toDF(*label_cols, "weight")
        .groupBy(*label_cols)
        .agg(zero_if_null(F.sum("weight")).alias("total_weight"))
    )
    category_cols = [
        F.col(f"{endpoint}_label.category").alias(f"{endpoint}_category")
        for endpoint in ("src", "dst")
    ]
    category_edges = materialize(
        counts.join(weights, label_cols).select(
            *category_cols, "edge_count", "total_weight"
        )
    )
    return (
        ShardedGroups.of(category_edges, "src_category")
        .with_totals(category_edges.frame, leaving=F.sum("total_weight"))
        .withColumn(
            "share", F.try_divide("total_weight", zero_if_negligible(F.col("leaving")))
        )
        .drop("leaving")
    )


def _count_edges_by_label(baskets: Baskets, cells: DataFrame) -> DataFrame:
    """Return (src, src_label, dst_label, edge_count) for linked ``cells`` with a ``label`` column."""
    regular_cells = cells.where(~baskets.is_busy)
    max_basket_size = min(baskets.largest, BUSY_BASKET.of(cells.sparkSession))
    links = (
        build_basket_pairs(
            regular_cells, regular_cells, max_basket_size, baskets.light_pair_count
        )
        .where(F.col("src") < F.col("dst"))
        .select(
            "src",
            "dst",
            F.col("left.label").alias("src_label"),
            F.col("right.label").alias("dst_label"),
        )
        .distinct()
    )
    large_basket_counts = []
    if baskets.any_busy:
        classes = _ProductEquivalenceClasses(cells.where(baskets.is_busy))
        links = classes.not_covering(links)
        large_basket_counts = [classes.counts()]
    return (
        union_all(
            [
                symmetrize_links(links).withColumn("edge_count", F.lit(1)),
                *large_basket_counts,
            ]
        )
        .groupBy("src", "src_label", "dst_label")
        .agg(F.sum("edge_count").alias("edge_count"))
        .where(F.col("edge_count") > 0)
    )


class _ProductEquivalenceClasses:
    """Groups products that appear in the same large baskets into equivalence classes (the ``circle`` column).

    Members of a class have the same neighbours in those baskets, so classes are paired instead of products;
    three large baskets yield at most seven classes. To scale to many classes, each one counts its *anchor*
    (its basket with the most classes) in aggregate, and is paired only within its other baskets.
    """

    def __init__(self, large_basket_cells: DataFrame):
        signature = [F.bit_xor(F.xxhash64(F.lit(seed), "user_id")) for seed in range(2)]
        self._members = materialize(
            large_basket_cells.groupBy("product_id", "label").agg(
                F.struct(*signature).alias("circle")
            )
        )
        cells_with_class = lookup_join(
            large_basket_cells,
            self._members.select("product_id", "circle"),
            "product_id",
        )
        baskets = Baskets.from_edges(
            cells_with_class.select(
                "user_id", F.col("circle").alias("product_id"), "weight"
            )
        )
        cells = baskets.cells.frame
        self._held = baskets.cells.select(
            F.col("user_id").alias("anchor"), F.col("product_id").alias("other")
        )

        anchor_cells = top_per_group(
            cells, ["product_id"], [F.desc("basket_size"), "user_id"], 1
        )
        self._anchors = materialize(
            anchor_cells.select("product_id", "user_id").toDF("circle", "anchor")
        )
        non_anchor_cells = materialize(
            lookup_join(
                cells.withColumn("circle", F.col("product_id")), self._anchors, "circle"
            ).where("user_id != anchor"),
            pairs=zero_if_null(F.sum("basket_size")),
        )
        class_pairs = build_basket_pairs(
            non_anchor_cells.frame,
            cells,
            baskets.largest,
            non_anchor_cells.metrics["pairs"],
        )
        class_pairs = class_pairs.select(
            "circle", "anchor", F.col("dst").alias("other")
        ).distinct()
        self._beyond_anchor = materialize(
            lookup_join(class_pairs, self._held, ["anchor", "other"], "left_anti").drop(
                "anchor"
            )
        )

    def counts(self) -> DataFrame:
        """Return (src, src_label, dst_label, edge_count), counting only edges from large baskets."""
        class_sizes = materialize(
            self._members.frame.groupBy("circle", "label")
            .count()
            .toDF("other", "dst_label", "size")
        )

        def sum_class_sizes(pairs: MeasuredFrame, key: str) -> DataFrame:
            return (
                lookup_join(pairs, class_sizes, "other")
                .groupBy(key, "dst_label")
                .agg(F.sum("size").alias("size"))
            )

        anchor_counts = lookup_join(
            self._anchors, materialize(sum_class_sizes(self._held, "anchor")), "anchor"
        ).drop("anchor")
        reachable_counts = union_all(
            [anchor_counts, sum_class_sizes(self._beyond_anchor, "circle")]
        )
        reachable_counts = materialize(
            reachable_counts.groupBy("circle", "dst_label").agg(
                F.sum("size").alias("size")
            )
        )
        neighbour_count = F.col("size") - (F.col("label") == F.col("dst_label")).cast(
            "int"
        )
        edge_counts = lookup_join(self._members, reachable_counts, "circle").select(
            "product_id", "label", "dst_label", neighbour_count
        )
        return edge_counts.toDF("src", "src_label", "dst_label", "edge_count")

    def not_covering(self, links: DataFrame) -> DataFrame:
        """Return the ``links`` whose endpoints do not share a large basket."""
        joined = materialize(links)
        for endpoint, class_col in (("src", "circle"), ("dst", "other")):
            members = self._members.select(
                F.col("product_id").alias(endpoint), F.col("circle").alias(class_col)
            )
            joined = lookup_join(joined, members, endpoint, "left")
        joined = lookup_join(joined, self._anchors, "circle", "left")
        joined = lookup_join(joined, self._held, ["anchor", "other"], "left_anti")
        return lookup_join(
            joined, self._beyond_anchor, ["circle", "other"], "left_anti"
        ).select(*links.columns)

"""Exact top-k nearest-neighbour search for products and users, based on user baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import zero_if_null
from shelfrank.functions.weights import zero_if_negligible
from shelfrank.model import Model
from shelfrank.operators.interactions import PAIR, Baskets, get_distinct_users
from shelfrank.operators.neighbourhood import Neighbourhood
from shelfrank.operators.recommend import LIST_LENGTH
from shelfrank.plans.block_search import (
    BlockSearch,
    pack_posting_chunks,
    assign_item_positions,
)
from shelfrank.plans.box_search import BoxSearch
from shelfrank.plans.dot_search import DotSearch
from shelfrank.plans.lineage import MeasuredFrame, materialize
from shelfrank.plans.ordering import with_index
from shelfrank.plans.parallel import union_all
from shelfrank.plans.settings import PRUNING_GAIN
from shelfrank.plans.skew import lookup_join, point_lookup

# Number of entries scanned per basket in the first pass.
_BASKET_DEPTH = 128
# Above this many dimensions, bounding boxes prune too little to be worth their cost.
_MAX_BOX_SEARCH_BASKETS = 8
# Review weights are multiples of 0.01, so scaling them to integers keeps overlaps and ties exact.
_UNITS_PER_POINT = 100
# A cosine similarity below this is treated as floating-point cancellation error.
_EPSILON = 1e-14


def find_related_products(model: Model, top_k: int = LIST_LENGTH) -> DataFrame:
    """Return the top-k neighbours of each catalogued product, scored by edge weight times rank."""
    ranks = model.recommendable.select("product_id", F.col("rank").alias("boost"))
    return _find_nearest_products(model.baskets, ranks, top_k).select(
        "src",
        "position",
        "dst",
        F.col("dot").alias("edge_weight"),
        F.col("score").alias("final_score"),
    )


def find_similar_products(baskets: Baskets, top_k: int = LIST_LENGTH) -> DataFrame:
    """Return each product's top-k neighbours by positive cosine similarity of their user weight vectors."""
    norms = (
        baskets.cells.frame.groupBy("product_id")
        .agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
        .where(zero_if_negligible(F.col("norm")) > 0)
    )
    inverse_norms = materialize(
        norms.select("product_id", (1 / F.col("norm")).alias("boost"))
    )
    return (
        _find_nearest_products(baskets, inverse_norms, top_k, boost_source=True)
        .where(F.col("score") > _EPSILON)
        .select("src", "position", "dst", F.col("score").alias("cosine"))
    )


def _find_nearest_products(
    baskets: Baskets, boosts: MeasuredFrame, top_k: int, boost_source: bool = False
) -> DataFrame:
    """Find each product's top-k neighbours by querying as a user whose basket holds only that product.

    The top entries of several large baskets give only a loose score bound. If fully scanning those
    baskets would dominate the cost, the products they share are searched separately.
    """
    spark = boosts.frame.sparkSession
    sources = boosts
    large_basket_results = []
    if baskets.any_busy:
        by_product = baskets.linked.frame.where(baskets.is_busy).groupBy("product_id")
        memberships = by_product.agg(
            F.count("*").alias("count"), F.sum("basket_size").alias("work")
        )
        shared_products = materialize(
            memberships.where("count > 1"), work=F.sum("work")
        )
        if shared_products.rows and shared_products.metrics[
            "work"
        ] - baskets.light_pair_count > PRUNING_GAIN.of(spark):
            sources = materialize(
                lookup_join(boosts, shared_products, "product_id", "left_anti")
            )
            large_basket_results.append(
                _find_nearest_in_large_baskets(
                    baskets, boosts, shared_products, top_k, boost_source
                )
            )
    query_id = F.col("product_id").alias("user_id")
    scale = F.col("boost") if boost_source else F.lit(1.0)
    queries = sources.select(
        query_id,
        F.lit(top_k).alias("length"),
        F.lit(0).alias("shelf"),
        scale.alias("scale"),
    )
    neighbourhood = Neighbourhood.of(baskets, sources.select(query_id, "product_id"))
    nearest = neighbourhood.best(
        boosts.frame.withColumn("shelf", F.lit(0)), queries, ["user_id"]
    )
    return union_all(
        [nearest.withColumnRenamed("user_id", "src"), *large_basket_results]
    ).withColumnRenamed("item", "dst")


def _find_nearest_in_large_baskets(
    baskets: Baskets,
    boosts: MeasuredFrame,
    shared_products: MeasuredFrame,
    top_k: int,
    boost_source: bool,
) -> DataFrame:
    """Use bounding-box search for products in a few large baskets, and basket prefix search for the rest."""
    cells = lookup_join(baskets.linked, boosts, "product_id")
    product_id = F.col("product_id")
    dot_search = DotSearch(
        cells.select(
            "user_id", product_id.alias("item"), F.col("weight").alias("value"), "boost"
        ),
        query=["src"],
        key=["user_id"],
        excluded=boosts.select(product_id.alias("src"), product_id.alias("item")),
    )
    coefficient = F.col("weight") * (F.col("boost") if boost_source else 1)
    probes = lookup_join(cells, shared_products, "product_id", "left_semi").select(
        product_id.alias("src"),
        "user_id",
        coefficient.alias("coefficient"),
        F.lit(top_k).alias("length"),
    )
    box_sources = materialize(
        shared_products.frame.where(F.col("count") <= _MAX_BOX_SEARCH_BASKETS).select(
            product_id.alias("src")
        )
    )
    dot_results = dot_search.top(
        lookup_join(probes, box_sources, "src", "left_anti"), _BASKET_DEPTH, slack=4
    )
    if not box_sources.rows:
        return dot_results
    box_search = BoxSearch(
        dot_search, get_distinct_users(baskets.linked.frame.where(baskets.is_busy))
    )
    return dot_results.unionByName(
        box_search.top(lookup_join(probes, box_sources, "src", "left_semi"), top_k)
    )


def find_similar_users(
    baskets: Baskets, users: DataFrame, top_k: int = LIST_LENGTH
) -> DataFrame:
    """For each user in ``users``, return the top-k other users by weighted basket overlap (dot product)."""
    scaled_weight = F.rint(zero_if_null("weight") * _UNITS_PER_POINT)
    cells = baskets.cells.select(*PAIR, scaled_weight.alias("units"))
    target_users = materialize(get_distinct_users(users))
    target_cells = materialize(lookup_join(cells, target_users, "user_id"))
    postings = cells.frame.select(
        "product_id", F.col("user_id").alias("item"), F.col("units").alias("value")
    )
    basket_sizes = baskets.cells.frame.groupBy(F.col("user_id").alias("item")).agg(
        F.count("*").alias("load")
    )
    items = assign_item_positions(
        basket_sizes.withColumns({"boost": F.lit(1.0), "shelf": F.lit(0)})
    )
    # Product keys are negative to avoid colliding with user positions, which serve as keys to exclude self-matches.
    product_indices = with_index(
        target_cells.frame.select("product_id").distinct(), ["product_id"], "key"
    )
    product_keys = materialize(product_indices.withColumn("key", -1 - F.col("key")))
    self_exclusions = lookup_join(
        items.select(F.col("item").alias("user_id"), F.col("place").alias("key")),
        target_users,
        "user_id",
    )
    probes = union_all(
        [
            lookup_join(target_cells, product_keys, "product_id").withColumnRenamed(
                "units", "coefficient"
            ),
            self_exclusions,
        ]
    )
    keyed_postings = materialize(
        lookup_join(postings, product_keys, "product_id").drop("product_id")
    )
    posting_chunks = pack_posting_chunks(
        lookup_join(keyed_postings, items.select("item", "place"), "item"),
        keyed_postings.rows,
    )
    probes = probes.withColumns({"length": F.lit(top_k), "shelf": F.lit(0)})
    nearest = materialize(
        BlockSearch(items, posting_chunks, digits=None).top(probes, ["user_id"])
    )
    return (
        point_lookup(
            materialize(lookup_join(target_cells, nearest, "user_id")),
            postings,
            ["product_id", "item"],
        )
        .groupBy("user_id", "position", F.col("item").alias("neighbour_id"))
        .agg(
            F.count("*").alias("shared_products"),
            (F.max("dot") / _UNITS_PER_POINT**2).alias("overlap"),
        )
    )

"""Approximate graph statistics, computed by scanning the reviews instead of enumerating every product pair."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import zero_if_null
from shelfrank.operators.graph import sample_links
from shelfrank.operators.interactions import PAIR, Baskets, drop_null_ids
from shelfrank.operators.reports import TOTAL_COLUMNS
from shelfrank.plans.lineage import materialize
from shelfrank.plans.parallel import union_all
from shelfrank.plans.skew import lookup_join

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
# HyperLogLog sketches with 2**13 registers have a relative error of about 1%.
_REGISTER_BITS = 13
# Share of the error budget given to percentile_approx, and the probability that sampling error exceeds the rest.
_SUMMARY_SHARE, _RISK = 0.1, 0.01


def _sketch(column: str) -> Column:
    """Build a HyperLogLog sketch. Ids are hashed first because sketches ignore nulls and empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), _REGISTER_BITS)


def estimate_neighbour_counts(reviews: DataFrame) -> DataFrame:
    """Return estimated (node, reviewers, neighbours) for exactly those products that have an edge.

    A product's neighbours are the union of its users' baskets, so their count is estimated from the
    union of the basket sketches. Sketch size is bounded regardless of basket size.
    """
    pairs = drop_null_ids(reviews).select(*PAIR)
    basket_sketches = (
        pairs.groupBy("user_id")
        .agg(
            _sketch("product_id").alias("basket"),
            (F.min("product_id") < F.max("product_id")).alias("links"),
        )
        .select("user_id", F.when(F.col("links"), F.col("basket")).alias("basket"))
    )
    union_cardinality = F.hll_sketch_estimate(F.hll_union_agg("basket"))
    return (
        lookup_join(pairs, materialize(basket_sketches), "user_id")
        .groupBy(F.col("product_id").alias("node"))
        .agg(
            F.hll_sketch_estimate(_sketch("user_id")).alias("reviewers"),
            F.greatest(union_cardinality - 1, F.lit(1)).alias("neighbours"),
            F.count("basket").alias("linking_reviews"),
        )
        .where(F.col("linking_reviews") > 0)
        .drop("linking_reviews")
    )


def estimate_graph_totals(reviews: DataFrame) -> DataFrame:
    """Return the dashboard totals. User, product and edge counts are approximate."""
    review_totals = reviews.agg(
        F.hll_sketch_estimate(_sketch("user_id")).alias("total_users"),
        F.hll_sketch_estimate(_sketch("product_id")).alias("total_products"),
        F.count("*").alias("total_reviews"),
    )
    graph_counts = estimate_neighbour_counts(reviews).select(
        F.col("neighbours").alias("graph_edges"), F.lit(1).alias("pagerank_nodes")
    )
    return union_all([review_totals, graph_counts]).agg(
        *[zero_if_null(F.sum(column)).alias(column) for column in TOTAL_COLUMNS]
    )


def estimate_weight_quantiles(
    baskets: Baskets, quantiles: Sequence[float] = QUANTILES, error: float = 0.005
) -> DataFrame:
    """Estimate (quantile, edge_weight) from a sample of edges, within a relative rank error of ``error``.

    A proportion over n pairwise independent samples has a variance of at most 1 / 4n, so Chebyshev's
    inequality gives the required sample size: 1.2 million by default, regardless of graph size.
    The edge count is not known in advance, so the edges are resampled if the sample is too small.
    """
    min_sample_size = 1 / (4 * _RISK * (error * (1 - _SUMMARY_SHARE)) ** 2)
    weight_quantiles = F.percentile_approx(
        "edge_weight", list(quantiles), math.ceil(1 / (error * _SUMMARY_SHARE))
    )
    num_buckets = max(1, int(baskets.pair_count / (4 * min_sample_size)))
    while True:
        sample_stats = sample_links(baskets, num_buckets).agg(
            weight_quantiles.alias("weights"), F.count("edge_weight").alias("links")
        )
        summary = materialize(sample_stats, links=F.max("links"))
        if num_buckets == 1 or summary.metrics["links"] >= min_sample_size:
            break
        num_buckets = max(
            1, int(num_buckets * (summary.metrics["links"] + 1) / (2 * min_sample_size))
        )
    return summary.frame.select(
        F.posexplode("weights").alias("index", "weight")
    ).select(
        F.lit(list(quantiles))[F.col("index")].alias("quantile"),
        F.round("weight", 4).alias("edge_weight"),
    )

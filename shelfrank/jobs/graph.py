"""Jobs that build the user-product graph and the co-review graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.common import load_baskets
from shelfrank.operators import degrees, graph, interactions
from shelfrank.sources.shop import Shop


def interaction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one weighted user-product edge per review, the input to all downstream steps."""
    return interactions.build_review_edges(Shop(spark, data_dir).reviews)


def seen_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's reviewed products, which must be excluded from their recommendations."""
    return interactions.get_seen_products(Shop(spark, data_dir).reviews)


def product_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weighted edges between all products that share a reviewer."""
    return graph.build_co_review_graph(load_baskets(spark, data_dir))


def capped_product_graph(
    spark: SparkSession, data_dir: str, products_per_user: int = 50
) -> DataFrame:
    """Build the graph from each user's top products by weight to limit the influence of very active users."""
    return graph.build_capped_graph(load_baskets(spark, data_dir), products_per_user)


def out_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's total outgoing edge weight."""
    return graph.compute_out_strengths(load_baskets(spark, data_dir))


def transition_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute random walk transition probabilities between products."""
    return graph.transitions(load_baskets(spark, data_dir))


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that have at least one edge, and therefore a PageRank score."""
    return graph.nodes(load_baskets(spark, data_dir))


def category_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the co-review graph by category to show which categories share reviewers."""
    return degrees.build_category_graph(
        load_baskets(spark, data_dir), Shop(spark, data_dir).products
    )

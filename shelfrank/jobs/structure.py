"""Jobs that analyze graph structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.common import load_baskets, fitted_model
from shelfrank.operators import reports, structure
from shelfrank.operators.recommend import get_top_products
from shelfrank.operators.reports import LEADERBOARD_LENGTH


def product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product graph's connected components; a user's products never link to another component."""
    return structure.components(load_baskets(spark, data_dir))


def product_communities(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Detect communities of products with overlapping reviewers using label propagation."""
    return structure.detect_communities(load_baskets(spark, data_dir), iterations)


def hops_from_leaders(
    spark: SparkSession, data_dir: str, top_n: int = LEADERBOARD_LENGTH
) -> DataFrame:
    """Compute each product's hop distance from the top products, which are shown to cold-start users."""
    model = fitted_model(spark, data_dir)
    return structure.compute_hop_distances(
        model.baskets, model.products, get_top_products(model, top_n)
    )


def dense_core(spark: SparkSession, data_dir: str, min_degree: int = 5) -> DataFrame:
    """Return the user-product pairs in the k-core, after pruning low-degree users and products."""
    return structure.compute_k_core(load_baskets(spark, data_dir), min_degree)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show skew with histograms of products per user, users per product and neighbours per product."""
    return reports.compute_degree_distribution(load_baskets(spark, data_dir))

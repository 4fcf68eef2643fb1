"""Reporting jobs for the dashboard and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs.common import load_baskets, fitted_model, resolve_output_folder
from shelfrank.operators import graph, reports
from shelfrank.operators.interactions import build_review_edges
from shelfrank.operators.reports import LEADERBOARD_LENGTH
from shelfrank.plans.parallel import run_concurrently
from shelfrank.sources.shop import Shop
from shelfrank.sources.stored_table import publish


def top_products(
    spark: SparkSession, data_dir: str, length: int = LEADERBOARD_LENGTH
) -> DataFrame:
    """Return the top catalogue products by PageRank."""
    return reports.leaderboard(fitted_model(spark, data_dir), length)


def top_products_per_category(
    spark: SparkSession, data_dir: str, length: int = LEADERBOARD_LENGTH
) -> DataFrame:
    """Return the top products in each category by global PageRank."""
    return reports.build_category_leaderboards(fitted_model(spark, data_dir), length)


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by the mean PageRank of their products."""
    return reports.summarize_categories(fitted_model(spark, data_dir))


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of users, products, reviews, edges and nodes."""
    return reports.compute_graph_totals(
        Shop(spark, data_dir).reviews, load_baskets(spark, data_dir)
    )


def dashboard_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one model's totals, category ranks and leaderboard as JSON.

    Returns the category ranks with the totals added to each row.
    """
    output_dir = resolve_output_folder(spark, output)
    model = fitted_model(spark, data_dir)

    def publish_totals() -> DataFrame:
        return publish(
            reports.compute_graph_totals(model.edges, model.baskets),
            f"{output_dir}/totals",
            "json",
        )

    def publish_ranks() -> DataFrame:
        publish(reports.leaderboard(model), f"{output_dir}/leaderboard", "json")
        return publish(
            reports.summarize_categories(model), f"{output_dir}/categories", "json"
        )

    totals, categories = run_concurrently(spark, publish_totals, publish_ranks)
    counts = totals.first().asDict()
    return categories.withColumns(
        {name: F.lit(n).cast("long") for name, n in counts.items()}
    )


def user_history(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return the reviewed products of one or all users, ranked by descending review weight."""
    shop = Shop(spark, data_dir)
    reviews = (
        shop.reviews
        if user_id is None
        else shop.reviews.where(F.col("user_id") == user_id)
    )
    return reports.histories(build_review_edges(reviews), shop.products)


def user_favourite_categories(
    spark: SparkSession, data_dir: str, length: int = 3
) -> DataFrame:
    """Return each user's top categories by total review weight."""
    shop = Shop(spark, data_dir)
    return reports.get_favourite_categories(
        build_review_edges(shop.reviews), shop.products, length
    )


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's position by PageRank and by review count, with its mean rating."""
    return reports.build_scorecard(
        fitted_model(spark, data_dir), Shop(spark, data_dir).reviews
    )


def unranked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue products that are unranked and can never be recommended, with the reason."""
    shop = Shop(spark, data_dir)
    nodes = graph.nodes(load_baskets(spark, data_dir))
    return reports.find_unranked_products(shop.reviews, shop.products, nodes)

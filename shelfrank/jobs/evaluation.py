"""Jobs for offline evaluation of the recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.weights import review_weight
from shelfrank.jobs.common import fitted_model
from shelfrank.operators import serving
from shelfrank.operators.evaluation import Holdout, compare_methods, compare_weightings
from shelfrank.sources.shop import Shop


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each scoring method by holding out each requesting user's latest product."""
    shop = Shop(spark, data_dir)
    return compare_methods(Holdout.of(shop.reviews, shop.requests), shop.products)


def compare_edge_weightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics for full, rating-only and uniform review weights."""
    shop = Shop(spark, data_dir)
    weightings = {
        "full": review_weight(),
        "rating": F.col("rating").cast("double"),
        "unit": F.lit(1.0),
    }
    holdout = Holdout.of(shop.reviews, shop.requests)
    return compare_weightings(holdout, shop.products, weightings).drop("ndcg")


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product coverage and exposure per category across all recommendation requests."""
    shop = Shop(spark, data_dir)
    recommendations = serving.answer_requests(
        fitted_model(spark, data_dir), shop.requests
    )
    return serving.exposure(recommendations, shop.products)

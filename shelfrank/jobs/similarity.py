"""Jobs that compute product similarity, user similarity and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.common import load_baskets, fitted_model
from shelfrank.operators import overlaps, similarity
from shelfrank.operators.recommend import LIST_LENGTH
from shelfrank.sources.shop import Shop


def related_products(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Return recommendations for each product page, scored as if the user had seen only that product."""
    return similarity.find_related_products(fitted_model(spark, data_dir), length)


def similar_products(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Find each product's nearest neighbours by cosine similarity, which does not favour best sellers."""
    return similarity.find_similar_products(load_baskets(spark, data_dir), length)


def similar_users(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Find the users with the highest review overlap for each requesting user."""
    requests = Shop(spark, data_dir).requests
    return similarity.find_similar_users(
        load_baskets(spark, data_dir), requests, length
    )


def co_review_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: int = 5,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Mine association rules between product pairs, with support, confidence and lift."""
    return overlaps.mine_association_rules(
        load_baskets(spark, data_dir), min_support, min_confidence
    )

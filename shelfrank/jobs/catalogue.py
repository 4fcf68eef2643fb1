"""Jobs that list and search the catalogue and the user directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.jobs.common import fitted_model, resolve_output_folder
from shelfrank.operators.search import find_products, get_top_matches, with_ranks
from shelfrank.sources.shop import Shop
from shelfrank.sources.stored_table import publish


def list_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all registered users as JSON records."""
    return publish(
        Shop(spark, data_dir).users,
        f"{resolve_output_folder(spark, output)}/user_list",
        "json",
    )


def list_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the catalogue as JSON records."""
    products = Shop(spark, data_dir).products
    return publish(
        products, f"{resolve_output_folder(spark, output)}/product_list", "json"
    )


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products matching each saved search by name substring and category."""
    shop = Shop(spark, data_dir)
    return find_products(shop.searches, shop.products)


def search_ranked(spark: SparkSession, data_dir: str, page_size: int = 10) -> DataFrame:
    """Return the first page of each saved search, ordered by PageRank, with the total match count."""
    shop = Shop(spark, data_dir)
    products = with_ranks(shop.products, fitted_model(spark, data_dir).ranks)
    return get_top_matches(find_products(shop.searches, products), page_size)

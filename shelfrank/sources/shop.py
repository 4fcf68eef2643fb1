"""Read the shop's input tables from a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import schemas
from shelfrank.sources.dataset import Dataset, dataset_exists, read_dataset
from shelfrank.sources.folders import Location


@dataclass(frozen=True)
class Shop:
    """Reads each table from ``<folder>/<name>.parquet``; reviews, products and users fall back to CSV."""

    spark: SparkSession
    folder: str

    @property
    def reviews(self) -> DataFrame:
        return self._parquet_or_csv("reviews", schemas.REVIEWS_SCHEMA)

    @property
    def products(self) -> DataFrame:
        return self._parquet_or_csv("products", schemas.PRODUCTS_SCHEMA)

    @property
    def users(self) -> DataFrame:
        return self._parquet_or_csv("users", schemas.USERS_SCHEMA)

    @property
    def dataset(self) -> Dataset:
        return Dataset(self.reviews, self.products, self.users)

    @property
    def review_lines(self) -> DataFrame:
        return self._parquet("review_lines", schemas.RAW_LINES_SCHEMA)

    @property
    def product_lines(self) -> DataFrame:
        return self._parquet("product_lines", schemas.RAW_LINES_SCHEMA)

    @property
    def user_lines(self) -> DataFrame:
        return self._parquet("user_lines", schemas.RAW_LINES_SCHEMA)

    @property
    def review_feed(self) -> DataFrame:
        return self._parquet("review_feed", schemas.REVIEW_FEED_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        return self._parquet("rec_requests", schemas.REQUESTS_SCHEMA)

    @property
    def product_links(self) -> DataFrame:
        return self._parquet("product_links", schemas.PRODUCT_LINKS_SCHEMA)

    @property
    def searches(self) -> DataFrame:
        return self._parquet("catalog_searches", schemas.SEARCHES_SCHEMA)

    def _location(self, table_name: str) -> Location:
        return Location(self.spark, self.folder) / f"{table_name}.parquet"

    def _parquet(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(table_name).path)

    def _parquet_or_csv(self, table_name: str, schema: str) -> DataFrame:
        if self._location(table_name).exists() or not dataset_exists(
            self.spark, self.folder
        ):
            return self._parquet(table_name, schema)
        return getattr(read_dataset(self.spark, self.folder), table_name)

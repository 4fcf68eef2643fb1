"""Explicit schemas for the input tables. No schema is inferred, and all fields are nullable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REVIEWS_SCHEMA = (
    "review_id string, user_id string, product_id string, rating int, helpful_votes int, "
    "verified string"
)
PRODUCTS_SCHEMA = "product_id string, product_name string, category string, price float"
USERS_SCHEMA = "user_id string, username string"

# Raw, unparsed CSV input, one row per line.
RAW_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, raw_text string"
REVIEW_FEED_SCHEMA = f"event_id bigint, op string, {REVIEWS_SCHEMA}, event_time timestamp, arrived_at timestamp"
REQUESTS_SCHEMA = "request_id bigint, user_id string, top_n int, requested_at timestamp"
PRODUCT_LINKS_SCHEMA = "src string, dst string, edge_weight double"
SEARCHES_SCHEMA = "search_id bigint, query_text string, categories array<string>"


def parse_schema(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in parse_schema(schema)
    ]
    return spark.range(1).limit(0).select(*null_columns)

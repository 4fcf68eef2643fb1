"""Cluster users by the category distribution of the products they reviewed."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfrank.operators.interactions import get_seen_products
from shelfrank.plans.lineage import materialize
from shelfrank.plans.ordering import top_per_group, with_index
from shelfrank.plans.skew import lookup_join


def build_category_profiles(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return (user_id, product_count, profile) with each category's share of the user's distinct products.

    A profile is a sparse vector struct (``size``, ``indices``, ``values``) with one dimension per category.
    """
    categorized = products.select("product_id", "category").where(
        F.col("category").isNotNull()
    )
    category_ids = materialize(
        with_index(categorized.select("category").distinct(), ["category"], "axis")
    )
    indexed = materialize(
        lookup_join(categorized, category_ids, "category").select(
            "product_id", F.col("axis").cast("int")
        )
    )
    profile = F.struct(
        F.lit(category_ids.rows).alias("size"),
        F.col("counts.axis").alias("indices"),
        F.transform("counts.count", lambda count: count / F.col("product_count")).alias(
            "values"
        ),
    )
    return (
        lookup_join(get_seen_products(reviews), indexed, "product_id")
        .groupBy("user_id", "axis")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("product_count"),
            F.sort_array(F.collect_list(F.struct("axis", "count"))).alias("counts"),
        )
        .select("user_id", "product_count", profile.alias("profile"))
    )


def segment_users(
    reviews: DataFrame, products: DataFrame, num_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Cluster users with k-means and return (user_id, product_count, segment).

    Many users share a profile, so the model is fitted on the distinct profiles, weighted by user
    count. With at most ``num_segments`` distinct profiles, each becomes its own segment.
    """
    if num_segments < 1:
        raise ValueError(f"There must be at least one segment: {num_segments}")
    profiles = materialize(build_category_profiles(reviews, products))
    profile_counts = materialize(
        profiles.frame.groupBy("profile").count().sortWithinPartitions("profile")
    )
    if num_segments == 1:
        assignments = profiles.frame.withColumn("segment", F.lit(0))
    elif profile_counts.rows <= num_segments:
        ranked = top_per_group(profile_counts.frame, [], ["profile"], num_segments)
        assignments = lookup_join(
            profiles, ranked.withColumn("segment", F.col("position") - 1), "profile"
        )
    else:
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=50,
            seed=seed,
        )
        model = kmeans.fit(
            profile_counts.frame.withColumn("features", _to_sparse_vector("profile"))
        )
        assignments = model.transform(
            profiles.frame.withColumn("features", _to_sparse_vector("profile"))
        )
    return assignments.select("user_id", "product_count", "segment")


def _to_sparse_vector(profile_col: str) -> Column:
    """Convert a profile to a sparse vector via JSON (type 0 is sparse), as Spark has no built-in for this."""
    vector_json = F.to_json(
        F.struct(F.col(profile_col).withField("type", F.lit(0)).alias("vector"))
    )
    return F.from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]

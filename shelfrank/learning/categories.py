"""Predict product categories from co-reviewed products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import order_by_score_desc
from shelfrank.operators.interactions import PAIR, Baskets
from shelfrank.plans.lineage import materialize
from shelfrank.plans.ordering import top_per_group
from shelfrank.plans.skew import lookup_join


def predict_categories(
    baskets: Baskets, labelled: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the ``targets`` (product_id) that have a graph edge, with a ``predicted_category`` column.

    Uses weighted neighbour voting (Macskassy and Provost, 2003): every ``labelled`` product
    (product_id, category) votes in each of its baskets. Votes from large baskets and popular
    products are down-weighted, since both say little about any one neighbour. Products without
    votes fall back to the most frequent category.
    """
    labels = labelled.select("product_id", "category").where(
        F.col("category").isNotNull()
    )
    most_frequent = (
        labels.groupBy("category").count().orderBy(F.desc("count"), "category").first()
    )
    fallback = F.lit(most_frequent["category"] if most_frequent else None)

    reviewer_counts = materialize(baskets.linked.frame.groupBy("product_id").count())
    labels_with_counts = materialize(
        labels.join(reviewer_counts.for_join(), "product_id")
    )
    user_votes = materialize(
        lookup_join(baskets.linked, labels_with_counts, "product_id")
        .groupBy("user_id", F.col("category").alias("voted"))
        .agg(F.sum(1 / (F.col("basket_size") * F.log1p("count"))).alias("votes"))
    )

    linked_targets = materialize(
        targets.join(reviewer_counts.for_join(), "product_id", "left_semi")
    )
    target_pairs = lookup_join(
        baskets.linked.select(*PAIR), linked_targets, "product_id", "left_semi"
    )
    product_votes = (
        lookup_join(target_pairs, user_votes, "user_id")
        .groupBy("product_id", "voted")
        .agg(F.sum("votes").alias("votes"))
    )
    top_categories = top_per_group(
        product_votes, ["product_id"], order_by_score_desc("votes", "voted"), 1
    )
    return linked_targets.frame.join(top_categories, "product_id", "left").select(
        *targets.columns, F.coalesce("voted", fallback).alias("predicted_category")
    )

"""Leaderboards, totals and profiles for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import order_by_score_desc, significant, zero_if_null
from shelfrank.model import Model
from shelfrank.operators.degrees import count_neighbours
from shelfrank.operators.interactions import PAIR, Baskets, drop_null_ids
from shelfrank.operators.recommend import DETAILS, RANK_DECIMALS, get_top_products
from shelfrank.plans.lineage import materialize, measure
from shelfrank.plans.ordering import (
    repeat_rows,
    top_per_group,
    with_exclusive_prefix_sum,
)
from shelfrank.plans.parallel import union_all
from shelfrank.plans.skew import lookup_join

LEADERBOARD_LENGTH = 20
WEIGHT_DECIMALS = 2
TOTAL_COLUMNS = [
    "total_users",
    "total_products",
    "total_reviews",
    "graph_edges",
    "pagerank_nodes",
]


def leaderboard(model: Model, length: int = LEADERBOARD_LENGTH) -> DataFrame:
    """Return the top-ranked catalogue products."""
    return (
        model.with_details(get_top_products(model, length))
        .select("position", *DETAILS, F.round("rank", RANK_DECIMALS).alias("pagerank"))
        .orderBy("position")
    )


def build_listing_leaderboard(
    ranks: DataFrame, listings: DataFrame, length: int = LEADERBOARD_LENGTH
) -> DataFrame:
    """Build a leaderboard from an unvalidated catalogue, ranking duplicate product listings separately."""
    ranked = lookup_join(
        listings, ranks.withColumnRenamed("node", "product_id"), "product_id"
    )
    order = [
        significant("rank").desc(),
        *[F.asc_nulls_last(field) for field in DETAILS],
    ]
    return top_per_group(ranked, [], order, length).select(
        "position", *DETAILS, F.round("rank", RANK_DECIMALS).alias("pagerank")
    )


def build_category_leaderboards(
    model: Model, length: int = LEADERBOARD_LENGTH
) -> DataFrame:
    """Return the top-ranked products in each category."""
    order = order_by_score_desc("rank", "product_id")
    top_products = top_per_group(model.recommendable.frame, ["category"], order, length)
    return model.with_details(top_products.drop("category")).select(
        "category",
        "position",
        "product_id",
        "product_name",
        F.col("rank").alias("pagerank"),
    )


def summarize_categories(model: Model) -> DataFrame:
    """Return mean rank, max rank and ranked product count per category, numbered by descending mean."""
    summary = model.recommendable.frame.groupBy("category").agg(
        F.round(F.avg("rank"), RANK_DECIMALS).alias("avg_pagerank"),
        F.round(F.max("rank"), RANK_DECIMALS).alias("max_pagerank"),
        F.count("*").alias("product_count"),
    )
    order = [F.desc("avg_pagerank"), F.asc_nulls_last("category")]
    return with_exclusive_prefix_sum(summary, [], order, F.lit(1), "ahead").select(
        "category",
        (F.col("ahead") + 1).cast("int").alias("position"),
        *summary.columns[1:],
    )


def compute_graph_totals(edges: DataFrame, baskets: Baskets) -> DataFrame:
    """Return one row of exact totals. A null id counts as one distinct user or product."""
    users = edges.groupBy("user_id").agg(
        F.lit(1).alias("total_users"), F.count("*").alias("total_reviews")
    )
    products = (
        edges.select("product_id").distinct().withColumn("total_products", F.lit(1))
    )
    graph_counts = count_neighbours(baskets).select(
        F.col("edge_count").alias("graph_edges"), F.lit(1).alias("pagerank_nodes")
    )
    return union_all([users, products, graph_counts]).agg(
        *[zero_if_null(F.sum(column)).alias(column) for column in TOTAL_COLUMNS]
    )


def compute_degree_distribution(baskets: Baskets) -> DataFrame:
    """Count users and products by degree, in the basket matrix and in the co-review graph."""
    cells = baskets.cells.frame
    degrees_by_kind = {
        "products_per_user": cells.groupBy("user_id").count(),
        "users_per_product": cells.groupBy("product_id").count(),
        "neighbours_per_product": count_neighbours(baskets).withColumnRenamed(
            "edge_count", "count"
        ),
    }
    degrees = union_all(
        counts.select(F.lit(kind).alias("kind"), F.col("count").alias("degree"))
        for kind, counts in degrees_by_kind.items()
    )
    return degrees.groupBy("kind", "degree").agg(F.count("*").alias("node_count"))


def histories(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Return each user's reviews of catalogue products, with ``position`` assigned by descending weight.

    Duplicate rows are collapsed to counts before sorting and expanded afterwards, so neither a very
    active user nor a heavily duplicated row skews a single task.
    """
    catalogue = measure(products)
    review_counts = (
        drop_null_ids(edges)
        .groupBy(*PAIR, F.round("weight", WEIGHT_DECIMALS).alias("weight"))
        .agg(F.count("*").alias("copies"))
    )
    catalogue_reviews = lookup_join(
        review_counts, catalogue.select("product_id"), "product_id", "left_semi"
    )
    order = [F.desc("weight"), "product_id"]
    with_offsets = with_exclusive_prefix_sum(
        catalogue_reviews, ["user_id"], order, F.col("copies"), "ahead"
    )
    position = (F.col("ahead") + F.col("copy")).cast("int")
    return lookup_join(
        repeat_rows(with_offsets, F.col("copies"), "copy"), catalogue, "product_id"
    ).select("user_id", position.alias("position"), *DETAILS, "weight")


def get_favourite_categories(
    edges: DataFrame, products: DataFrame, length: int = 3
) -> DataFrame:
    """Return each user's top categories by total review weight."""
    categories = products.select("product_id", "category").where(
        F.col("category").isNotNull()
    )
    totals = (
        lookup_join(drop_null_ids(edges), categories, "product_id")
        .groupBy("user_id", "category")
        .agg(
            F.count("*").alias("review_count"),
            F.round(zero_if_null(F.sum("weight")), WEIGHT_DECIMALS).alias(
                "total_weight"
            ),
        )
    )
    return top_per_group(
        totals, ["user_id"], [F.desc("total_weight"), "category"], length
    ).select("user_id", "position", "category", "review_count", "total_weight")


def find_unranked_products(
    reviews: DataFrame, products: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the catalogue products missing from the graph's ``nodes``, with a ``reason`` for each."""
    review_counts = reviews.groupBy("product_id").count()
    return (
        products.join(nodes, F.col("product_id") == F.col("node"), "left_anti")
        .join(review_counts, "product_id", "left")
        .select(
            "product_id",
            "category",
            zero_if_null("count").alias("review_count"),
            F.when(F.col("count").isNull(), "no_reviews")
            .otherwise("no_co_review")
            .alias("reason"),
        )
    )


def build_scorecard(model: Model, reviews: DataFrame) -> DataFrame:
    """Compare each product's position by PageRank with its position by review count."""
    popularity = reviews.groupBy("product_id").agg(
        F.count("*").alias("review_count"), F.avg("rating").alias("mean_rating")
    )
    product_metrics = materialize(
        model.products.join(popularity, "product_id", "left")
        .join(model.ranks, F.col("product_id") == F.col("node"), "left")
        .select(
            "product_id",
            zero_if_null("review_count").alias("review_count"),
            "mean_rating",
            F.col("rank").alias("pagerank"),
            significant("rank").alias("level"),
        )
    ).frame
    ranked = product_metrics
    for value_col, rank_col in (
        ("level", "rank_place"),
        ("review_count", "count_place"),
    ):
        ranked = lookup_join(
            ranked,
            materialize(_rank_distinct_values(product_metrics, value_col, rank_col)),
            value_col,
            "left",
        )
    return ranked.select(
        "product_id",
        "review_count",
        "mean_rating",
        "pagerank",
        "rank_place",
        "count_place",
    )


def _rank_distinct_values(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Rank each distinct non-null value as one plus the number of rows with a higher value, like SQL RANK."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(value_col).count()
    with_offsets = with_exclusive_prefix_sum(
        counts, [], [F.desc(value_col)], F.col("count"), "ahead"
    )
    return with_offsets.select(value_col, (F.col("ahead") + 1).alias(rank_col))


def compare_rankings(old_ranks: DataFrame, new_ranks: DataFrame) -> DataFrame:
    """Full outer join two rankings; ``status`` records whether a node entered, left or stayed."""
    status = (
        F.when(F.col("old_rank").isNull(), "entered")
        .when(F.col("new_rank").isNull(), "left")
        .otherwise("stayed")
    )
    return (
        old_ranks.withColumnRenamed("rank", "old_rank")
        .join(new_ranks.withColumnRenamed("rank", "new_rank"), "node", "full")
        .withColumn("status", status)
    )

"""Read-only jobs that serve a saved model. They read only the model directory and do not recompute ranks.

Loading a model that is not ready raises ``ModelNotReady``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs.common import DEFAULT_USER
from shelfrank.operators import reports
from shelfrank.operators.recommend import LIST_LENGTH, recommend_for_user
from shelfrank.sources.model_store import ModelStore, State

REPORTS = {
    "top_products": reports.leaderboard,
    "category_stats": lambda model, _: reports.summarize_categories(model),
    "graph_stats": lambda model, _: reports.compute_graph_totals(
        model.edges, model.baskets
    ),
}


def show_recommendations(
    spark: SparkSession,
    model_dir: str,
    user_id: str = DEFAULT_USER,
    top_n: int = LIST_LENGTH,
) -> DataFrame:
    """Return a user's recommendations from a saved model, or the top products if they have no reviews."""
    return recommend_for_user(ModelStore(spark, model_dir).load(), user_id, top_n)


def show_report(
    spark: SparkSession,
    model_dir: str,
    report: str = "top_products",
    length: int = reports.LEADERBOARD_LENGTH,
) -> DataFrame:
    """Return a report from a saved model: top_products (of the given length), category_stats or graph_stats."""
    if report not in REPORTS:
        raise ValueError(
            f"There is no report {report!r}; choose from {', '.join(REPORTS)}."
        )
    return REPORTS[report](ModelStore(spark, model_dir).load(), length)


def show_status(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return the latest build status of a model directory, with review and node counts once it is ready."""
    store = ModelStore(spark, model_dir)
    status = store.status()
    model = store.load() if status.state == State.READY else None
    return spark.range(1, numPartitions=1).select(
        F.lit(status.state.value).alias("status"),
        F.lit(status.progress).alias("progress"),
        F.lit(status.message).alias("message"),
        F.lit(model and model.edges.count()).cast("long").alias("total_reviews"),
        F.lit(model and model.ranks.count()).cast("long").alias("pagerank_nodes"),
    )

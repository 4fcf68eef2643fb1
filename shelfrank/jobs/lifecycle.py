"""Jobs that build a model from input files, save it and serve results from it."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs import served
from shelfrank.jobs.common import (
    DEFAULT_USER,
    resolve_output_folder,
    ensure_model_folder,
)
from shelfrank.model import Model
from shelfrank.operators.recommend import LIST_LENGTH, recommend_for_user
from shelfrank.plans.parallel import union_all
from shelfrank.sources.dataset import (
    Dataset,
    dataset_exists,
    read_dataset,
    write_dataset,
)
from shelfrank.sources.model_store import ModelStore, Status, Step
from shelfrank.sources.shop import Shop


class InjectedFailure(RuntimeError):
    """Raised deliberately to test recovery from a failed build."""


def build_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the model from CSV input, or reuse it if it is ready, and return its ranks."""
    output_dir = resolve_output_folder(spark, output)
    model = (
        ModelStore(spark, f"{output_dir}/model")
        .build(_load_csv_dataset(spark, data_dir, output_dir))
        .model()
    )
    return model.ranks.join(
        model.products, F.col("node") == F.col("product_id"), "left"
    ).select("node", "rank", F.col("product_id").isNotNull().alias("catalogued"))


def resume_model_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test recovery by failing a build after its edges are saved, then resuming it."""
    model_dir = f"{resolve_output_folder(spark, output)}/model"
    dataset = Shop(spark, data_dir).dataset
    _build_until_ranking(ModelStore(spark, model_dir), dataset)
    return ModelStore(spark, model_dir).build(dataset).model().ranks


def model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test monitoring by reading the model status throughout a new build and after a failed one."""
    dataset = Shop(spark, data_dir).dataset
    success_dir = resolve_output_folder(spark, None)
    failure_dir = resolve_output_folder(spark, None)
    statuses = [served.show_status(spark, success_dir)]
    ModelStore(spark, success_dir).build(
        dataset, lambda _: statuses.append(served.show_status(spark, success_dir))
    )
    _build_until_ranking(ModelStore(spark, failure_dir), dataset)
    statuses += [
        served.show_status(spark, model_dir) for model_dir in (success_dir, failure_dir)
    ]
    return union_all(
        status.select(F.lit(position).alias("position"), "*")
        for position, status in enumerate(statuses, 1)
    )


def recommend_from_files(
    spark: SparkSession,
    data_dir: str,
    user_id: str = DEFAULT_USER,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Compute one user's recommendations from CSV input in a single run, without saving a model."""
    reviews, products, _ = _load_csv_dataset(
        spark, data_dir, resolve_output_folder(spark, None)
    )
    return recommend_for_user(Model.fit(reviews, products), user_id, length)


def recommend_from_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    user_id: str = DEFAULT_USER,
    top_n: int = 25,
    visitor_id: str = "guest",
) -> DataFrame:
    """Save the model once, then serve ``top_n`` recommendations to a user and the default number to a visitor."""
    model_dir = ensure_model_folder(
        spark, data_dir, resolve_output_folder(spark, output)
    )
    recs_by_user = {
        visitor_id: served.show_recommendations(spark, model_dir, visitor_id),
        user_id: served.show_recommendations(spark, model_dir, user_id, top_n),
    }
    return union_all(
        recs.select(F.lit(requester_id).alias("user_id"), "*")
        for requester_id, recs in recs_by_user.items()
    )


def reports_from_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the model once, then query it for the leaderboard, category ranks and totals."""
    model_dir = ensure_model_folder(
        spark, data_dir, resolve_output_folder(spark, output)
    )
    combined_reports = union_all(
        served.show_report(spark, model_dir, report).select(
            F.lit(report).alias("report"), "*"
        )
        for report in served.REPORTS
    )
    return combined_reports.fillna(1, "position")


def _build_until_ranking(store: ModelStore, dataset: Dataset) -> None:
    def fail_at_ranking(status: Status) -> None:
        if status.progress == Step.RANKING:
            raise InjectedFailure("stopped")

    with suppress(InjectedFailure):
        store.build(dataset, fail_at_ranking)


def _load_csv_dataset(spark: SparkSession, data_dir: str, output_dir: str) -> Dataset:
    """Read ``data_dir`` if it is a CSV dataset; otherwise export its tables to CSV and read the export."""
    if dataset_exists(spark, data_dir):
        return read_dataset(spark, data_dir)
    write_dataset(Shop(spark, data_dir).dataset, f"{output_dir}/input")
    return read_dataset(spark, f"{output_dir}/input")

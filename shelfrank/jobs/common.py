"""Setup helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfrank.model import Model
from shelfrank.operators.interactions import Baskets
from shelfrank.plans.lineage import new_scratch_path
from shelfrank.sources.model_store import ModelStore
from shelfrank.sources.shop import Shop

# Default user id for single-user jobs.
DEFAULT_USER = "U0001"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "job")


def load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets.from_reviews(Shop(spark, data_dir).reviews)


def fitted_model(spark: SparkSession, data_dir: str) -> Model:
    shop = Shop(spark, data_dir)
    return Model.fit(shop.reviews, shop.products)


def ensure_model_folder(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Return the model path under ``output_dir``, building the model first if it is not ready."""
    model_dir = f"{output_dir}/model"
    ModelStore(spark, model_dir).build(Shop(spark, data_dir).dataset)
    return model_dir


def load_or_build_model(spark: SparkSession, data_dir: str, output_dir: str) -> Model:
    return (
        ModelStore(spark, f"{output_dir}/model")
        .build(Shop(spark, data_dir).dataset)
        .model()
    )

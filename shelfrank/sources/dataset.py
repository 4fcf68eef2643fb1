"""Read and write the CSV input dataset: ``reviews.csv``, ``products.csv`` and ``users.csv``."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.plans.parallel import run_concurrently, union_all
from shelfrank.sources import schemas
from shelfrank.sources.csv_files import read_csv, write_csv
from shelfrank.sources.folders import Location

_SCHEMAS = {
    "reviews": schemas.REVIEWS_SCHEMA,
    "products": schemas.PRODUCTS_SCHEMA,
    "users": schemas.USERS_SCHEMA,
}
_EXPORT_MARKER = "_exported"


class Dataset(NamedTuple):
    """The three input tables that a model is built from."""

    reviews: DataFrame
    products: DataFrame
    users: DataFrame

    def stacked(self) -> DataFrame:
        """Union all tables, adding a ``dataset`` column with each row's source table."""
        return union_all(
            getattr(self, name).select(F.lit(name).alias("dataset"), "*")
            for name in _SCHEMAS
        )


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """Check for ``reviews.csv``. It is committed last, so its presence means the dataset is complete."""
    return (Location(spark, path) / "reviews.csv").exists()


def read_dataset(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> Dataset:
    """Read the three inputs by position with their declared schemas; each is a file or a directory.

    ``multiline`` allows newlines in quoted fields but prevents Spark from splitting a file across tasks.
    By default it is enabled for exports, which span many files, and disabled for externally supplied files.
    """
    if not dataset_exists(spark, path):
        raise FileNotFoundError(f"No reviews.csv in {path}")
    if multiline is None:
        multiline = _EXPORT_MARKER in (Location(spark, path) / "reviews.csv").names()
    return Dataset(
        *(
            read_csv(spark, f"{path}/{name}.csv", schema, multiLine=multiline)
            for name, schema in _SCHEMAS.items()
        )
    )


def write_dataset(dataset: Dataset, path: str, overwrite: bool = False) -> bool:
    """Export the tables as CSV and return whether anything was written.

    An existing dataset is replaced only if ``overwrite`` is set. All three tables are fully staged before
    any is committed, so they can be read from the directory being overwritten. Previous outputs are
    backed up under ``_replaced``.
    """
    spark = dataset.reviews.sparkSession
    if not overwrite and dataset_exists(spark, path):
        return False
    output_dir = Location(spark, path)
    staging_dirs = {name: output_dir.unused(f"_{name}") for name in _SCHEMAS}

    def stage_table(name: str) -> None:
        write_csv(
            getattr(dataset, name).select(*schemas.parse_schema(_SCHEMAS[name]).names),
            staging_dirs[name].path,
        )
        (staging_dirs[name] / _EXPORT_MARKER).create()

    run_concurrently(spark, *(partial(stage_table, name) for name in _SCHEMAS))
    backup_dir = (output_dir / "_replaced").unused("export")
    for filename in (f"{name}.csv" for name in _SCHEMAS):
        if (output_dir / filename).exists():
            (output_dir / filename).move_to(backup_dir / filename)
    for name in reversed(_SCHEMAS):
        staging_dirs[name].move_to(output_dir / f"{name}.csv")
    return True

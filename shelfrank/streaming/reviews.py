"""Incrementally update the review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.weights import review_weight
from shelfrank.operators.interactions import PAIR, drop_null_ids, get_seen_products
from shelfrank.plans.lineage import MeasuredFrame
from shelfrank.plans.skew import lookup_join
from shelfrank.sources.clustered_table import ClusteredTable
from shelfrank.sources.review_table import ReviewTable
from shelfrank.streaming.base import StreamJob


class EdgeLog(StreamJob):
    """Appends a weighted edge for each review in a stream, such as a CSV file source."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._edges = self.table(
            "edges",
            "review_id string, user_id string, product_id string, weight double",
        )

    def transform(self, reviews: DataFrame) -> DataFrame:
        return reviews.select("review_id", *PAIR, review_weight().alias("weight"))

    def write_batch(self, micro_batch: MeasuredFrame, batch_id: int) -> None:
        self._edges.append(micro_batch.frame, batch_id)

    def result(self) -> DataFrame:
        return self._edges.read()


class ReviewUpserts(StreamJob):
    """Applies a stream of review inserts, updates and deletes to a table initialized from ``reviews``."""

    def __init__(self, spark: SparkSession, job_dir: str, reviews: DataFrame):
        super().__init__(spark, job_dir)
        self._reviews = ReviewTable(spark, f"{job_dir}/reviews").create(reviews)

    def write_batch(self, micro_batch: MeasuredFrame, batch_id: int) -> None:
        self._reviews.apply(micro_batch.frame, batch_id)

    def result(self) -> DataFrame:
        return self._reviews.weighted_reviews()


class FirstReviews(StreamJob):
    """Tracks the earliest new review for each user-product pair that is not already in ``reviews``.

    A late-arriving event with an earlier event time replaces the stored one. Deduplication is
    unnecessary, since duplicate events cannot change a minimum.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str, reviews: DataFrame):
        super().__init__(spark, job_dir)
        self._reviewed = ClusteredTable(
            get_seen_products(reviews), f"{job_dir}/reviewed", "user_id"
        )
        self._first = self.table(
            "first_reviews",
            "user_id string, product_id string, event_id bigint, review_id string, rating int, "
            "event_time timestamp",
            key=PAIR,
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        earliest_event = F.min(
            F.struct("event_time", "event_id", "review_id", "rating")
        )
        inserts_df = drop_null_ids(feed_df).where(F.col("op") == "add")
        return (
            inserts_df.groupBy(*PAIR)
            .agg(earliest_event.alias("first"))
            .select(*PAIR, "first.*")
        )

    def write_batch(self, micro_batch: MeasuredFrame, batch_id: int) -> None:
        existing_pairs_df = lookup_join(
            self._reviewed.around(micro_batch.frame),
            micro_batch.select(*PAIR),
            PAIR,
            "left_semi",
        )
        self._first.merge(
            micro_batch.frame.join(existing_pairs_df, PAIR, "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self._first.read()

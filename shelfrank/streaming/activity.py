"""Streaming event-time aggregations of new reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.numbers import zero_if_null
from shelfrank.functions.weights import review_weight
from shelfrank.operators.reports import LEADERBOARD_LENGTH, WEIGHT_DECIMALS
from shelfrank.plans.lineage import MeasuredFrame, materialize, measure
from shelfrank.plans.ordering import top_per_group
from shelfrank.plans.parallel import union_all
from shelfrank.plans.skew import lookup_join, stream_lookup
from shelfrank.streaming.base import StreamJob, new_reviews

_MICROSECONDS_PER_HOUR = 60 * 60 * 1_000_000
_MICROSECONDS_PER_DAY = 24 * _MICROSECONDS_PER_HOUR
_DAILY_GROUP_KEYS = ["review_day", "category"]
_DAILY_METRICS_SCHEMA = "review_day date, category string, review_count bigint, reviewer_count bigint, mean_weight double"


class CategoryActivity(StreamJob):
    """Tracks review count, distinct users and mean weight per category and UTC day, with unbounded lateness."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str, products: DataFrame):
        super().__init__(spark, job_dir)
        self._categories = measure(products.select("product_id", "category"))
        self._activity = self.table(
            "activity", _DAILY_METRICS_SCHEMA, key=_DAILY_GROUP_KEYS
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        """Deduplicate and then count, since streaming does not support distinct aggregations.

        Each event is exploded into an event row and a user row, which are then deduplicated. Events
        with a null user ID emit no user row, as those would skew into one task per day and category.
        """
        is_event = F.col("is_event")
        return (
            stream_lookup(
                feed_df.where(F.col("op") == "add"),
                self._categories,
                "product_id",
                "event_id",
            )
            .withColumn("is_event", F.explode(F.lit([True, False])))
            .where(is_event | F.col("user_id").isNotNull())
            .select(
                _utc_day(F.unix_micros("event_time")).alias("review_day"),
                "category",
                F.when(is_event, F.col("event_id")).alias("event_id"),
                F.when(~is_event, F.col("user_id")).alias("user_id"),
                F.when(is_event, review_weight()).alias("weight"),
            )
            .dropDuplicates(["review_day", "category", "event_id", "user_id"])
            .groupBy("review_day", "category")
            .agg(
                F.count("event_id").alias("review_count"),
                F.count("user_id").alias("reviewer_count"),
                F.avg("weight").alias("mean_weight"),
            )
        )

    def write_batch(self, micro_batch: MeasuredFrame, batch_id: int) -> None:
        self._activity.merge(micro_batch.frame, batch_id)

    def result(self) -> DataFrame:
        return self._activity.read()


class BoundedLatenessActivity(StreamJob):
    """Computes the ``CategoryActivity`` metrics with bounded lateness, for a feed ordered by arrival.

    Events that arrive more than ``hours`` after their event time go to a late-events table. Once
    arrival time passes the end of a day by that threshold, the day's metrics are finalized and
    written, and its events are evicted from state. Lateness is computed from each event's own
    timestamps, since a watermark would make it depend on micro-batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, products: DataFrame, hours: int = 24
    ):
        super().__init__(spark, job_dir)
        self._categories = measure(products.select("product_id", "category"))
        self._bound = hours * _MICROSECONDS_PER_HOUR
        event_schema = "event_id bigint, review_day date, category string, user_id string, weight double"
        self.open_events = self.table("open_events", event_schema, key=["event_id"])
        self.late_events = self.table(
            "late_events", f"{event_schema}, review_id string", key=["event_id"]
        )
        self.closed_days = self.table("closed_days", _DAILY_METRICS_SCHEMA)
        self._clock = self.table("clock", "arrived_at timestamp")

    def write_batch(self, micro_batch: MeasuredFrame, batch_id: int) -> None:
        previous_clock_df = self._clock.read(before_batch=batch_id)
        clock_df = union_all([previous_clock_df, micro_batch.frame]).agg(
            F.max("arrived_at").alias("arrived_at")
        )
        was_closed = self._closed_by(previous_clock_df)
        is_closed = self._closed_by(clock_df)
        events_df = materialize(
            lookup_join(micro_batch.where("op = 'add'"), self._categories, "product_id")
            .withColumns(
                {
                    "review_day": _utc_day(F.unix_micros("event_time")),
                    "weight": review_weight(),
                }
            )
            .distinct()
        ).frame
        is_late = (
            F.unix_micros("arrived_at") - F.unix_micros("event_time") > self._bound
        )

        # An on-time event for an already closed day must be a duplicate delivery.
        state_df = self.open_events.read(before_batch=batch_id)
        on_time_df = events_df.where(~is_late & ~was_closed).select(*state_df.columns)
        finalized = materialize(state_df.union(on_time_df).where(is_closed).distinct())
        if finalized.rows:
            self.closed_days.append(_aggregate_daily_metrics(finalized.frame), batch_id)
        self.late_events.merge(events_df.where(is_late), batch_id)
        self.open_events.merge(
            on_time_df.where(~is_closed)
            .union(finalized.frame)
            .withColumn("deleted", is_closed),
            batch_id,
        )
        self._clock.replace(clock_df, batch_id)

    def result(self) -> DataFrame:
        """Return the metrics for closed and open days, including late-event counts."""
        late_counts_df = (
            self.late_events.read()
            .groupBy(*_DAILY_GROUP_KEYS)
            .agg(F.count("*").alias("late_count"))
        )
        metrics_df = union_all(
            [
                self.closed_days.read(),
                _aggregate_daily_metrics(self.open_events.read()),
                late_counts_df,
            ]
        )
        combined_df = metrics_df.groupBy(*_DAILY_GROUP_KEYS).agg(
            *(
                F.max(name).alias(name)
                for name in metrics_df.drop(*_DAILY_GROUP_KEYS).columns
            )
        )
        return combined_df.fillna(0, ["review_count", "reviewer_count", "late_count"])

    def _closed_by(self, clock_df: DataFrame) -> Column:
        max_arrival = clock_df.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        return (
            F.lit(False)
            if max_arrival is None
            else F.col("review_day") < _utc_day(F.lit(max_arrival - self._bound))
        )


class TrendingProducts(StreamJob):
    """Ranks catalog products by new review weight in 7-day sliding windows starting each UTC midnight."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        products: DataFrame,
        length: int = LEADERBOARD_LENGTH,
    ):
        super().__init__(spark, job_dir)
        self._catalogue = measure(products.select("product_id"))
        self._length = length
        self._weeks = self.table(
            "weeks",
            "window_start timestamp, product_id string, review_count bigint, total_weight double",
            key=["window_start", "product_id"],
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        total_weight = F.round(zero_if_null(F.sum(review_weight())), WEIGHT_DECIMALS)
        return (
            new_reviews(feed_df)
            .groupBy(F.window("event_time", "7 days", "1 day"), "product_id")
            .agg(F.count("*").alias("review_count"), total_weight.alias("total_weight"))
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )

    def write_batch(self, micro_batch: MeasuredFrame, batch_id: int) -> None:
        self._weeks.merge(
            lookup_join(micro_batch, self._catalogue, "product_id", "left_semi"),
            batch_id,
        )

    def result(self) -> DataFrame:
        order_by = [F.desc("total_weight"), "product_id"]
        return top_per_group(
            self._weeks.read(), ["window_start"], order_by, self._length
        ).select(
            "window_start", "position", "product_id", "review_count", "total_weight"
        )


def _utc_day(epoch_micros: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(epoch_micros / _MICROSECONDS_PER_DAY).cast("int")
    )


def _aggregate_daily_metrics(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy(*_DAILY_GROUP_KEYS).agg(
        F.count("*").alias("review_count"),
        F.count_distinct("user_id").alias("reviewer_count"),
        F.avg("weight").alias("mean_weight"),
    )

"""Incrementally update the co-review graph and its totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.numbers import sum_non_null, zero_if_null
from shelfrank.operators.changes import LINK, added_link_weights
from shelfrank.operators.graph import symmetrize_links
from shelfrank.operators.interactions import PAIR, build_review_edges
from shelfrank.plans.lineage import MeasuredFrame, materialize
from shelfrank.plans.parallel import run_concurrently, union_all
from shelfrank.plans.skew import join_null_safe, lookup_join
from shelfrank.sources.clustered_table import ClusteredTable
from shelfrank.streaming.base import StreamJob, new_reviews

_TOTAL_COLUMNS = ["total_users", "total_products", "total_reviews", "pagerank_nodes"]


class IncrementalGraph(StreamJob):
    """Tracks the weight that streamed reviews add to each edge of the graph built from ``reviews``.

    Each micro-batch joins its new reviews only to the review history of the users in that batch.
    """

    def __init__(self, spark: SparkSession, job_dir: str, reviews: DataFrame):
        super().__init__(spark, job_dir)
        self._old_edges = ClusteredTable(
            build_review_edges(reviews), f"{job_dir}/old_edges", "user_id"
        )
        self._new_edges = self.table(
            "new_edges", "user_id string, product_id string, weight double"
        )
        self._links = self.table(
            "links", "src string, dst string, added_weight double", key=LINK
        )

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return build_review_edges(new_reviews(feed_df))

    def write_batch(self, micro_batch: MeasuredFrame, batch_id: int) -> None:
        existing_edges_df = union_all(
            [
                self._old_edges.around(micro_batch.frame),
                self._new_edges.read(before_batch=batch_id),
            ]
        )
        weight_deltas = materialize(
            added_link_weights(existing_edges_df, micro_batch.frame)
        )
        previous_weights_df = self._links.read(keys=weight_deltas).withColumnRenamed(
            "added_weight", "so_far"
        )
        updated_weights_df = weight_deltas.frame.join(
            previous_weights_df, LINK, "left"
        ).withColumn(
            "added_weight", sum_non_null(F.col("so_far"), F.col("added_weight"))
        )
        self._links.merge(updated_weights_df, batch_id)
        self._new_edges.append(micro_batch.frame, batch_id)

    def result(self) -> DataFrame:
        return symmetrize_links(self._links.read())


class LiveTotals(StreamJob):
    """Publishes exact totals of users, products, reviews and linked products after each batch.

    Per-user state is only the minimum and maximum product ID. If they are equal, the user has
    reviewed one product; once they differ, that product and all the user's later ones are linked.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._users = self.table(
            "users", "user_id string, low string, high string", ["user_id"]
        )
        self._products = self.table(
            "products", "product_id string, linked boolean", ["product_id"]
        )
        self._totals = self.table(
            "totals", ", ".join(f"{column} bigint" for column in _TOTAL_COLUMNS)
        )

    def transform(self, reviews: DataFrame) -> DataFrame:
        return reviews.select(*PAIR)

    def write_batch(self, micro_batch: MeasuredFrame, batch_id: int) -> None:
        users = materialize(
            self._updated_users(micro_batch, batch_id), new=F.count_if("is_new")
        )
        multi_product_users = users.where(
            F.col("user_id").isNotNull() & (F.col("low") < F.col("high"))
        )
        is_linked = F.col("high").isNotNull().alias("linked")
        product_flags_df = union_all(
            [
                lookup_join(micro_batch, multi_product_users, "user_id", "left").select(
                    "product_id", is_linked
                ),
                multi_product_users.frame.select(
                    F.coalesce("old_low", "low").alias("product_id"), is_linked
                ),
            ]
        )
        products = materialize(
            self._updated_products(product_flags_df, batch_id),
            new=F.count_if("is_new"),
            newly_linked=F.count_if("linked"),
        )
        deltas = {
            "total_users": users.metrics["new"],
            "total_products": products.metrics["new"],
            "total_reviews": micro_batch.rows,
            "pagerank_nodes": products.metrics["newly_linked"],
        }
        totals_df = self._summed(self._totals.read(before_batch=batch_id)).withColumns(
            {column: F.col(column) + delta for column, delta in deltas.items()}
        )
        run_concurrently(
            self.spark,
            partial(self._users.merge, users.frame, batch_id),
            partial(self._products.merge, products.frame, batch_id),
            partial(self._totals.replace, totals_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self._summed(self._totals.read())

    def _updated_users(self, micro_batch: MeasuredFrame, batch_id: int) -> DataFrame:
        min_max_aggs = [
            F.min("product_id").alias("low"),
            F.max("product_id").alias("high"),
        ]
        incoming = materialize(micro_batch.frame.groupBy("user_id").agg(*min_max_aggs))
        existing_df = self._users.read(before_batch=batch_id, keys=incoming).select(
            "*", F.lit(True)
        )
        existing_df = existing_df.toDF("user_id", "old_low", "old_high", "known")
        return join_null_safe(incoming.frame, existing_df, ["user_id"], "left").select(
            "user_id",
            F.least("low", "old_low").alias("low"),
            F.greatest("high", "old_high").alias("high"),
            "old_low",
            F.col("known").isNull().alias("is_new"),
        )

    def _updated_products(
        self, product_flags_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the products that are new or newly linked."""
        is_linked = F.max("linked") & F.col("product_id").isNotNull()
        incoming = materialize(
            product_flags_df.groupBy("product_id").agg(is_linked.alias("linked"))
        )
        existing_df = self._products.read(before_batch=batch_id, keys=incoming).toDF(
            "product_id", "was_linked"
        )
        return (
            join_null_safe(incoming.frame, existing_df, ["product_id"], "left")
            .withColumn("is_new", F.col("was_linked").isNull())
            .where("is_new OR (linked AND NOT was_linked)")
        )

    @staticmethod
    def _summed(totals_df: DataFrame) -> DataFrame:
        """Sum the totals into exactly one row, with zeros if nothing has been published yet."""
        return totals_df.agg(
            *[zero_if_null(F.sum(column)).alias(column) for column in _TOTAL_COLUMNS]
        )

"""Build weighted user-product edges and per-user product baskets from reviews."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from shelfrank.functions.numbers import zero_if_null
from shelfrank.functions.weights import VERIFIED, review_weight
from shelfrank.plans.block_matrix import BlockMatrix
from shelfrank.plans.lineage import (
    MeasuredFrame,
    checkpointed,
    materialize,
    measure,
    settled,
)
from shelfrank.plans.ordering import top_per_group
from shelfrank.plans.settings import BUSY_BASKET
from shelfrank.plans.skew import ShardedGroups

PAIR = ["user_id", "product_id"]


def build_review_edges(reviews: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return one edge (user_id, product_id, weight) per review. ``verified`` may be a string or boolean."""
    if isinstance(reviews.schema["verified"].dataType, BooleanType):
        reviews = reviews.withColumn("verified", F.when(F.col("verified"), VERIFIED))
    return reviews.select(
        *PAIR, (review_weight() if weight is None else weight).alias("weight")
    )


def drop_null_ids(rows: DataFrame) -> DataFrame:
    """Drop rows with a null user_id or product_id."""
    return rows.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())


def get_seen_products(reviews: DataFrame) -> DataFrame:
    """Return the distinct products each user reviewed, regardless of rating."""
    return drop_null_ids(reviews).select(*PAIR).distinct()


def get_distinct_users(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null user IDs."""
    return rows.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def first_reviews(reviews: DataFrame) -> DataFrame:
    """Return each user's earliest review of each product. Null IDs are grouped like any other value."""
    return top_per_group(reviews, PAIR, ["review_id"], 1).drop("position")


def build_basket_cells(edges: DataFrame) -> DataFrame:
    """Build the DataFrame for ``Baskets.cells`` without materializing it."""
    edges = drop_null_ids(edges)
    user_groups = ShardedGroups.of_many(edges, "user_id")
    if user_groups.hot is None:
        # Partition by user so that the per-cell sums and per-user totals share one shuffle.
        edges = edges.repartition("user_id")
    cells = user_groups.with_totals(
        edges.groupBy(*PAIR).agg(F.sum("weight").alias("weight")),
        basket_size=F.count("*"),
        basket_weight=F.sum("weight"),
        weighted_cells=F.count("weight"),
    )
    others_weight = F.when(
        F.col("weighted_cells") > F.col("weight").isNotNull().cast("int"),
        F.col("basket_weight") - zero_if_null("weight"),
    )
    return cells.select(
        *PAIR, "weight", "basket_size", others_weight.alias("others_weight")
    )


@dataclass(frozen=True)
class Baskets:
    """The user-product matrix that backs all graph queries.

    ``cells`` has one row per user and product, with ``weight`` summed over their reviews, the
    user's ``basket_size`` and ``others_weight``, the total weight of the user's other products. A
    weight is null if all of its terms are null.
    """

    cells: MeasuredFrame

    @classmethod
    def from_reviews(cls, reviews: DataFrame) -> Baskets:
        return cls.from_edges(build_review_edges(reviews))

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Baskets:
        cells = build_basket_cells(edges)
        return cls(materialize(cells, settled, **_basket_size_metrics(cells)))

    @classmethod
    def from_saved(cls, cells: DataFrame) -> Baskets:
        return cls(measure(cells, **_basket_size_metrics(cells)))

    def evened(self) -> Baskets:
        """Return baskets reweighted so that each contributes a total link weight of about 1 per product."""
        weight = F.pow("basket_size", -0.5)
        weight_cols = {
            "weight": weight,
            "others_weight": weight * (F.col("basket_size") - 1),
        }
        return Baskets(
            replace(self.cells, frame=self.cells.frame.withColumns(weight_cols))
        )

    @property
    def linked(self) -> MeasuredFrame:
        """The cells of users with more than one product; only these create links between products."""
        return self.cells.where(F.col("basket_size") > 1)

    @property
    def largest(self) -> int:
        return self.cells.metrics["largest"] or 0

    @property
    def pair_count(self) -> int:
        """The number of rows that self-joining every basket would produce."""
        return int(self.cells.metrics["pairs"] or 0)

    @property
    def light_pair_count(self) -> int:
        """The approximate pair count for operators that avoid self-joining large baskets."""
        return self.cells.metrics["light_pairs"] or 0

    @property
    def is_busy(self) -> Column:
        """True for cells of large baskets (over ``BUSY_BASKET``), which are expensive to self-join."""
        return F.col("basket_size") > BUSY_BASKET.of(self.cells.frame.sparkSession)

    @property
    def any_busy(self) -> bool:
        return self.largest > BUSY_BASKET.of(self.cells.frame.sparkSession)

    @cached_property
    def matrix(self) -> BlockMatrix:
        """The linked cells, packed once for all rankings and searches. Baskets are never split across blocks."""
        cells = self.linked.select(*PAIR, F.col("weight").cast("double"))
        return BlockMatrix(cells, ShardedGroups(("user_id",)), "product_id")

    @cached_property
    def loads(self) -> DataFrame:
        """(product_id, load): the total size of each linked product's baskets, an upper bound on its degree."""
        return checkpointed(
            self.linked.frame.groupBy("product_id").agg(
                F.sum("basket_size").alias("load")
            )
        )

    @cached_property
    def by_user(self) -> ShardedGroups:
        return ShardedGroups.of(self.cells, "user_id", largest=self.largest)

    @cached_property
    def by_product(self) -> ShardedGroups:
        return ShardedGroups.of(self.cells, "product_id")


def _basket_size_metrics(cells: DataFrame) -> dict[str, Column]:
    size = F.col("basket_size")
    return {
        "largest": F.max(size),
        "pairs": F.sum(size.cast("double")),
        "light_pairs": F.sum(F.least(size, F.lit(BUSY_BASKET.of(cells.sparkSession)))),
    }

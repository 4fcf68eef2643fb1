"""Predict ratings as the global mean plus a user bias and a product bias."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import zero_if_null
from shelfrank.functions.weights import HIGHEST_RATING, LOWEST_RATING, has_valid_rating
from shelfrank.operators.interactions import PAIR, drop_null_ids
from shelfrank.plans.lineage import MeasuredFrame, materialize
from shelfrank.plans.skew import lookup_join


def get_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Return distinct reviews with non-null user and product ids and a rating in the valid range."""
    return (
        drop_null_ids(reviews)
        .where(has_valid_rating())
        .select("review_id", *PAIR, "rating")
        .distinct()
    )


@dataclass(frozen=True)
class RatingModel:
    """The baseline predictor of Koren (2008). Unknown users and products have zero bias."""

    mean: float
    user_biases: MeasuredFrame
    product_biases: MeasuredFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, shrinkage: float = 2.0, iterations: int = 3
    ) -> RatingModel:
        """Fit product and user biases alternately, regularized by ``shrinkage`` pseudo-ratings at the mean."""
        ratings = materialize(train_df.select(*PAIR, "rating"), mean=F.avg("rating"))
        mean = ratings.metrics["mean"] or (LOWEST_RATING + HIGHEST_RATING) / 2

        def fit_biases(
            key: str, other_key: str, other_biases: MeasuredFrame | None
        ) -> MeasuredFrame:
            df = ratings.frame
            residual = F.col("rating") - mean
            if other_biases is not None:
                df = lookup_join(ratings, other_biases, other_key, "left")
                residual -= zero_if_null("bias")
            bias = F.sum(residual) / (F.count("*") + shrinkage)
            return materialize(df.groupBy(key).agg(bias.alias("bias")))

        user_biases = None
        for _ in range(max(iterations, 1)):
            product_biases = fit_biases("product_id", "user_id", user_biases)
            user_biases = fit_biases("user_id", "product_id", product_biases)
        return cls(mean, user_biases, product_biases)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` to each (user_id, product_id) row, clamped to the valid rating range."""
        scored = pairs.withColumn("prediction", F.lit(self.mean))
        for key, biases in zip(PAIR, (self.user_biases, self.product_biases)):
            adjusted = F.col("prediction") + zero_if_null("bias")
            scored = (
                lookup_join(scored, biases, key, "left")
                .withColumn("prediction", adjusted)
                .drop("bias")
            )
        clamped = F.greatest(
            F.lit(LOWEST_RATING), F.least("prediction", F.lit(HIGHEST_RATING))
        )
        return scored.select(*pairs.columns, clamped.alias("prediction"))

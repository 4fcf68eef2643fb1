"""The fitted recommender: weighted edges, baskets, product ranks and the catalogue."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.interactions import Baskets, build_review_edges
from shelfrank.operators.pagerank import DAMPING, ITERATIONS, compute_product_ranks
from shelfrank.plans.lineage import MeasuredFrame, materialize, measure
from shelfrank.plans.parallel import run_concurrently
from shelfrank.plans.skew import lookup_join, point_lookup


@dataclass(frozen=True)
class Model:
    """The fitted state used to compute recommendations and reports.

    Unless ``saved_ranks`` is given, ranks are computed lazily and cached.
    """

    edges: DataFrame
    baskets: Baskets
    products: DataFrame
    users: DataFrame | None = None
    saved_ranks: DataFrame | None = None
    iterations: int = ITERATIONS
    damping: float = DAMPING

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        products: DataFrame,
        *,
        weight: Column | None = None,
        iterations: int = ITERATIONS,
        damping: float = DAMPING,
    ) -> Model:
        """Fit on all ``reviews``, optionally with a custom per-review ``weight`` expression."""
        edges = build_review_edges(reviews, weight)
        baskets = Baskets.from_edges(edges)
        return cls(edges, baskets, products, iterations=iterations, damping=damping)

    @property
    def spark(self) -> SparkSession:
        return self.edges.sparkSession

    @cached_property
    def ranks(self) -> DataFrame:
        """(node, rank) for every linked product, including those missing from the catalogue."""
        if self.saved_ranks is not None:
            return self.saved_ranks
        return compute_product_ranks(self.baskets, self.iterations, self.damping)

    @cached_property
    def catalogue(self) -> MeasuredFrame:
        return measure(self.products)

    @cached_property
    def recommendable(self) -> MeasuredFrame:
        """(product_id, category, rank) for catalogue products that have a rank."""
        ranks = self.ranks.select(F.col("node").alias("product_id"), "rank")
        return materialize(
            ranks.join(self.products.select("product_id", "category"), "product_id")
        )

    def prepared(self) -> Model:
        """Precompute shared state so that concurrent searches do not each recompute it, and return the model."""
        run_concurrently(
            self.spark,
            lambda: (self.baskets.matrix, self.recommendable),
            lambda: self.baskets.loads,
        )
        return self

    def with_details(self, df: DataFrame | MeasuredFrame) -> DataFrame:
        """Join the catalogue columns on ``product_id``, without a catalogue shuffle if ``df`` is known to be small."""
        if isinstance(df, MeasuredFrame) and df.is_small:
            return point_lookup(df, self.products, ["product_id"])
        return lookup_join(df, self.catalogue, "product_id")

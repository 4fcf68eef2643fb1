"""Batch recommendations for tables of users.

A user with reviews is *warm*: their candidates are the unseen catalogue products adjacent to their
reviewed products, scored by ``co_score * pagerank``, where ``co_score`` sums the edge weights from the
seen products. All other users are *cold* and get the top products of the global ranking.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import order_by_score_desc, zero_if_null
from shelfrank.functions.weights import zero_if_negligible
from shelfrank.model import Model
from shelfrank.operators.interactions import PAIR, Baskets, get_distinct_users
from shelfrank.operators.neighbourhood import Neighbourhood
from shelfrank.plans.lineage import MeasuredFrame, materialize, settled
from shelfrank.plans.ordering import repeat_rows, top_per_group, with_index
from shelfrank.plans.parallel import run_concurrently, union_all
from shelfrank.plans.skew import ShardedGroups, lookup_join

LIST_LENGTH = 10
# Decimal places for displayed scores and ranks.
SCORE_DECIMALS, RANK_DECIMALS = 4, 6
SCORES = ["co_score", "pagerank", "final_score"]
DETAILS = ["product_id", "product_name", "category", "price"]


def get_top_products(model: Model, length: int) -> DataFrame:
    """Return (position, product_id, rank) for the top-ranked catalogue products."""
    ranked = model.recommendable.frame.select("product_id", "rank")
    return top_per_group(ranked, [], order_by_score_desc("rank", "product_id"), length)


def score_candidates(baskets: Baskets, user_id: str) -> DataFrame:
    """Compute (dst, co_score) for every unseen neighbour of one user's products, in two linear passes."""
    user_cells = baskets.cells.frame.where(F.col("user_id") == user_id)
    seen = materialize(user_cells.select("product_id"))
    overlaps = materialize(
        lookup_join(baskets.linked, seen, "product_id")
        .groupBy("user_id")
        .agg(F.sum("weight").alias("overlap"))
    )
    return (
        lookup_join(baskets.linked, overlaps, "user_id", groups=lambda: baskets.by_user)
        .groupBy("product_id")
        .agg(F.sum(F.col("overlap") * F.col("weight")).alias("co_score"))
        .join(seen.for_join(), "product_id", "left_anti")
        .withColumnRenamed("product_id", "dst")
    )


def recommend_for_user(
    model: Model, user_id: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Return one warm or cold user's recommendations with position, catalogue fields and rounded scores."""
    if model.edges.where(F.col("user_id") == user_id).isEmpty():
        recs = _format_cold_scores(get_top_products(model, length))
    else:
        scored = (
            score_candidates(model.baskets, user_id)
            .withColumnRenamed("dst", "product_id")
            .join(model.recommendable.for_join(), "product_id")
            .select("product_id", "co_score", F.col("rank").alias("pagerank"))
            .withColumn("final_score", F.col("co_score") * F.col("pagerank"))
        )
        order = order_by_score_desc("final_score", "product_id")
        recs = format_warm_scores(top_per_group(scored, [], order, length))
    return (
        model.with_details(materialize(recs, settled))
        .select("position", *DETAILS, *SCORES)
        .orderBy("position")
    )


def recommend_for_new_users(
    model: Model, users: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return cold-start recommendations, with catalogue fields, for the ``users`` who have no reviews."""
    cold_users = get_distinct_users(users).join(
        get_distinct_users(model.edges), "user_id", "left_anti"
    )
    top_products = materialize(
        model.with_details(_build_cold_start_list(model, length))
    )
    return _assign_top_products(
        top_products, cold_users.withColumn("length", F.lit(length))
    )


def _build_cold_start_list(model: Model, length: int) -> MeasuredFrame:
    return materialize(_format_cold_scores(get_top_products(model, length)))


def _assign_top_products(top_products: MeasuredFrame, targets: DataFrame) -> DataFrame:
    slots = repeat_rows(
        targets, F.least("length", F.lit(top_products.rows)), "position"
    )
    return lookup_join(
        slots.drop("length").withColumn("position", F.col("position").cast("int")),
        top_products,
        "position",
    )


def format_warm_scores(recs: DataFrame) -> DataFrame:
    """Round warm recommendation scores for display. Apply this after ranking."""
    score_decimals = zip(SCORES, (SCORE_DECIMALS, RANK_DECIMALS, SCORE_DECIMALS))
    return recs.withColumns(
        {score: F.round(score, decimals) for score, decimals in score_decimals}
    )


def _format_cold_scores(recs: DataFrame) -> DataFrame:
    rank = F.round("rank", RANK_DECIMALS)
    return recs.withColumns(dict(zip(SCORES, (F.lit(0.0), rank, rank)))).drop("rank")


@dataclass(frozen=True)
class Recommender:
    """Batch recommender for ``targets`` (user_id, length) that reuses intermediate results across list types."""

    model: Model
    targets: MeasuredFrame
    histories: MeasuredFrame
    neighbourhood: Neighbourhood

    @classmethod
    def for_users(
        cls,
        model: Model,
        users: DataFrame,
        length: int = LIST_LENGTH,
        reviews: DataFrame | None = None,
    ) -> Recommender:
        """Build a recommender for ``users``. Pass newer ``reviews`` to override the model's histories."""
        if length < 0:
            raise ValueError(f"A list cannot have a negative length: {length}")
        targets = get_distinct_users(users).withColumn("length", F.lit(length))
        return cls.for_targets(model, targets, reviews)

    @classmethod
    def for_targets(
        cls, model: Model, targets: DataFrame, reviews: DataFrame | None = None
    ) -> Recommender:
        """Build a recommender from one (user_id, length) row per user. Extra columns pass through to ``lists``."""
        reviewed = (model.edges if reviews is None else reviews).select(*PAIR)

        def prepare_inputs() -> tuple[MeasuredFrame, MeasuredFrame, Neighbourhood]:
            materialized_targets = materialize(
                targets, longest=zero_if_null(F.max("length"))
            )
            target_reviews = lookup_join(
                reviewed, materialized_targets.select("user_id"), "user_id", "left_semi"
            )
            histories = materialize(target_reviews.distinct(), settled)
            seen = histories.where(F.col("product_id").isNotNull())
            return (
                materialized_targets,
                histories,
                Neighbourhood.of(model.baskets, seen),
            )

        # Rank the products concurrently, as the two steps are independent.
        inputs, _ = run_concurrently(model.spark, prepare_inputs, model.prepared)
        return cls(model, *inputs)

    @property
    def longest(self) -> int:
        return self.targets.metrics["longest"]

    @property
    def seen(self) -> MeasuredFrame:
        return self.neighbourhood.seen

    @cached_property
    def warm_users(self) -> MeasuredFrame:
        """Target users with at least one review, even if its product or rating is null."""
        return materialize(get_distinct_users(self.histories.frame))

    def lists(self) -> DataFrame:
        """Return each target's warm or cold recommendations: user_id, position, product_id and rounded scores."""
        return union_all([format_warm_scores(self.warm()), self.cold()])

    def warm(
        self, boosts: MeasuredFrame | None = None, even: bool = False
    ) -> DataFrame:
        """Return unrounded warm lists. Optional positive ``boosts`` (product_id, category, boost) replace the ranks.

        If ``even`` is set, tied final scores are adjusted so that scores never increase with position.
        """
        items = self._boosts(boosts).frame.select(
            "product_id", "boost", F.lit(0).alias("shelf")
        )
        key_cols = ["user_id", *self.targets.frame.drop("user_id", "length").columns]
        queries = self.targets.select(
            *key_cols, "length", F.lit(0).alias("shelf"), F.lit(1.0).alias("scale")
        )
        return self._as_lists(self.neighbourhood.best(items, queries, key_cols, even))

    def co_scores(self, pairs: DataFrame) -> DataFrame:
        """Filter distinct (target user, product) ``pairs`` to candidates and add their ``co_score``."""
        unseen = pairs.join(self.seen.for_join(), PAIR, "left_anti")
        supporting_edges = self._supporters(materialize(unseen))
        return supporting_edges.groupBy(*pairs.columns).agg(
            F.sum("edge_weight").alias("co_score")
        )

    def cold(self) -> DataFrame:
        """Return the global top products, with rounded scores, for each target without reviews."""
        cold_users = self.targets.frame.join(
            self.warm_users.for_join(), "user_id", "left_anti"
        )
        return _assign_top_products(
            _build_cold_start_list(self.model, self.longest), cold_users
        )

    def shelves(self, boosts: MeasuredFrame | None = None) -> DataFrame:
        """Return one warm list per user and reviewed category, with a ``category`` column."""
        categories = self.model.catalogue.where(F.col("category").isNotNull())
        boosts = self._boosts(boosts)
        category_ids = materialize(
            with_index(
                boosts.frame.select("category").dropna().distinct(),
                ["category"],
                "shelf",
            )
        )
        seen_products = lookup_join(
            self.seen, categories.select("product_id", "category"), "product_id"
        )
        user_categories = lookup_join(
            seen_products.select("user_id", "category").distinct(),
            category_ids,
            "category",
        )
        queries = materialize(
            lookup_join(user_categories, self.targets, "user_id").withColumn(
                "scale", F.lit(1.0)
            )
        )
        items = lookup_join(boosts, category_ids, "category").select(
            "product_id", "boost", "shelf"
        )
        return self._as_lists(
            self.neighbourhood.best(items, queries, ["user_id", "category"])
        )

    def best_unseen(
        self,
        existing_recs: DataFrame | None = None,
        target_subset: MeasuredFrame | None = None,
    ) -> DataFrame:
        """Return the global ranking as (user_id, position, product_id), excluding seen products and ``existing_recs``.

        A user's first k available positions are each at most k past the start or past an excluded
        position, so only those are checked. ``target_subset`` restricts the result to the given targets.
        """
        targets = target_subset or self.targets
        excluded = self.seen.frame
        if existing_recs is not None:
            excluded = union_all([excluded, existing_recs.select(*PAIR)])
        excluded = materialize(
            excluded
            if target_subset is None
            else lookup_join(excluded, target_subset, "user_id", "left_semi")
        )
        max_excluded = (
            excluded.frame.groupBy("user_id").count().agg(F.max("count")).first()[0]
            or 0
        )
        top_products = materialize(
            get_top_products(self.model, max_excluded + self.longest).select(
                F.col("position").alias("place"), "product_id"
            )
        )
        excluded_positions = lookup_join(excluded, top_products, "product_id").select(
            "user_id", "place"
        )
        start_positions = union_all(
            [
                excluded_positions,
                targets.frame.select("user_id", F.lit(0).alias("place")),
            ]
        )
        available_positions = (
            repeat_rows(
                lookup_join(start_positions, targets, "user_id"),
                F.least("length", top_products.rows - F.col("place")),
                "step",
            )
            .select(
                "user_id", "length", (F.col("place") + F.col("step")).alias("place")
            )
            .distinct()
            .join(excluded_positions, ["user_id", "place"], "left_anti")
        )
        top_positions = top_per_group(
            available_positions, ["user_id"], ["place"], self.longest
        ).where("position <= length")
        return lookup_join(top_positions, top_products, "place").select(
            "user_id", "position", "product_id"
        )

    def backfilled(self) -> DataFrame:
        """Return warm lists backfilled from the global ranking; ``source`` records each row's origin."""
        return self.filled(self.warm().select("user_id", "position", "product_id"))

    def filled(self, recs: DataFrame) -> DataFrame:
        """Backfill personalized ``recs`` from the global ranking, setting ``source`` to warm or global."""
        target_counts = self.targets.frame.join(
            recs.groupBy("user_id").count(), "user_id", "left"
        )
        underfilled_targets = materialize(
            target_counts.where(zero_if_null("count") < F.col("length")).select(
                "user_id", "length"
            )
        )
        combined = union_all(
            df.withColumn("source", F.lit(source)).withColumnRenamed(
                "position", "place"
            )
            for source, df in (
                ("warm", recs),
                ("global", self.best_unseen(recs, underfilled_targets)),
            )
        )
        ranked = top_per_group(
            combined, ["user_id"], [F.col("source") != "warm", "place"], self.longest
        )
        truncated = ranked.join(self.targets.for_join(), "user_id").where(
            "position <= length"
        )
        return truncated.select(*recs.columns, "source")

    def explained(self) -> DataFrame:
        """Return each warm recommendation with its top contributing seen product and that product's share."""
        key_cols = ["user_id", "position", "product_id"]
        supporting_edges = self._supporters(materialize(self.warm().select(*key_cols)))
        contribution = F.round("edge_weight", SCORE_DECIMALS)
        top_contributor = F.min(
            F.struct(contribution.isNull(), -contribution, "src", "edge_weight")
        )
        total_weight = zero_if_negligible(F.sum("edge_weight"))
        return supporting_edges.groupBy(*key_cols).agg(
            top_contributor["src"].alias("because_of"),
            F.count("*").alias("supporter_count"),
            F.try_divide(top_contributor["edge_weight"], total_weight).alias("share"),
        )

    def _supporters(self, pairs: MeasuredFrame) -> DataFrame:
        """Join each (target user, product) pair to its edges from seen products, adding ``src`` and ``edge_weight``."""
        seen_products = self.seen.select("user_id", F.col("product_id").alias("src"))
        candidate_edges = lookup_join(
            seen_products, pairs, "user_id"
        ).withColumnRenamed("product_id", "dst")
        weights = materialize(
            self.neighbourhood.weights_of(
                candidate_edges.select("src", "dst").distinct()
            ),
            settled,
        )
        # An edge appears at most once per target, so the target count bounds the group size.
        edge_groups = partial(
            ShardedGroups.of, candidate_edges, "src", "dst", largest=self.targets.rows
        )
        return lookup_join(
            candidate_edges, weights, ["src", "dst"], groups=edge_groups
        ).withColumnRenamed("dst", "product_id")

    def _boosts(self, boosts: MeasuredFrame | None) -> MeasuredFrame:
        return boosts or self.model.recommendable.select(
            "product_id", "category", F.col("rank").alias("boost")
        )

    @staticmethod
    def _as_lists(found: DataFrame) -> DataFrame:
        column_mapping = zip(("item", "dot", "boost", "score"), ("product_id", *SCORES))
        return found.withColumnsRenamed(dict(column_mapping))

"""Product pairs with overlapping users: association rules, overlap thresholds and Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.graph import build_basket_pairs
from shelfrank.operators.interactions import PAIR, Baskets
from shelfrank.plans.lineage import MeasuredFrame, materialize
from shelfrank.plans.parallel import union_all
from shelfrank.plans.skew import lookup_join, point_lookup

# Stops floating-point error in expressions such as 0.1 * 30 from pushing ceil() to the next integer.
_EPSILON = 1e-9
_BANDS_PER_DOUBLING = 4


def mine_association_rules(
    baskets: Baskets, min_support: int = 5, min_confidence: float = 0.1
) -> DataFrame:
    """Return "users who reviewed src also reviewed dst" rules with support, confidence and lift."""
    basket_count = baskets.cells.frame.select(F.count_distinct("user_id")).scalar()
    confidence = F.col("shared") / F.col("src_users")
    return (
        _count_shared_users(baskets, min_support, min_confidence)
        .where(confidence >= min_confidence)
        .select(
            "src",
            "dst",
            F.col("shared").alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("dst_users") / basket_count)).alias("lift"),
        )
    )


def find_overlapping_pairs(
    baskets: Baskets, min_shared_users: int = 2, min_overlap_ratio: float = 0.1
) -> DataFrame:
    """Return unique pairs (src, dst) that share at least ``min_overlap_ratio`` of each product's users."""
    return _count_shared_users(
        baskets, min_shared_users, min_overlap_ratio, larger_first=True
    ).select("src", "dst")


def find_jaccard_pairs(
    baskets: Baskets, min_jaccard: float = 0.5, least_users: int = 5
) -> DataFrame:
    """Return all product pairs whose user sets have a Jaccard similarity of at least ``min_jaccard``."""
    jaccard = F.col("shared") / (
        F.col("src_users") + F.col("dst_users") - F.col("shared")
    )
    pairs = _count_shared_users(
        baskets, 1, min_jaccard, larger_first=True, least_users=least_users
    )
    return pairs.where(jaccard >= min_jaccard).select(
        F.least("src", "dst").alias("product_a"),
        F.greatest("src", "dst").alias("product_b"),
        jaccard.alias("jaccard"),
    )


def _count_shared_users(
    baskets: Baskets,
    min_shared_users: int,
    min_overlap_ratio: float,
    *,
    larger_first: bool = False,
    least_users: int = 1,
) -> DataFrame:
    """Count shared users for the pairs (src, dst) that meet src's overlap threshold.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). If src needs t shared users, candidate
    generation can skip up to t - 1 of its baskets, because every qualifying pair also co-occurs in
    another basket. Skipped baskets are probed only for candidates that can still reach the threshold.
    """
    filter_plan = _plan_prefix_filter(
        baskets, min_shared_users, min_overlap_ratio, max(least_users, min_shared_users)
    )
    cells = materialize(
        lookup_join(
            baskets.linked.select(*PAIR, "basket_size"), filter_plan, "product_id"
        )
    ).frame
    is_skipped = (F.col("basket_size") >= F.col("smallest_spared")).eqNullSafe(True)

    pair_filter = F.col("right.users") >= F.col("left.needed")
    if larger_first:
        left, right = (
            F.struct(f"{side}.users", f"{side}.product_id")
            for side in ("left", "right")
        )
        pair_filter &= left > right
    user_count_cols = [
        F.col("left.users").alias("src_users"),
        F.col("right.users").alias("dst_users"),
    ]
    candidates = materialize(
        build_basket_pairs(
            cells.where(~is_skipped), cells, baskets.largest, baskets.light_pair_count
        )
        .where(pair_filter)
        .groupBy("src", "dst", *user_count_cols, "left.needed", "left.spared")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") + F.col("spared") >= F.col("needed"))
    )

    skipped_cells = cells.where(is_skipped).select(
        "user_id", F.col("product_id").alias("src")
    )
    basket_items = baskets.linked.select("user_id", F.col("product_id").alias("dst"))
    probes = materialize(lookup_join(skipped_cells, candidates, "src"))
    matches = point_lookup(probes, basket_items.frame, ["user_id", "dst"])
    return (
        union_all([candidates.frame, matches.withColumn("shared", F.lit(1))])
        .groupBy("src", "dst", "src_users", "dst_users", "needed")
        .agg(F.sum("shared").alias("shared"))
        .where(F.col("shared") >= F.col("needed"))
    )


def _plan_prefix_filter(
    baskets: Baskets, min_shared_users: int, min_overlap_ratio: float, least_users: int
) -> MeasuredFrame:
    """Compute each product's user count, overlap threshold (``needed``) and baskets to skip (``spared``).

    Baskets are bucketed into size bands and skipped one band at a time, largest first. Busy baskets may
    use the full skip budget; the rest use only half, which leaves few candidates to verify.
    """
    bands = baskets.cells.frame.groupBy(
        "product_id", F.floor(_BANDS_PER_DOUBLING * F.log2("basket_size")).alias("band")
    ).agg(F.count("*").alias("baskets"), F.min("basket_size").alias("basket_size"))
    product_window = Window.partitionBy("product_id")
    user_count = F.sum("baskets").over(product_window)
    bands = bands.withColumns(
        {
            "users": user_count,
            "needed": F.greatest(
                F.lit(min_shared_users),
                F.ceil(user_count * min_overlap_ratio - _EPSILON),
            ),
            "at_least_as_large": F.sum("baskets").over(
                product_window.orderBy(F.desc("band"))
            ),
        }
    )
    skip_budget = (F.col("needed") - 1) * F.when(baskets.is_busy, 1.0).otherwise(0.5)
    is_skipped = F.col("at_least_as_large") <= skip_budget
    return materialize(
        bands.where(F.col("users") >= least_users)
        .groupBy("product_id", "users", "needed")
        .agg(
            F.sum(F.when(is_skipped, F.col("baskets")).otherwise(0)).alias("spared"),
            F.min(F.when(is_skipped, F.col("basket_size"))).alias("smallest_spared"),
        )
    )

"""The co-review graph: two products are linked if the same user reviewed both.

A link's weight is the sum, over those users, of the product of their two review weights. The graph is
quadratic in basket size, so it is only materialized when the edges themselves are needed; nodes,
strengths and degrees are computed directly from the baskets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import zero_if_null
from shelfrank.functions.weights import zero_if_negligible
from shelfrank.operators.interactions import PAIR, Baskets
from shelfrank.plans.lineage import MeasuredFrame, materialize
from shelfrank.plans.ordering import top_per_group
from shelfrank.plans.skew import lookup_join
from shelfrank.plans.tiles import tiled_join


def build_basket_pairs(
    left: DataFrame, right: DataFrame, largest: int, work: int
) -> DataFrame:
    """Join cells on user_id, pairing ``src`` from ``left.*`` with a different ``dst`` from ``right.*``."""
    joined = tiled_join(
        left,
        right,
        key="user_id",
        member="product_id",
        group_size="basket_size",
        largest=largest,
        work=work,
    )
    endpoints = {"src": F.col("left.product_id"), "dst": F.col("right.product_id")}
    return joined.withColumns(endpoints).where(F.col("src") != F.col("dst"))


def pair_weight() -> Column:
    """Return the weight that one row of ``build_basket_pairs`` contributes to its link."""
    return F.col("left.weight") * F.col("right.weight")


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Emit both directions of each undirected link in one scan by swapping ``src*`` and ``dst*`` columns."""
    opposite_prefix = {"src": "dst", "dst": "src"}
    endpoint_cols = [c for c in links.columns if c[:3] in opposite_prefix]
    swapped_cols = [
        F.col(opposite_prefix[c[:3]] + c[3:]).alias(c) for c in endpoint_cols
    ]
    both_directions = F.array(F.struct(*endpoint_cols), F.struct(*swapped_cols))
    return links.select(
        F.inline(both_directions), *[c for c in links.columns if c not in endpoint_cols]
    )


def build_undirected_links(baskets: Baskets) -> DataFrame:
    """Return each link once (``src < dst``) with its weight, user count and count of non-null pair weights."""
    return _links(baskets.linked.frame, baskets.largest, baskets.pair_count)


def _links(cells: DataFrame, largest: int, work: int) -> DataFrame:
    return (
        build_basket_pairs(cells, cells, largest, work)
        .where(F.col("src") < F.col("dst"))
        .groupBy("src", "dst")
        .agg(
            F.sum(pair_weight()).alias("edge_weight"),
            F.count("*").alias("user_count"),
            F.count(pair_weight()).alias("weighted_count"),
        )
    )


def build_co_review_graph(baskets: Baskets) -> DataFrame:
    """Return all directed edges as (src, dst, edge_weight)."""
    return symmetrize_links(
        build_undirected_links(baskets).select("src", "dst", "edge_weight")
    )


def get_outgoing_edges(cells: MeasuredFrame, sources: MeasuredFrame) -> DataFrame:
    """Return the outgoing edges (src, dst, edge_weight) of the distinct products in ``sources``.

    Only linked ``cells`` whose basket contains a source are shuffled, and the stage is sized by
    their pair count. A link between two sources is aggregated once and then mirrored.
    """
    flagged_cells = lookup_join(
        cells,
        sources.select("product_id", F.lit(True).alias("is_source")),
        "product_id",
        "left",
    )
    source_baskets = materialize(
        flagged_cells.where("is_source").groupBy("user_id", "basket_size").count(),
        largest=zero_if_null(F.max("basket_size")),
        pairs=zero_if_null(F.sum(F.col("count") * F.col("basket_size").cast("double"))),
    )
    neighbour_cells = lookup_join(
        flagged_cells, source_baskets.select("user_id"), "user_id", "left_semi"
    )
    dst_is_source = F.col("right.is_source").isNotNull()
    links = (
        build_basket_pairs(
            flagged_cells.where("is_source"),
            neighbour_cells,
            source_baskets.metrics["largest"],
            int(source_baskets.metrics["pairs"]),
        )
        .where(~dst_is_source | (F.col("src") < F.col("dst")))
        .groupBy(
            "src",
            "dst",
            F.lit(True).alias("src_is_source"),
            dst_is_source.alias("dst_is_source"),
        )
        .agg(F.sum(pair_weight()).alias("edge_weight"))
    )
    return (
        symmetrize_links(links)
        .where("src_is_source")
        .select("src", "dst", "edge_weight")
    )


def sample_links(baskets: Baskets, n_colours: int) -> DataFrame:
    """Sample ``1 / n_colours`` of ``build_undirected_links``, with exact weights, without building the rest.

    Each product is hashed to a colour, and a link is sampled if both endpoints have the same colour (Pagh and
    Tsourakakis, 2012). Sampling is pairwise independent across links.
    """
    colour = F.pmod(F.xxhash64("product_id"), F.lit(n_colours))
    cells = baskets.linked.frame.withColumns(
        {
            "user_id": F.struct("user_id", colour),
            "basket_size": F.ceil(F.col("basket_size") / n_colours),
        }
    )
    return _links(
        cells, math.ceil(baskets.largest / n_colours), baskets.pair_count // n_colours
    )


def build_capped_graph(baskets: Baskets, products_per_user: int = 50) -> DataFrame:
    """Build the graph from each user's top products by weight, so highly active users cannot dominate it."""
    cells = baskets.linked.frame.withColumn("weight", zero_if_null("weight"))
    by_weight_desc = [F.round("weight", 2).desc(), "product_id"]
    top_cells = top_per_group(
        cells, ["user_id"], by_weight_desc, products_per_user
    ).select(
        *PAIR,
        "weight",
        F.least("basket_size", F.lit(products_per_user)).alias("basket_size"),
    )
    top_cells = materialize(top_cells, pairs=F.sum("basket_size"))
    links = _links(top_cells.frame, products_per_user, top_cells.metrics["pairs"] or 0)
    return symmetrize_links(links.select("src", "dst", "user_count", "edge_weight"))


def nodes(baskets: Baskets) -> DataFrame:
    """Return the products that have at least one link."""
    return baskets.linked.frame.select(F.col("product_id").alias("node")).distinct()


def total_link_weight() -> Column:
    """Return an expression that aggregates a product's linked cells into the total weight of its links."""
    return zero_if_negligible(F.sum(F.col("weight") * F.col("others_weight")))


def compute_out_strengths(baskets: Baskets) -> DataFrame:
    """Return (src, total_out_weight) for each node, without generating product pairs."""
    return baskets.linked.frame.groupBy(F.col("product_id").alias("src")).agg(
        total_link_weight().alias("total_out_weight")
    )


def transitions(baskets: Baskets) -> DataFrame:
    """Normalize each edge weight by its source's out-strength; null where the ratio is undefined."""
    edges = build_co_review_graph(baskets)
    strengths = materialize(compute_out_strengths(baskets))
    return lookup_join(edges, strengths, "src").select(
        "src",
        "dst",
        F.try_divide("edge_weight", "total_out_weight").alias("norm_weight"),
    )

"""Weighted PageRank and its variants.

Ranks are initialized to the restart distribution. Each iteration updates them synchronously::

    rank(q) = (1 - damping) * restart(q) + damping * sum of rank(p) * weight(p, q) / strength(p)

Dangling nodes (zero strength) propagate nothing. Their rank is lost, and ranks are never renormalized.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import order_by_score_desc, zero_if_null
from shelfrank.operators.graph import symmetrize_links
from shelfrank.operators.interactions import Baskets, drop_null_ids
from shelfrank.operators.walks import CoReviewWalk, EdgeListWalk, Walk, get_linked_nodes
from shelfrank.plans.block_matrix import unpack_vector, init_state
from shelfrank.plans.lineage import MeasuredFrame, checkpointed, materialize, settled
from shelfrank.plans.ordering import top_per_group
from shelfrank.plans.parallel import union_all
from shelfrank.plans.skew import lookup_join

# Defaults for all PageRank variants.
ITERATIONS = 10
DAMPING = 0.85
# Nodes with a personalized score at or below this threshold are treated as unreached.
MIN_PERSONALIZED_SCORE = 1e-12
_ITERATIONS_PER_CHECKPOINT = 3


def compute_product_ranks(
    baskets: Baskets, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return (node, rank) for every product in the co-review graph."""
    return _rank_products(
        baskets,
        _with_uniform_restart(get_linked_nodes(baskets)),
        {"rank": damping},
        iterations,
    )[0]


def compute_edge_list_ranks(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return (node, rank) for every node in a directed edge list (src, dst, edge_weight)."""
    with EdgeListWalk(edges) as walk:
        return _run_power_iteration(
            walk, _with_uniform_restart(walk.nodes), {"rank": damping}, iterations
        )[0]


def compute_converged_ranks(
    baskets: Baskets,
    tolerance: float = 1e-4,
    max_iterations: int = 100,
    damping: float = DAMPING,
) -> tuple[DataFrame, int]:
    """Return product ranks and the iteration count, stopping once the residual is below ``tolerance``."""
    return _rank_products(
        baskets,
        _with_uniform_restart(get_linked_nodes(baskets)),
        {"rank": damping},
        max_iterations,
        tolerance,
    )


def run_damping_sweep(
    baskets: Baskets, dampings: Sequence[float], iterations: int = ITERATIONS
) -> DataFrame:
    """Return (damping, node, rank) for several damping factors, sharing each pass over the data."""
    damping_by_col = {
        f"rank_{index}": float(damping) for index, damping in enumerate(dampings)
    }
    ranks, _ = _rank_products(
        baskets,
        _with_uniform_restart(get_linked_nodes(baskets)),
        damping_by_col,
        iterations,
    )
    rank_structs = [
        F.struct(F.lit(damping).alias("damping"), "node", F.col(column).alias("rank"))
        for column, damping in damping_by_col.items()
    ]
    return ranks.select(F.inline(F.array(*rank_structs)))


def compute_personalized_ranks(
    baskets: Baskets,
    user_id: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return (node, rank) for a user's unseen products, using their seen products as restart seeds."""
    user_cells = baskets.cells.frame.where(F.col("user_id") == user_id)
    nodes = get_linked_nodes(baskets)
    seeds = materialize(
        user_cells.select(F.col("product_id").alias("node")).join(
            nodes.for_join(), "node"
        )
    )
    restart_probs = seeds.select(
        "node", F.lit(1.0 / max(seeds.rows, 1)).alias("restart")
    )
    initial_state = nodes.frame.join(restart_probs.for_join(), "node", "left").fillna(
        0.0, "restart"
    )
    ranks, _ = _rank_products(
        baskets, initial_state, {"rank": damping}, iterations if seeds.rows else 0
    )
    return ranks.join(seeds.for_join(), "node", "left_anti")


def recommend_personalized(
    baskets: Baskets, products: DataFrame, user_id: str, length: int = 100
) -> DataFrame:
    """Return (position, product_id, score) for the top catalogue products by personalized PageRank."""
    eligible = (
        compute_personalized_ranks(baskets, user_id)
        .toDF("product_id", "score")
        .where(F.col("score") > MIN_PERSONALIZED_SCORE)
        .join(products, "product_id", "left_semi")
    )
    top_products = top_per_group(
        eligible, [], order_by_score_desc("score", "product_id"), length
    )
    return top_products.select("position", "product_id", "score")


def compute_category_ranks(
    edges: DataFrame,
    products: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return (node, category, rank), ranking each category as an independent subgraph.

    Splitting every basket by category removes cross-category edges, so a single PageRank run
    covers all categories.
    """
    categories = products.select("product_id", "category").where(
        F.col("category").isNotNull()
    )
    categorized_edges = lookup_join(drop_null_ids(edges), categories, "product_id")
    basket_key = F.concat_ws(":", F.length("category"), "category", "user_id")
    baskets = Baskets.from_edges(categorized_edges.withColumn("user_id", basket_key))
    nodes = materialize(
        get_linked_nodes(baskets).frame.join(
            categories.withColumnRenamed("product_id", "node"), "node"
        )
    )
    restart_probs = nodes.frame.groupBy("category").agg(
        (1.0 / F.count("*")).alias("restart")
    )
    initial_state = lookup_join(nodes, materialize(restart_probs), "category").drop(
        "category"
    )
    ranks, _ = _rank_products(baskets, initial_state, {"rank": damping}, iterations)
    return ranks.join(nodes.for_join(), "node").select("node", "category", "rank")


def compute_bipartite_ranks(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return (kind, node, rank) for users and products ranked together on the user-product graph."""
    links = drop_null_ids(edges).select(
        F.concat(F.lit("u"), "user_id").alias("src"),
        F.concat(F.lit("p"), "product_id").alias("dst"),
        F.col("weight").alias("edge_weight"),
    )
    return compute_edge_list_ranks(symmetrize_links(links), iterations, damping).select(
        F.when(F.col("node").startswith("u"), "user")
        .otherwise("product")
        .alias("kind"),
        F.substr("node", F.lit(2)).alias("node"),
        "rank",
    )


def _with_uniform_restart(nodes: MeasuredFrame) -> DataFrame:
    return nodes.frame.withColumn("restart", F.lit(1.0 / max(nodes.rows, 1)))


def _validate_params(dampings: Mapping[str, float], iterations: int) -> None:
    if iterations < 0 or not all(
        0.0 <= damping <= 1.0 for damping in dampings.values()
    ):
        raise ValueError(
            "Iterations cannot be negative, and damping lies between 0 and 1."
        )


def _rank_products(
    baskets: Baskets,
    initial_state: DataFrame,
    dampings: Mapping[str, float],
    iterations: int,
    tolerance: float | None = None,
) -> tuple[DataFrame, int]:
    """Run co-review PageRank on the block matrix, or via ``_run_power_iteration`` if a basket is too large for a task.

    Let ``x(k)`` be the restart distribution after k undamped steps. The ranks after n iterations are
    ``d ** n * x(n)`` plus the sum over k < n of ``(1 - d) * d ** k * x(k)``. One walk therefore covers every
    damping factor ``d``: each step stores only ``x(k)``, and the weighted sums are computed once at the end.
    """
    _validate_params(dampings, iterations)
    if baskets.by_user.hot is not None:
        with CoReviewWalk(baskets, len(dampings)) as walk:
            return _run_power_iteration(
                walk, initial_state, dampings, iterations, tolerance
            )

    def normalize_by_strength(nodes: pa.Table, mass: np.ndarray) -> np.ndarray:
        strength = nodes["strength"].to_numpy()
        return np.divide(mass, strength, out=np.zeros(len(nodes)), where=strength != 0)

    def init_block(nodes: pa.Table) -> tuple:
        return update_block(nodes, None, nodes["value"].to_numpy())

    def update_block(
        nodes: pa.Table, previous: pa.Table | None, mass: np.ndarray
    ) -> tuple:
        residual = (
            0.0 if previous is None else abs(mass - previous["mass"].to_numpy()).sum()
        )
        return normalize_by_strength(nodes, mass), {"mass": mass}, residual

    matrix = baskets.matrix
    node_vector = checkpointed(
        matrix.vector(
            initial_state.select("node", "restart", "strength").toDF(
                "id", "value", "strength"
            )
        )
    )
    states, iteration = [init_state(node_vector, init_block)], 0
    with matrix.round_trips(node_vector, _compute_inflows) as run_step:
        while iteration < iterations and baskets.largest > 1:
            states.append(
                run_step(states[-1], update_block, recall=tolerance is not None)
            )
            iteration += 1
            if (
                tolerance is not None
                and _compute_residual(states[-1])
                * sum(d**iteration for d in dampings.values())
                < tolerance
            ):
                break

    def accumulate_ranks(steps: Iterator[pa.Table]) -> dict[str, np.ndarray]:
        sums = dict.fromkeys(dampings, 0.0)
        for k, step in enumerate(steps):
            for name, d in dampings.items():
                sums[name] += ((1 - d) * d**k if k < iteration else d**k) * step[
                    "mass"
                ].to_numpy()
        return sums

    schema = ", ".join(
        [
            f"node {dict(initial_state.dtypes)['node']}",
            *(f"{name} double" for name in dampings),
        ]
    )
    rank_vector = matrix.named(node_vector, states, accumulate_ranks)
    return (
        settled(
            unpack_vector(
                rank_vector, schema, lambda nodes: nodes.rename_columns({"id": "node"})
            )
        ),
        iteration,
    )


def _compute_inflows(cells: pa.Table, shares: np.ndarray) -> np.ndarray:
    """Compute the inflow to each cell's product from the other products in its basket."""
    basket_index = cells["row"].to_numpy()
    weight = cells["weight"].fill_null(0.0).to_numpy()
    contributions = weight * shares
    return weight * (
        np.bincount(basket_index, contributions)[basket_index] - contributions
    )


def _compute_residual(state: DataFrame) -> float:
    """Return the L1 residual of the last undamped step."""
    return state.agg(F.sum("total")).first()[0]


def _run_power_iteration(
    walk: Walk,
    initial_state: DataFrame,
    dampings: Mapping[str, float],
    iterations: int,
    tolerance: float | None = None,
) -> tuple[DataFrame, int]:
    """Iterate from ``initial_state`` (node, strength, restart), with one rank column per damping factor."""
    _validate_params(dampings, iterations)
    rank_cols = list(dampings)
    inflow_cols = [f"inflow_{column}" for column in rank_cols]
    shares = [
        zero_if_null(F.try_divide(column, "strength")).alias(inflow)
        for column, inflow in zip(rank_cols, inflow_cols)
    ]
    updated_ranks = {
        column: (1.0 - damping) * F.max("restart")
        + damping * zero_if_null(F.sum(inflow))
        for (column, damping), inflow in zip(dampings.items(), inflow_cols)
    }
    aggregates = [
        F.max("strength").alias("strength"),
        F.max("restart").alias("restart"),
        *[rank.alias(column) for column, rank in updated_ranks.items()],
    ]
    residual = sum(
        F.abs(rank - F.max(column)) for column, rank in updated_ranks.items()
    ).alias("moved")
    # A plan that reads its previous state only once grows slowly, so it can be checkpointed less often.
    checkpoint_interval = _ITERATIONS_PER_CHECKPOINT if walk.reads_vector_once else 1

    state = initial_state.withColumns(
        {column: F.col("restart") for column in rank_cols}
    )
    iteration = 0
    while iteration < iterations and walk.nodes.rows:
        iteration += 1
        flows = walk.flows(state.select("node", *shares), inflow_cols)
        if tolerance is None:
            state = union_all([initial_state, flows]).groupBy("node").agg(*aggregates)
            if iteration % checkpoint_interval == 0 or iteration == iterations:
                state = checkpointed(state)
            continue
        measured_state = materialize(
            union_all([state, flows]).groupBy("node").agg(*aggregates, residual),
            moved=F.sum("moved"),
        )
        state = measured_state.frame
        if measured_state.metrics["moved"] < tolerance:
            break
    return state.select("node", *rank_cols), iteration

"""Graph propagation: the sparse matrix-vector multiplication behind each ranking iteration."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import zero_if_null
from shelfrank.operators.graph import compute_out_strengths
from shelfrank.operators.interactions import Baskets
from shelfrank.plans.lineage import MeasuredFrame, materialize
from shelfrank.plans.skew import ShardedGroups, RepeatedLookup

_DOUBLE_BYTES = 8
# A sum this small relative to its terms is treated as floating-point cancellation error.
_CANCELLATION_TOLERANCE = 1e-14


def get_linked_nodes(baskets: Baskets) -> MeasuredFrame:
    """Return (node, strength) for each product in the co-review graph."""
    strength = zero_if_null("total_out_weight").cast("double")
    return materialize(
        compute_out_strengths(baskets).select(
            F.col("src").alias("node"), strength.alias("strength")
        )
    )


def weighted_cells(baskets: Baskets) -> MeasuredFrame:
    """Return (user_id, node, weight) for the cells that contribute to an edge weight."""
    return baskets.linked.where(F.col("weight") != 0).select(
        "user_id", F.col("product_id").alias("node"), F.col("weight").cast("double")
    )


class Walk(ABC):
    """A weighted graph, cached for iterative propagation until its ``with`` block exits.

    ``nodes`` holds each ``node`` with its ``strength``, the total weight of its outgoing edges.
    """

    reads_vector_once = True

    def __init__(
        self,
        nodes: MeasuredFrame,
        rows: MeasuredFrame,
        downstream_groups: ShardedGroups,
        num_columns: int,
    ):
        self.nodes = nodes
        vector_bytes = nodes.size + nodes.rows * num_columns * _DOUBLE_BYTES
        self._rows = RepeatedLookup(rows, "node", vector_bytes, downstream_groups)

    @abstractmethod
    def flows(self, vector: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return contributions that, summed by ``node``, give the total of weight * source value over its in-edges.

        ``vector`` must have one row per node and at most ``num_columns`` non-null value ``columns``.
        """

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._rows.close()


class CoReviewWalk(Walk):
    """Propagates values over the co-review graph in time linear in the number of reviews.

    The adjacency matrix is the basket matrix times its transpose, without the diagonal. Each step
    therefore sums each basket and distributes the total to its products, minus their own contribution.
    """

    def __init__(self, baskets: Baskets, num_columns: int = 1):
        self._by_user = baskets.by_user
        self.reads_vector_once = self._by_user.hot is None
        super().__init__(
            get_linked_nodes(baskets),
            weighted_cells(baskets),
            self._by_user,
            num_columns,
        )

    def flows(self, vector: DataFrame, columns: Sequence[str]) -> DataFrame:
        weight = F.col("weight")
        with_basket_totals = self._by_user.with_totals(
            self._rows.join(vector),
            **{f"basket_{c}": F.sum(weight * F.col(c)) for c in columns},
        )
        return with_basket_totals.select(
            "node",
            *[
                (weight * (F.col(f"basket_{c}") - weight * F.col(c))).alias(c)
                for c in columns
            ],
        )


class EdgeListWalk(Walk):
    """Propagates values over a directed edge list (src, dst, edge_weight), dropping edges with a null endpoint."""

    def __init__(self, edges: DataFrame, num_columns: int = 1):
        merged_edges = materialize(
            edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .groupBy(F.col("src").alias("node"), "dst")
            .agg(zero_if_null(F.sum("edge_weight")).cast("double").alias("weight"))
        )
        endpoints = F.array(
            F.struct("node", "weight"),
            F.struct(F.col("dst").alias("node"), F.lit(0.0).alias("weight")),
        )
        total_weight = F.sum("weight")
        strength = F.when(
            F.abs(total_weight) > _CANCELLATION_TOLERANCE * F.sum(F.abs("weight")),
            total_weight,
        ).otherwise(0.0)
        nodes = (
            merged_edges.frame.select(F.inline(endpoints))
            .groupBy("node")
            .agg(strength.alias("strength"))
        )
        super().__init__(
            materialize(nodes),
            merged_edges,
            ShardedGroups.of(merged_edges, "dst"),
            num_columns,
        )

    def flows(self, vector: DataFrame, columns: Sequence[str]) -> DataFrame:
        return self._rows.join(vector).select(
            F.col("dst").alias("node"),
            *[(F.col("weight") * F.col(c)).alias(c) for c in columns],
        )

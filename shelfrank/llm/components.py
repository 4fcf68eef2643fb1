"""Find connected components of a document graph using hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfrank.plans.lineage import materialize_as_table
from shelfrank.plans.skew import lookup_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (doc_id, class_id), return each doc_id with its component's smallest id as class_id.

    Component roots get no row. Each iteration takes a node's smallest neighbour as its parent, points the
    node at its grandparent and moves its other edges to the parent (Liu and Tarjan, 2019). The edge count
    never grows, and iterations scale with the logarithm of a component's size, not with its diameter.
    """
    edges = materialize_as_table(
        _canonicalize_edges(input_edges, F.col("doc_id"), F.col("class_id"))
    )
    converged = edges.rows == 0
    while not converged:
        parents = materialize_as_table(
            edges.frame.groupBy("doc_id").agg(F.min("class_id").alias("hook"))
        )
        dst_parents = parents.select(
            F.col("doc_id").alias("class_id"), F.col("hook").alias("onward")
        )
        joined = lookup_join(
            lookup_join(edges, dst_parents, "class_id", "left"), parents, "doc_id"
        )
        is_parent_edge = F.col("class_id") == F.col("hook")
        observation = Observation()
        joined = joined.observe(
            observation,
            F.bool_and(is_parent_edge & F.isnull("onward")).alias("is_settled"),
        )
        new_src = F.when(is_parent_edge, F.col("doc_id")).otherwise(F.col("hook"))
        edges = materialize_as_table(
            _canonicalize_edges(joined, new_src, F.coalesce("onward", "class_id"))
        )
        converged = observation.get["is_settled"]
    return edges.frame


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("doc_id"), F.least(src, dst).alias(
        "class_id"
    )
    return edges.where(src != dst).select(*endpoints).distinct()

"""Cluster near-duplicate documents using weighted MinHash LSH, verified by exact weighted Jaccard.

LSH buckets are never expanded into all pairs. Each bucket's most representative document is its
centre, and buckets with the same centre form a star. Every member is first compared with its centre,
which resolves groups of close duplicates in linear time. Members outside a star's largest cluster are
then compared with all other members, so no edge is missed. Comparisons run in tiles of bounded size,
each of which emits a spanning forest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import chain, from_blobs, counts_to_group_ids, concat_ranges
from shelfrank.llm.components import connected_components
from shelfrank.llm.corpus import ExactDuplicates, texts_of, exclude_documents
from shelfrank.llm.layout import join_counted
from shelfrank.llm.weighted_minhash import (
    ENTRY_DTYPE,
    SimilarityConfig,
    meets_threshold,
    compute_sketches,
)
from shelfrank.plans.lineage import checkpointed
from shelfrank.plans.skew import lookup_join

# Approximate limits on vector bytes and document count for each side of a tile.
_TILE_BYTES = 4 * 1024 * 1024
_TILE_TEXTS = 64
_COLUMNS_AT_ONCE = 8192
_LINKS = "doc_id long, class_id long"


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id and ``class_id``, the smallest id in the document's cluster of exact and near duplicates.

    A text shorter than the shingle size forms a single shingle. Texts with no words match only their
    exact duplicates, with null treated as empty. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input produces empty output.
    """
    texts = texts_of(docs)
    exact = ExactDuplicates.of(texts)
    near_clusters = _cluster_near_duplicates(
        checkpointed(compute_sketches(exact, similarity)), similarity.threshold
    )
    copies = lookup_join(
        exact.copies,
        near_clusters.withColumnRenamed("doc_id", "original_id"),
        "original_id",
        "left",
    )
    clusters = near_clusters.union(
        copies.select("doc_id", F.coalesce("class_id", "original_id"))
    )
    return _with_cluster_ids(texts.select("doc_id"), clusters)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each cluster from ``find_duplicate_clusters``, with all its columns."""
    return exclude_documents(
        docs, find_duplicate_clusters(docs, similarity).where("doc_id != class_id")
    )


def _with_cluster_ids(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = rows.join(clusters.hint("merge"), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _cluster_near_duplicates(sketches: DataFrame, threshold: float) -> DataFrame:
    stars = checkpointed(_stars(sketches))
    singletons = stars.withColumns(
        {"class_id": F.col("doc_id"), "is_probe": F.col("doc_id") == F.col("centre")}
    )
    clusters = connected_components(
        _verify_candidate_pairs(singletons, sketches, threshold)
    )

    members = checkpointed(_with_cluster_ids(stars.where("doc_id != centre"), clusters))
    probes = _find_probe_candidates(members, threshold).withColumn(
        "is_probe", F.lit(True)
    )
    candidates = checkpointed(
        probes.unionByName(members.withColumn("is_probe", F.lit(False)))
    )
    return connected_components(
        clusters.union(_verify_candidate_pairs(candidates, sketches, threshold))
    )


def _stars(sketches: DataFrame) -> DataFrame:
    """Pair each document with the centre of every LSH bucket it shares with other documents."""
    entries = sketches.select(
        "doc_id",
        "weight",
        "shared_weight",
        F.octet_length("vector").alias("size"),
        F.explode("bands").alias("band"),
    )
    unshared_fraction = 1 - F.col("shared_weight") / F.col("weight")
    buckets = entries.groupBy("band").agg(
        F.count("*").alias("occurrences"),
        F.min(F.struct(unshared_fraction, "doc_id"))["doc_id"].alias("centre"),
    )
    return (
        join_counted(entries, buckets.where("occurrences > 1"), "band")
        .drop("band", "occurrences")
        .distinct()
    )


def _find_probe_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Return members outside their star's largest cluster that could still meet the threshold.

    A member qualifies if it has enough shared weight to match the star's lowest-weight member.
    """
    star_stats = (
        members.groupBy("centre", "class_id")
        .agg(F.count("*").alias("texts"), F.min("weight").alias("lightest"))
        .groupBy("centre")
        .agg(
            F.sum("texts").alias("occurrences"),
            F.max(F.struct("texts", "class_id"))["class_id"].alias("largest_class"),
            F.min("lightest").alias("lightest"),
        )
    )
    min_overlap = (F.col("weight") + F.col("lightest")) * threshold / (1 + threshold)
    is_probe = (F.col("class_id") != F.col("largest_class")) & meets_threshold(
        F.col("shared_weight"), min_overlap
    )
    return (
        join_counted(members, star_stats, "centre")
        .where(is_probe)
        .select(members.columns)
    )


def _verify_candidate_pairs(
    candidates: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Compare probes with non-probes within each star and return edges between matching clusters."""
    is_probe = F.col("is_probe")
    tile_fraction = F.least(
        F.greatest(F.col("size") / _TILE_BYTES, F.lit(1 / _TILE_TEXTS)), F.lit(1.0)
    )
    grids = candidates.groupBy("centre").agg(
        F.count("*").alias("occurrences"),
        F.ceil(F.sum(F.when(is_probe, tile_fraction))).alias("height"),
        F.ceil(F.sum(F.when(~is_probe, tile_fraction))).alias("width"),
    )
    n_blocks, n_replicas = (
        F.when(side, F.col("height")).otherwise(F.col("width"))
        for side in (is_probe, ~is_probe)
    )
    block = F.pmod(F.xxhash64("doc_id"), n_blocks)
    other_block = F.col("other")
    tile = F.when(is_probe, block * F.col("width") + other_block).otherwise(
        other_block * F.col("width") + block
    )
    return (
        join_counted(candidates.drop("weight"), grids.dropna(), "centre")
        .join(sketches.select("doc_id", "weight", "vector").hint("merge"), "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .select(
            "centre", tile.alias("tile"), "is_probe", "class_id", "weight", "vector"
        )
        .groupBy("centre", "tile")
        .applyInArrow(lambda rows: _link_matches_in_tile(rows, threshold), _LINKS)
    )


def _link_matches_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    is_probe = tile["is_probe"].to_numpy()
    weight = tile["weight"].to_numpy()
    intersections = _compute_weighted_intersections(
        *from_blobs(tile["vector"], ENTRY_DTYPE), is_probe
    )
    unions = weight[is_probe, None] + weight[~is_probe] - intersections
    probe_idx, match_idx = np.nonzero(
        meets_threshold(intersections, threshold * unions)
    )

    cluster_ids, node = np.unique(tile["class_id"].to_numpy(), return_inverse=True)
    src = node[is_probe][probe_idx]
    dst = node[~is_probe][match_idx]
    root = np.arange(len(cluster_ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.concatenate([src, dst]), root[np.concatenate([dst, src])]
        )
        root = root[root]
    return pa.table({"doc_id": cluster_ids, "class_id": cluster_ids[root]}).filter(
        cluster_ids != cluster_ids[root]
    )


def _compute_weighted_intersections(
    entries: np.ndarray, offsets: np.ndarray, is_probe: np.ndarray
) -> np.ndarray:
    """Return the sum of per-shingle minimum weights for each pair of probe and non-probe vectors.

    Each occurrence of a shingle becomes a separate feature carrying its incremental weight. The
    minimum of two weights then equals the total weight of the shared features, so all sums can be
    computed as a matrix product.
    """
    counts = entries["count"].astype(np.int64)
    entry_idx = counts_to_group_ids(counts)
    repeat = concat_ranges(0, counts)
    doc_idx = counts_to_group_ids(np.diff(offsets))[entry_idx]
    increments = (
        np.where(repeat == 0, 1.0, np.log1p(1 / np.maximum(repeat, 1)))
        * entries["idf"][entry_idx]
    )
    features, feature_idx = np.unique(
        chain(entries["shingle"][entry_idx], repeat.view(np.uint64)),
        return_inverse=True,
    )

    intersections = np.zeros((is_probe.sum(), (~is_probe).sum()))
    for start in range(0, len(features), _COLUMNS_AT_ONCE):
        selected = np.flatnonzero(
            (feature_idx >= start) & (feature_idx < start + _COLUMNS_AT_ONCE)
        )
        dense = np.zeros((len(is_probe), min(_COLUMNS_AT_ONCE, len(features) - start)))
        dense[doc_idx[selected], feature_idx[selected] - start] = increments[selected]
        intersections += dense[is_probe] @ (dense[~is_probe] > 0).astype(float).T
    return intersections

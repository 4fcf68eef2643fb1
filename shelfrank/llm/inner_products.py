"""Exact top-k maximum inner product search over vectors bucketed by norm.

Implements LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). A query's current k-th best score, divided
by its norm and by a bucket's maximum norm, gives the cosine threshold for that bucket. If the
threshold exceeds 1, the bucket is skipped. A high threshold restricts each coordinate to a narrow
range that is looked up in sorted lists; with a low threshold, candidates are pruned by norm only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfrank.llm.arrays import (
    to_contiguous_array,
    counts_to_group_ids,
    concat_ranges,
    mark_run_starts,
    flatten_lists,
)
from shelfrank.llm.corpus import deduplicate_by_id
from shelfrank.llm.layout import join_query_blocks, with_global_index
from shelfrank.plans.lineage import materialize
from shelfrank.plans.ordering import top_per_group

# Start a new bucket when the norm falls below this fraction of the bucket's first norm.
_LENGTH_RATIO = 0.9
_FOCUS_COORDINATES = 4
_QUERY_BATCH_SIZE = 256
# Relative tolerance on pruning bounds, so that rounding errors never prune a tie.
_TOLERANCE = 1e-6
_DOUBLE_EXACT_LIMIT = 2.0**52
_MAX_SQUARED_NORM = {"long": 9.2e18, "double": 1e300}


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    bucket_size: int = 4096,
    coordinates_from: float = 0.9,
) -> DataFrame:
    """Return query_id, rank, vec_id and score for each query's top ``k`` candidates.

    Both inputs need vec_id and embedding columns. A query never matches its own id, and ties go to
    the smaller id. Scores are exact longs if both embeddings are integral, and doubles otherwise.
    Coordinate pruning is used when the cosine threshold is at least ``coordinates_from``. Neither
    that setting nor ``bucket_size`` affects the result.

    Vectors that are null, contain a null or non-finite value, or whose squared norm overflows are
    excluded. Vectors with fewer dimensions are zero-padded. Rows with a null id are dropped, rows
    are deduplicated by id, other columns are ignored, and either input may be empty.
    """
    if k < 1:
        raise ValueError(f"At least one result must be asked for: {k}")
    element_types = [
        df.select("embedding").schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    sql_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    dtype = np.int64 if sql_type == "long" else np.float64

    sorted_candidates = with_global_index(
        _filter_valid_vectors(candidates, sql_type), F.desc("square"), "vec_id"
    )
    buckets = sorted_candidates.mapInArrow(
        partial(_pack_buckets, size=bucket_size),
        "shard long, vec_ids binary, vectors binary",
    )
    # Use one bucket of the largest-norm vectors to initialize each query's score threshold.
    longest = _Vectors.of_rows(
        sorted_candidates.where(F.col("place") < bucket_size).toArrow()
    )
    valid_queries = materialize(_filter_valid_vectors(queries, sql_type))
    blocks = valid_queries.frame.repartition(
        max(1, math.ceil(valid_queries.rows / bucket_size))
    ).mapInArrow(
        partial(_pack_queries, longest=longest, k=k),
        "block long, query_ids binary, queries binary, floors binary",
    )
    search = partial(_search, k=k, dtype=dtype, coordinates_from=coordinates_from)
    matches = join_query_blocks(buckets, materialize(blocks)).mapInArrow(
        search, f"query_id long, vec_id long, score {sql_type}"
    )
    top_matches = top_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame, sql_type: str) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{sql_type}>")
    )
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norms = deduplicate_by_id(typed, "vec_id", "embedding").withColumn(
        "square", squared_norm
    )
    return with_norms.where(F.col("square") < _MAX_SQUARED_NORM[sql_type])


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of_rows(cls, rows: pa.RecordBatch | pa.Table) -> _Vectors:
        row_idx, elements = flatten_lists(rows["embedding"])
        sizes = np.bincount(row_idx, minlength=len(rows))
        elements = elements.to_numpy()
        values = np.zeros((len(rows), sizes.max(initial=1)), elements.dtype)
        values[row_idx, concat_ranges(0, sizes)] = elements
        return cls(to_contiguous_array(rows["vec_id"]).to_numpy(), values)

    @classmethod
    def of_blobs(
        cls, ids: pa.BinaryScalar, values: pa.BinaryScalar, dtype: type
    ) -> _Vectors:
        ids = np.frombuffer(ids.as_py(), np.int64)
        return cls(ids, np.frombuffer(values.as_py(), dtype).reshape(len(ids), -1))

    def as_row(self, *names: str) -> pa.RecordBatch:
        return pa.record_batch(
            [self.ids[:1], [self.ids.tobytes()], [self.values.tobytes()]], list(names)
        )

    def __getitem__(self, rows: slice | np.ndarray) -> _Vectors:
        return _Vectors(self.ids[rows], self.values[rows])

    def as_wide_as(self, other: _Vectors) -> _Vectors:
        padding = other.values.shape[1] - self.values.shape[1]
        return (
            _Vectors(self.ids, np.pad(self.values, [(0, 0), (0, padding)]))
            if padding > 0
            else self
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.linalg.norm(self.values, axis=1)

    @cached_property
    def directions(self) -> np.ndarray:
        return self.values / np.where(self.lengths > 0, self.lengths, 1)[:, None]

    @cached_property
    def sorted_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all unit-vector coordinates sorted, with dimension c offset by 4 * c, and their row indices."""
        keys = (self.directions + 4 * np.arange(self.values.shape[1])).ravel()
        order = np.argsort(keys)
        return keys[order], order // self.values.shape[1]


def _pack_buckets(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors, start = _Vectors.of_rows(batch), 0
        while start < len(batch):
            norms = vectors.lengths[start : start + size]
            stop = start + np.count_nonzero(norms >= _LENGTH_RATIO * norms[0])
            yield vectors[start:stop].as_row("shard", "vec_ids", "vectors")
            start = stop


def _pack_queries(
    batches: Iterator[pa.RecordBatch], longest: _Vectors, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        queries = _Vectors.of_rows(batch)
        top_scores = np.full((len(batch), k), -np.inf)
        for query, _, scores, ranks in _probe_bucket(
            queries, longest, top_scores[:, 0], k, coordinates_from=1.0
        ):
            top_scores = _merge_top_k(top_scores, query, scores, ranks)
        row = queries.as_row("block", "query_ids", "queries")
        yield row.append_column("floors", pa.array([top_scores[:, 0].tobytes()]))


def _search(
    batches: Iterator[pa.RecordBatch], k: int, dtype: type, coordinates_from: float
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's top candidates, using the task's earlier results to tighten score thresholds."""
    top_scores: dict[int, np.ndarray] = {}
    for row in (row for batch in batches for row in batch.to_struct_array()):
        bucket = _Vectors.of_blobs(row["vec_ids"], row["vectors"], dtype)
        queries = _Vectors.of_blobs(row["query_ids"], row["queries"], dtype)
        block = row["block"].as_py()
        top_scores.setdefault(block, np.full((len(queries.ids), k), -np.inf))
        floors = np.maximum(
            np.frombuffer(row["floors"].as_py()), top_scores[block][:, 0]
        )
        for query, candidate, scores, ranks in _probe_bucket(
            queries, bucket, floors, k, coordinates_from
        ):
            top_scores[block] = _merge_top_k(top_scores[block], query, scores, ranks)
            yield pa.record_batch(
                {
                    "query_id": queries.ids[query],
                    "vec_id": bucket.ids[candidate],
                    "score": scores,
                }
            )


def _merge_top_k(
    top_scores: np.ndarray, query: np.ndarray, scores: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Merge in new scores and return each query's top k in ascending order."""
    new_scores = np.full(top_scores.shape, -np.inf)
    new_scores[query, ranks] = scores
    return np.sort(np.hstack([top_scores, new_scores]), axis=1)[
        :, top_scores.shape[1] :
    ]


def _probe_bucket(
    queries: _Vectors,
    bucket: _Vectors,
    floors: np.ndarray,
    k: int,
    coordinates_from: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query indices, candidate indices, scores and ranks for each query's top ``k`` matches.

    ``floors`` holds the minimum score for each query.
    """
    queries, bucket = queries.as_wide_as(bucket), bucket.as_wide_as(queries)
    upper_bounds = queries.lengths * bucket.lengths.max(initial=0)
    floors = floors - _TOLERANCE * upper_bounds
    cosines = np.divide(
        floors,
        upper_bounds,
        out=np.where(floors > 0, np.inf, -np.inf),
        where=upper_bounds > 0,
    )
    active = np.flatnonzero((cosines <= 1) & bool(len(bucket.ids)))
    active = active[np.argsort(cosines[active])]
    is_high_cosine = cosines[active] >= max(coordinates_from, _TOLERANCE)

    for score_fn, selected in (
        (_score_with_norm_pruning, active[~is_high_cosine]),
        (_score_with_coordinate_pruning, active[is_high_cosine]),
    ):
        for start in range(0, len(selected), _QUERY_BATCH_SIZE):
            rows = selected[start : start + _QUERY_BATCH_SIZE]
            query, candidate, scores = score_fn(
                queries[rows], bucket, cosines[rows], floors[rows], k
            )
            query = rows[query]
            non_self = np.flatnonzero(queries.ids[query] != bucket.ids[candidate])
            order = non_self[
                np.lexsort(
                    (
                        bucket.ids[candidate[non_self]],
                        -scores[non_self],
                        query[non_self],
                    )
                )
            ]
            ranks = concat_ranges(
                0,
                np.diff(
                    np.flatnonzero(mark_run_starts(query[order])), append=len(order)
                ),
            )
            order, ranks = order[ranks < k], ranks[ranks < k]
            yield query[order], candidate[order], scores[order], ranks


def _score_with_norm_pruning(
    queries: _Vectors, bucket: _Vectors, cosines: np.ndarray, floors: np.ndarray, k: int
) -> tuple:
    """Score only the candidates whose norm is large enough to meet some query's score threshold."""
    candidates = np.flatnonzero(
        bucket.lengths >= max(cosines.min(), 0) * bucket.lengths.max()
    )
    left = queries.values
    right = bucket.values[candidates].T
    if queries.lengths.max() * bucket.lengths.max() < _DOUBLE_EXACT_LIMIT:
        left = left.astype(float)
        right = right.astype(float)
    scores = left @ right
    is_match = scores >= floors[:, None]
    # Keep k + 1 matches, since one may be the query itself.
    over_limit = np.flatnonzero(np.count_nonzero(is_match, axis=1) > k + 1)
    if len(over_limit):
        is_match[over_limit] = (
            scores[over_limit]
            >= np.partition(scores[over_limit], -k - 1, axis=1)[:, [-k - 1]]
        )
    query, column = np.nonzero(is_match)
    return query, candidates[column], scores[query, column].astype(queries.values.dtype)


def _score_with_coordinate_pruning(
    queries: _Vectors, bucket: _Vectors, cosines: np.ndarray, floors: np.ndarray, k: int
) -> tuple:
    """Score only the candidates whose direction is feasible in the query's largest-magnitude coordinates.

    The angles that two vectors make with an axis differ by at most the angle between the vectors.
    """
    focus_dims = np.argsort(-np.abs(queries.directions), axis=1)[:, :_FOCUS_COORDINATES]
    axis_angles = np.arccos(
        np.clip(np.take_along_axis(queries.directions, focus_dims, 1), -1, 1)
    )
    max_angles = np.arccos(cosines)[:, None]
    lower, upper = np.cos(np.minimum(axis_angles + max_angles, np.pi)), np.cos(
        np.maximum(axis_angles - max_angles, 0)
    )
    lower, upper = lower - _TOLERANCE, upper + _TOLERANCE

    keys, rows = bucket.sorted_lists
    starts, stops = (
        np.searchsorted(keys, bound[:, 0] + 4 * focus_dims[:, 0])
        for bound in (lower, upper)
    )
    query, candidate = (
        counts_to_group_ids(stops - starts),
        rows[concat_ranges(starts, stops - starts)],
    )
    for rank in range(1, focus_dims.shape[1]):
        value = bucket.directions[candidate, focus_dims[query, rank]]
        feasible = (value >= lower[query, rank]) & (value <= upper[query, rank])
        query, candidate = query[feasible], candidate[feasible]
    scores = sum(
        left[query] * right[candidate]
        for left, right in zip(queries.values.T, bucket.values.T)
    )
    is_match = scores >= floors[query]
    return query[is_match], candidate[is_match], scores[is_match]

"""Test bucketed inner product search against a brute-force all-pairs reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfrank.llm import inner_products
from shelfrank.llm.inner_products import top_inner_products
from tests.compare import assert_same_rows
from tests.llm.made_up import table


def reference_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(2)
    noise = rng.normal(size=(400, 6))
    return {
        "lengths far apart": noise * rng.lognormal(3, 1.5, (400, 1)),
        "tight clusters": (np.repeat(np.eye(6)[:5] - 0.1, 80, axis=0) + noise * 0.02)
        * 500,
        "ties and zeros": rng.integers(-1, 2, (400, 3)),
        "beyond double precision": 10**9 + rng.integers(0, 2, (400, 6)),
    }[kind].astype(np.int64)


@pytest.mark.parametrize(
    ("session", "kind"),
    [
        ("spark", "lengths far apart"),
        ("scattered", "tight clusters"),
        ("scattered", "ties and zeros"),
        ("spark", "beyond double precision"),
    ],
)
def test_integer_results_are_exact(request, session, kind):
    vectors = dict(enumerate(generate_vectors(kind).tolist()))
    df = table(
        request.getfixturevalue(session),
        vectors.items(),
        "vec_id long, embedding array<long>",
    )
    result_df = top_inner_products(
        df.where("vec_id % 7 = 0"), df, k=4, bucket_size=48, coordinates_from=0.6
    )
    assert sorted(result_df.collect()) == reference_top_k(
        vectors, list(range(0, 400, 7)), 4
    )


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    valid_vectors = {1: [1.0, -2.0], 2: [-0.5], 3: [], 4: [-1.0, 2.0, 9.0]}
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [math.inf]),
        (9, [1e200]),
        (None, [1.0]),
    ]
    df = table(
        spark,
        [*valid_vectors.items(), (1, [1.0, -2.0]), *invalid_rows],
        "vec_id long, embedding array<double>",
    )
    df = df.selectExpr("*", "0 AS square", "0 AS score")
    assert_same_rows(
        top_inner_products(df, df).collect(),
        reference_top_k(valid_vectors, list(valid_vectors), 5),
    )
    assert (
        top_inner_products(df, df.limit(0)).isEmpty()
        and top_inner_products(df.limit(0), df).isEmpty()
    )


def test_coordinate_pruning_drops_most_candidates_without_false_negatives():
    bucket = inner_products._Vectors(np.arange(400), generate_vectors("tight clusters"))
    min_scores = np.full(400, -np.inf)
    query_idx, candidate_idx, _ = inner_products._score_with_coordinate_pruning(
        bucket, bucket, np.full(400, 0.95), min_scores, 5
    )
    is_similar = bucket.directions @ bucket.directions.T >= 0.95
    assert (
        len(query_idx) <= 400 * 80
        and is_similar[query_idx, candidate_idx].sum() == is_similar.sum()
    )

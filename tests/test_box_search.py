"""Tests that bounding-box search matches brute-force scoring while expanding few boxes."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from shelfrank.plans.box_search import BoxSearch
from shelfrank.plans.dot_search import DotSearch
from shelfrank.plans.lineage import measure
from shelfrank.plans.parallel import run_concurrently
from tests.compare import assert_same_rows
from tests.made_up import frame
from tests.test_dot_search import VALUE_GENERATORS, brute_force_search


def search(session, postings, probes, excluded, num_long_lists, top_k):
    engine = DotSearch(
        frame(session, postings, "key int, item string, value double, boost double"),
        query=["query"],
        key=["key"],
        excluded=measure(frame(session, sorted(excluded), "query int, item string")),
    )
    box_search = BoxSearch(
        engine, frame(session, [(key,) for key in range(num_long_lists)], "key int")
    )
    results = box_search.top(
        frame(session, probes, "query int, key int, coefficient double"), top_k
    )
    return results.select("query", "position", "item", "score").collect()


def make_random_case(kind):
    rng = random.Random(kind)
    generate_value = VALUE_GENERATORS[kind]
    boosts = {f"item-{n}": rng.choice([1.0, 2.0]) for n in range(90)}
    sizes = [90, 90, 90, 80, 60, 45, 30, 30, 1, 3, 7, 8]
    postings = [
        (key, item, generate_value(rng), boosts[item])
        for key, size in enumerate(sizes)
        for item in rng.sample(sorted(boosts), size)
    ]
    probes = [
        (query, key, generate_value(rng))
        for query in range(150)
        for key in rng.sample(range(len(sizes) + 1), rng.choice([1, 2, 3, 9]))
    ]
    return (
        postings,
        probes,
        {(rng.randrange(150), rng.choice(sorted(boosts))) for _ in range(900)},
    )


@pytest.fixture(scope="module")
def found(cluster):
    searches = (
        lambda kind=kind: search(cluster, *make_random_case(kind), 8, 3)
        for kind in VALUE_GENERATORS
    )
    return dict(zip(VALUE_GENERATORS, run_concurrently(cluster, *searches)))


@pytest.mark.parametrize("kind", VALUE_GENERATORS)
def test_box_search_matches_brute_force(found, kind):
    postings, probes, excluded = make_random_case(kind)
    assert_same_rows(
        found[kind],
        brute_force_search(postings, [(*probe, 3) for probe in probes], excluded),
    )


def test_nearest_neighbour_search_expands_few_boxes_despite_duplicate_vectors(
    spark, monkeypatch
):
    box_counts = []
    original_expand = BoxSearch._opened
    monkeypatch.setattr(
        BoxSearch,
        "_opened",
        lambda *args: box_counts.append(args[1].rows) or original_expand(*args),
    )
    vectors = np.random.default_rng(3).random((3000, 3))
    vectors[::3] = 1.0
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    probes = [(n, key, value) for (n, key), value in np.ndenumerate(vectors)]
    postings = [(key, f"{n:04d}", value, 1.0) for n, key, value in probes]
    rows = search(
        spark, postings, probes, {(n, f"{n:04d}") for n in range(len(vectors))}, 3, 5
    )

    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -math.inf)
    nearest = np.argsort(-cosines.round(9), axis=1, kind="stable")[:, :5]
    assert [int(row.item) for row in sorted(rows)] == nearest.ravel().tolist()
    assert sum(box_counts) < 60 * len(vectors)

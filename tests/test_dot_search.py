"""Tests that pruned dot-product search matches brute-force scoring across value distributions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shelfrank.plans import dot_search
from shelfrank.plans.dot_search import DotSearch
from shelfrank.plans.lineage import measure
from tests.compare import assert_same_rows
from tests.made_up import frame

VALUE_GENERATORS = {
    "skewed": lambda rng: rng.paretovariate(1.0),
    "signed or missing": lambda rng: rng.choice(
        [None, 0.0, rng.gauss(0, 3), rng.gauss(0, 3)]
    ),
    "all negative": lambda rng: -rng.random(),
    "tied within rounding": lambda rng: rng.choice([0.3, 0.1 + 0.2, 0.3 + 1e-13, 0.1]),
    "nearly all equal": lambda rng: rng.choice(
        [1.0] * 12 + [1 - 1e-10, 1e-11, -1e-11, None]
    ),
    "whole": lambda rng: float(rng.choice([-1, 0, 0, 1, 2, 2, 2])),
}


def search(session, postings, probes, excluded, depth):
    engine = DotSearch(
        frame(session, postings, "key int, item string, value double, boost double"),
        query=["query"],
        key=["key"],
        excluded=measure(frame(session, excluded, "query int, item string")),
    )
    results = engine.top(
        frame(session, probes, "query int, key int, coefficient double, length int"),
        depth,
    )
    return results.select("query", "position", "item", "score").collect()


def brute_force_search(postings, probes, excluded):
    terms = defaultdict(lambda: defaultdict(list))
    for query, key, coefficient, length in probes:
        for posting_key, item, value, boost in postings:
            if key == posting_key and (query, item) not in excluded:
                non_null_terms = (
                    []
                    if None in (coefficient, value)
                    else [coefficient * value * boost]
                )
                terms[query, length][item] += non_null_terms
    for (query, length), item_terms in terms.items():
        ranked_items = sorted(
            item_terms,
            key=lambda i: (not item_terms[i], -float(f"{sum(item_terms[i]):.8e}"), i),
        )
        for position, item in enumerate(ranked_items[:length], 1):
            yield query, position, item, (
                sum(item_terms[item]) if item_terms[item] else None
            )


@pytest.mark.parametrize("kind", VALUE_GENERATORS)
def test_pruned_search_matches_brute_force(cluster, kind):
    rng = random.Random(kind)
    generate_value = VALUE_GENERATORS[kind]
    boosts = {f"item-{n}": rng.choice([1.0, 2.0]) for n in range(50)}
    postings = [
        (key, item, generate_value(rng), boosts[item])
        for key in range(20)
        for item in rng.sample(sorted(boosts), rng.choice([1, 3, 7, 8, 30, 45]))
    ]
    probes = [
        (query, key, generate_value(rng), [0, 1, 2, 3, 60][query % 5])
        for query in range(150)
        for key in rng.sample(range(21), rng.choice([1, 1, 2, 3, 9]))
    ]
    excluded = {(rng.randrange(150), rng.choice(sorted(boosts))) for _ in range(900)}
    results = search(cluster, postings, probes, sorted(excluded), 6)
    assert_same_rows(results, brute_force_search(postings, probes, excluded))


def test_search_scans_past_excluded_top_postings(cluster):
    postings = [(0, f"item-{n:02d}", 99.0 - n, 1.0) for n in range(40)]
    excluded = [(0, item) for _, item, _, _ in postings[:39]]
    assert search(cluster, postings, [(0, 0, 1.0, 2)], excluded, 4) == [
        (0, 1, "item-39", 60.0)
    ]


def test_many_ties_are_resolved_in_one_pass(cluster, monkeypatch):
    depths = []
    original_exact = dot_search._SearchPass.exact
    monkeypatch.setattr(
        dot_search._SearchPass,
        "exact",
        lambda self: depths.append(self.depth) or original_exact(self),
    )
    postings = [(0, f"item-{n:03d}", n * 0.7, 1 / (n * 0.7)) for n in range(1, 300)]
    results = search(cluster, postings, [(0, 0, 2.0, 1), (1, 0, 0.0, 1)], [], 4)
    assert_same_rows(results, [(0, 1, "item-001", 2.0), (1, 1, "item-001", 0.0)])
    assert depths == [4]


def test_ties_within_rounding_are_broken_by_lowest_item_id(cluster):
    postings = [(0, f"item-{n:03d}", 1.0 if n else 1 - 1e-11, 1.0) for n in range(20)]
    assert [row.item for row in search(cluster, postings, [(0, 0, 2.0, 1)], [], 4)] == [
        "item-000"
    ]

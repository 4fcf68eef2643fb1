"""Property-based tests for invariants that hold for any set of reviews."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from shelfrank.operators import graph, pagerank
from shelfrank.operators.interactions import Baskets, first_reviews
from shelfrank.sources import schemas
from tests.compare import assert_same_rows
from tests.made_up import frame

REVIEW = st.tuples(
    st.sampled_from(["U1", "U2", "U3", "", None]),
    st.sampled_from(["A", "B", "C", "a", "", None]),
    st.sampled_from([5, 1, 0, -1, None]),
    st.sampled_from([0, 25, None]),
    st.sampled_from(["True", "true", None]),
)
REVIEWS = st.lists(REVIEW, min_size=12, max_size=30).map(
    lambda rows: [(f"R{n}", *row) for n, row in enumerate(rows)]
)
few_examples = settings(
    max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate]
)


@few_examples
@given(rows=REVIEWS)
def test_basket_results_match_explicit_edge_list(spark, rows):
    baskets = Baskets.from_reviews(frame(spark, rows, schemas.REVIEWS_SCHEMA))
    edges = graph.build_co_review_graph(baskets)
    weights = {(src, dst): weight for src, dst, weight in edges.collect()}
    assert all(
        src != dst and weights[dst, src] == weight
        for (src, dst), weight in weights.items()
    )

    outgoing_weights = defaultdict(list)
    for (src, _), weight in weights.items():
        outgoing_weights[src] += [] if weight is None else [weight]
    strengths = [
        (src, sum(values) if values else None)
        for src, values in outgoing_weights.items()
    ]
    assert_same_rows(graph.compute_out_strengths(baskets).collect(), strengths)

    edge_list_ranks = dict(
        pagerank.compute_edge_list_ranks(edges, iterations=2).collect()
    )
    assert dict(
        pagerank.compute_product_ranks(baskets, iterations=2).collect()
    ) == pytest.approx(edge_list_ranks)


@few_examples
@given(rows=REVIEWS)
def test_first_reviews_is_idempotent_and_ignores_order_and_duplicates(spark, rows):
    expected = first_reviews(frame(spark, rows, schemas.REVIEWS_SCHEMA))
    reordered_duplicates = frame(
        spark, rows[::-1] * 2, schemas.REVIEWS_SCHEMA
    ).repartition(3)
    assert_same_rows(
        first_reviews(first_reviews(reordered_duplicates)).collect(), expected.collect()
    )

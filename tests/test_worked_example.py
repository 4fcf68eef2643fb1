"""Tests against hand-calculated results for eleven synthetic reviews."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfrank.functions.weights import review_weight
from shelfrank.model import Model
from shelfrank.operators import graph, pagerank, reports
from shelfrank.operators.interactions import Baskets, first_reviews, build_review_edges
from shelfrank.operators.recommend import (
    SCORES,
    Recommender,
    score_candidates,
    recommend_for_user,
)
from shelfrank.sources import schemas
from tests.compare import assert_same_rows
from tests.made_up import frame, make_reviews

REVIEWS = [
    ("R01", "U1", "P1", 5, 50, "True"),
    ("R02", "U1", "P2", 3, 0, "False"),
    ("R03", "U2", "P1", 4, 10, "True"),
    ("R04", "U2", "P3", 2, 25, "true"),
    ("R05", "U3", "P2", 1, None, "False"),
    ("R06", "U3", "P3", 5, 5, None),
    ("R07", "U3", "P4", 4, 0, "True"),
    ("R08", "U3", "P4", 2, 0, "False"),
    ("R09", "U4", "P5", 5, 0, "False"),
    ("R10", "U5", "P4", 3, 0, "False"),
    ("R11", "U5", "P9", 1, 0, "False"),
]
PRODUCTS = [
    ("P1", "Lamp", "Home", 20.0),
    ("P2", "Clock", "Home", 35.5),
    ("P3", "Atlas", "Books", 19.99),
    ("P4", "Kite", "Toys", 8.0),
    ("P5", "Whisk", "Kitchen", 5.75),
    ("P6", "Drum", "Toys", 60.0),
]
EXPECTED_TOP_TWO = [
    ("U1", 1, "P3", 19.40, 0.298201, 5.7851),
    ("U1", 2, "P4", 9.75, 0.273932, 2.6708),
    ("U2", 1, "P4", 33.15, 0.273932, 9.0809),
    ("U2", 2, "P2", 25.65, 0.207738, 5.3285),
    ("U3", 1, "P1", 29.75, 0.174658, 5.1961),
    ("U5", 1, "P3", 33.15, 0.298201, 9.8854),
    ("U5", 2, "P2", 9.75, 0.207738, 2.0254),
    ("U6", 1, "P3", 0.0, 0.298201, 0.298201),
    ("U6", 2, "P4", 0.0, 0.273932, 0.273932),
]


@pytest.fixture(scope="module")
def reviews(spark):
    return frame(spark, REVIEWS, schemas.REVIEWS_SCHEMA)


@pytest.fixture(scope="module")
def model(spark, reviews):
    return Model.fit(reviews, frame(spark, PRODUCTS, schemas.PRODUCTS_SCHEMA))


def test_review_weights(model):
    weights = [edge.weight for edge in model.edges.collect()]
    assert weights == pytest.approx(
        [6.0, 3.0, 4.7, 2.5, 1.5, 5.1, 4.5, 2.0, 5.0, 3.0, 1.0]
    )


def test_review_weight_accepts_boolean_flag_and_custom_parameters(reviews):
    boolean_flag_df = reviews.limit(3).withColumn(
        "verified", F.col("verified") == "True"
    )
    edges_df = build_review_edges(
        boolean_flag_df,
        review_weight(verified_bonus=1, votes_per_point=10, helpful_cap=2),
    )
    assert [edge.weight for edge in edges_df.collect()] == [8.0, 3.0, 6.0]


def test_deduplication_keeps_first_review_per_user_and_product(reviews):
    assert [
        row.review_id for row in reviews.subtract(first_reviews(reviews)).collect()
    ] == ["R08"]


def test_co_review_graph(model):
    edges = [
        ("P1", "P2", 18.0),
        ("P1", "P3", 11.75),
        ("P2", "P3", 7.65),
        ("P2", "P4", 9.75),
        ("P3", "P4", 33.15),
        ("P4", "P9", 3.0),
    ]
    bidirectional_edges = edges + [(dst, src, weight) for src, dst, weight in edges]
    assert_same_rows(
        graph.build_co_review_graph(model.baskets).collect(), bidirectional_edges
    )


@pytest.mark.parametrize(
    ("iterations", "expected"),
    [
        (0, [0.2] * 5),
        (1, [0.1544520957, 0.1937161131, 0.2566579231, 0.3540627570, 0.0411111111]),
        (10, [0.1746578237, 0.2077376749, 0.2982007931, 0.2739321726, 0.0454715357]),
    ],
)
def test_pagerank_from_baskets_and_edge_list(model, iterations, expected):
    expected_ranks = pytest.approx(
        dict(zip(["P1", "P2", "P3", "P4", "P9"], expected)), abs=1e-10
    )
    edges_df = graph.build_co_review_graph(model.baskets)
    assert (
        dict(pagerank.compute_product_ranks(model.baskets, iterations).collect())
        == expected_ranks
    )
    assert (
        dict(pagerank.compute_edge_list_ranks(edges_df, iterations).collect())
        == expected_ranks
    )


def test_dangling_node_rank_is_not_redistributed(spark):
    edges_df = frame(spark, [(1, 2, 1.0)], "src int, dst int, edge_weight double")
    assert dict(
        pagerank.compute_edge_list_ranks(edges_df, 1).collect()
    ) == pytest.approx({1: 0.075, 2: 0.5})


def test_null_rating_creates_edge_but_propagates_no_rank(spark):
    rows = make_reviews(("U", "A", None), ("U", "B", 4))
    baskets = Baskets.from_reviews(frame(spark, rows, schemas.REVIEWS_SCHEMA))
    assert_same_rows(
        graph.compute_out_strengths(baskets).collect(), [("A", None), ("B", None)]
    )
    assert_same_rows(
        pagerank.compute_product_ranks(baskets, 2).collect(),
        [("A", 0.075), ("B", 0.075)],
    )


def test_recommendations_for_multiple_users(spark, model):
    users_df = frame(spark, [(f"U{n}",) for n in range(1, 7)], "user_id string")
    recommendations_df = Recommender.for_users(model, users_df, length=2).lists()
    assert_same_rows(
        recommendations_df.select(
            "user_id", "position", "product_id", *SCORES
        ).collect(),
        EXPECTED_TOP_TWO,
    )


@pytest.mark.parametrize("user", ["U2", "U4", "U6"])
def test_recommendations_for_single_user(model, user):
    recommendations_df = recommend_for_user(model, user, length=2).select(
        "position", "product_id", *SCORES
    )
    assert_same_rows(
        recommendations_df.collect(),
        [row[1:] for row in EXPECTED_TOP_TWO if row[0] == user],
    )


def test_candidates_include_products_missing_from_catalog(model):
    assert_same_rows(
        score_candidates(model.baskets, "U3").collect(), [("P1", 29.75), ("P9", 3.0)]
    )


def test_reports(model):
    assert [row.product_id for row in reports.leaderboard(model).collect()] == [
        "P3",
        "P4",
        "P2",
        "P1",
    ]
    assert_same_rows(
        reports.summarize_categories(model).collect(),
        [
            ("Books", 1, 0.298201, 0.298201, 1),
            ("Toys", 2, 0.273932, 0.273932, 1),
            ("Home", 3, 0.191198, 0.207738, 2),
        ],
    )
    assert reports.compute_graph_totals(model.edges, model.baskets).first() == (
        5,
        6,
        11,
        12,
        5,
    )
    history_df = reports.histories(model.edges, model.products).where("user_id = 'U3'")
    assert_same_rows(
        history_df.select("position", "product_id", "weight").collect(),
        [(1, "P3", 5.1), (2, "P4", 4.5), (3, "P4", 2.0), (4, "P2", 1.5)],
    )


def test_validates_length_and_damping(model):
    assert recommend_for_user(model, "U1", length=0).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        recommend_for_user(model, "U1", length=-1)
    with pytest.raises(ValueError, match="damping"):
        pagerank.compute_product_ranks(model.baskets, damping=1.5)

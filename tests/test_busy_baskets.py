"""Tests that queries with small outputs avoid generating every product pair for high-activity users."""

from __future__ import annotations

import pytest

from shelfrank.jobs import graph as graph_jobs
from shelfrank.jobs import graph_sql, structure, structure_sql
from shelfrank.jobs.common import load_baskets
from shelfrank.operators import graph
from shelfrank.operators.sketches import estimate_weight_quantiles
from shelfrank.plans.lineage import materialize
from shelfrank.plans.settings import BUSY_BASKET
from tests.compare import assert_same_table, create_duckdb_connection
from tests.made_up import frame, make_reviews, write_shop

NUM_PRODUCTS = 900


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write skewed synthetic data: four users review most of the catalogue, the rest two products each."""
    heavy_ratings = [
        (f"busy-{k}", f"P{n}", 1 + n * k % 11)
        for k in (2, 3, 5, 7)
        for n in range(NUM_PRODUCTS)
        if n % k
    ]
    light_ratings = [
        (f"U{n}", f"P{product % NUM_PRODUCTS}", 2)
        for n in range(NUM_PRODUCTS)
        for product in (n, 7 * n + 1)
    ]
    products = [
        (f"P{n}", None, [None, "a", "b"][n // 300], 1.0) for n in range(NUM_PRODUCTS)
    ]
    return write_shop(
        tmp_path_factory.mktemp("busy"),
        reviews=make_reviews(*heavy_ratings, *light_ratings),
        products=products,
    )


@pytest.fixture
def joins(monkeypatch):
    """Record the right input and the result of each ``graph.tiled_join`` call."""
    calls, original_join = [], graph.tiled_join

    def record_join(left, right, **options):
        calls.append((right, original_join(left, right, **options)))
        return calls[-1][1]

    monkeypatch.setattr(graph, "tiled_join", record_join)
    return calls


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (structure.degree_distribution, structure_sql.DEGREE_DISTRIBUTION),
        (graph_jobs.category_graph, graph_sql.CATEGORY_GRAPH),
    ],
    ids=["degrees", "categories"],
)
def test_aggregation_pair_count_is_linear_in_review_count(
    spark, shop, joins, job, statement
):
    session = spark.newSession()
    session.conf.set(BUSY_BASKET.name, 100)
    assert_same_table(
        job(session, shop).toArrow(),
        create_duckdb_connection(shop).sql(statement).to_arrow_table(),
    )
    assert sum(pairs.count() for _, pairs in joins) < 2 * len(
        create_duckdb_connection(shop).sql("FROM reviews")
    )


def test_approximate_quantiles_use_a_fraction_of_all_pairs(spark, shop, joins):
    baskets = load_baskets(spark, shop)
    rows = estimate_weight_quantiles(baskets, error=0.05).collect()
    assert sum(pairs.count() for _, pairs in joins) < baskets.pair_count / 5
    weights = (
        create_duckdb_connection(shop)
        .sql(graph_sql.PRODUCT_GRAPH)
        .fetchnumpy()["edge_weight"]
    )
    for quantile, estimate in rows:
        assert (
            (weights < estimate).mean() - 0.05
            <= quantile
            <= (weights <= estimate).mean() + 0.05
        )


def test_outgoing_edges_shuffle_only_baskets_containing_source_product(
    spark, shop, joins
):
    source = materialize(frame(spark, [("P0",)], "product_id string"))
    assert sorted(
        graph.get_outgoing_edges(load_baskets(spark, shop).linked, source).collect()
    ) == [
        ("P0", "P1", 4.0),
        ("P0", "P257", 4.0),
    ]
    assert [right.count() for right, _ in joins] == [4]

"""Tests for iterative graph algorithms against brute-force reference implementations."""

from __future__ import annotations

import pytest

from shelfrank.jobs import structure
from shelfrank.jobs.reports_sql import TOP_PRODUCTS
from shelfrank.operators.interactions import Baskets
from shelfrank.operators.structure import (
    components,
    compute_k_core,
    compute_hop_distances,
)
from shelfrank.plans.lineage import materialize
from shelfrank.sources import schemas
from tests.brute_force import ReferenceShop
from tests.compare import assert_same_rows
from tests.made_up import frame, make_reviews


@pytest.fixture(
    scope="module",
    params=[("spark", "small_shop"), ("cluster", "awkward_shop")],
    ids="-".join,
)
def setting(request):
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture(scope="module")
def plain(setting):
    return ReferenceShop(setting[1])


def make_chain_baskets(spark, length: int) -> Baskets:
    ratings = [
        (f"U{n}", f"P{n + offset:04d}", 3)
        for n in range(length - 1)
        for offset in (0, 1)
    ]
    return Baskets.from_reviews(
        frame(spark, make_reviews(*ratings), schemas.REVIEWS_SCHEMA)
    )


def test_connected_components_match_reference(setting, plain):
    assert_same_rows(
        structure.product_components(*setting).collect(), plain.components()
    )


def test_long_chain_is_single_connected_component(spark):
    assert components(make_chain_baskets(spark, 300)).drop(
        "node"
    ).distinct().collect() == [("P0000", 300)]


def test_hop_distances_match_reference(setting, plain):
    top_product_ids = [row[1] for row in plain.rows(TOP_PRODUCTS)]
    assert_same_rows(
        structure.hops_from_leaders(*setting).collect(), plain.hops(top_product_ids)
    )


def test_long_chain_traversal_stops_at_product_missing_from_catalog(spark):
    products_df = frame(
        spark, [(f"P{n:04d}",) for n in range(40) if n != 37], "product_id string"
    )
    distances_df = compute_hop_distances(
        make_chain_baskets(spark, 40),
        products_df,
        products_df.where("product_id = 'P0000'"),
    )
    reachable_rows = [(f"P{n:04d}", n, "P0000") for n in range(37)]
    assert_same_rows(
        distances_df.collect(),
        [*reachable_rows, ("P0038", None, None), ("P0039", None, None)],
    )


def test_k_core_matches_reference(setting, plain):
    assert plain.core(5)
    assert_same_rows(structure.dense_core(*setting).collect(), plain.core(5))


def test_k_core_pruning_does_not_rematerialize_core_every_iteration(spark, monkeypatch):
    materialized_tables = []

    def materialize_spy(df, **metrics):
        materialized_tables.append(materialize(df, **metrics))
        return materialized_tables[-1]

    monkeypatch.setattr("shelfrank.operators.structure.materialize", materialize_spy)
    core_edges = [
        (f"U{user}", f"P{product}") for user in range(30) for product in range(30)
    ]
    tail_edges = [
        (f"T{n}", f"P{29 + n + offset}") for n in range(4) for offset in (0, 1)
    ]
    reviews_df = frame(
        spark,
        make_reviews(*((*edge, 3) for edge in core_edges + tail_edges)),
        schemas.REVIEWS_SCHEMA,
    )
    assert_same_rows(
        compute_k_core(Baskets.from_reviews(reviews_df), 2).collect(), core_edges
    )
    assert sum(table.rows for table in materialized_tables) < 2 * len(core_edges)

"""Tests that baskets are packed once, so ranking and search shuffle only per-product values."""

from __future__ import annotations

import pytest

from shelfrank.jobs import evaluation, evaluation_sql
from shelfrank.jobs.common import load_baskets, fitted_model, load_or_build_model
from shelfrank.operators import graph, interactions
from shelfrank.operators.recommend import Recommender, score_candidates
from shelfrank.plans import block_matrix, skew
from shelfrank.plans.block_matrix import BlockMatrix
from shelfrank.plans.settings import BROADCAST_BYTES, BUSY_BASKET
from tests.compare import assert_same_rows, assert_same_table, create_duckdb_connection


@pytest.fixture
def packings(monkeypatch):
    """Record each ``BlockMatrix`` built during a test, forcing three blocks per matrix."""
    matrices, original_init = [], BlockMatrix.__init__
    monkeypatch.setattr(block_matrix, "task_count", lambda *_: 3)
    monkeypatch.setattr(
        BlockMatrix,
        "__init__",
        lambda *args: matrices.append(args[0]) or original_init(*args),
    )
    return matrices


def test_repeated_searches_do_not_join_baskets(
    spark, awkward_shop, packings, monkeypatch
):
    session = spark.newSession()
    joined_columns = []
    original_join = skew.salted_join
    session.conf.set(BROADCAST_BYTES.name, -1)
    monkeypatch.setattr(
        skew,
        "salted_join",
        lambda *args: joined_columns.extend(args[0].columns) or original_join(*args),
    )
    expected = (
        create_duckdb_connection(awkward_shop)
        .sql(evaluation_sql.EVALUATE_HOLDOUT)
        .to_arrow_table()
    )
    assert_same_table(
        evaluation.evaluate_holdout(session, awkward_shop).toArrow(), expected
    )
    assert "basket_size" not in joined_columns and len(packings) == 1


def test_requested_pairs_are_scored_without_materializing_edges(
    spark, awkward_shop, packings, monkeypatch
):
    session = spark.newSession()
    session.conf.set(BUSY_BASKET.name, 10)
    monkeypatch.setattr(
        graph, "tiled_join", lambda *_, **__: pytest.fail("Edges were formed as rows.")
    )
    model = fitted_model(session, awkward_shop)
    pairs = model.baskets.cells.frame.selectExpr(
        "'U0001' AS user_id", "product_id"
    ).distinct()
    expected = score_candidates(model.baskets, "U0001").collect()
    assert_same_rows(
        Recommender.for_users(model, pairs).co_scores(pairs).drop("user_id").collect(),
        expected,
    )
    assert expected and len(packings) == 1


def test_saved_model_materializes_baskets_only_once(
    spark, awkward_shop, tmp_path, monkeypatch
):
    expected = load_baskets(spark, awkward_shop).cells.frame.collect()
    monkeypatch.setattr(
        interactions,
        "materialize",
        lambda *_, **__: pytest.fail("The baskets were stored twice."),
    )
    assert_same_rows(
        load_or_build_model(
            spark, awkward_shop, str(tmp_path)
        ).baskets.cells.frame.collect(),
        expected,
    )


def test_newly_built_model_reuses_block_matrix_for_search(
    spark, awkward_shop, tmp_path, packings
):
    load_or_build_model(spark, awkward_shop, str(tmp_path)).prepared()
    assert len(packings) == 1

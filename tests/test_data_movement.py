"""Tests that jobs avoid needlessly shuffling, checkpointing or retaining large tables. All test data is synthetic."""

from __future__ import annotations

import re
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from shelfrank.functions.arrays import running_min, stable_argsort
from shelfrank.jobs import catalogue, catalogue_sql, recommendations_sql
from shelfrank.jobs.common import fitted_model
from shelfrank.operators import recommend
from shelfrank.operators.interactions import Baskets
from shelfrank.operators.pagerank import run_damping_sweep
from shelfrank.operators.recommend import Recommender
from shelfrank.operators.structure import compute_hop_distances
from shelfrank.plans.block_search import piece
from shelfrank.plans.settings import BLOCK_ROWS, BROADCAST_BYTES
from shelfrank.sources.shop import Shop
from tests.compare import assert_same_table, create_duckdb_connection


@pytest.fixture(scope="module")
def model(spark, awkward_shop):
    """Fit a model whose searches take several stages, with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS.name, 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return fitted_model(session, awkward_shop).prepared()


@pytest.fixture
def shop(model, awkward_shop, monkeypatch):
    """Yield the input tables of ``model``, simulating a single-core cluster."""
    monkeypatch.setattr(type(model.spark.sparkContext), "defaultParallelism", 1)
    yield Shop(model.spark, awkward_shop)
    model.spark.conf.unset(BROADCAST_BYTES.name)


@pytest.fixture
def stored(model, monkeypatch):
    """Record checkpointed DataFrames. Holding references stops Spark's ContextCleaner from deleting their files."""
    df_class, checkpoints = type(model.edges), []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpoints.append(checkpointed_df := original_checkpoint(df))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return checkpoints


def get_counted_keys(checkpoints):
    """Return the key columns that were counted for hot-key detection."""
    return [df.columns[:-1] for df in checkpoints if df.columns[-1] == "_shards"]


def list_checkpoint_dirs(spark):
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).iterdir())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("spread", [1, 50, 2**40, 2**63 - 1])
@pytest.mark.parametrize("count", [0, 1, 4096])
def test_stable_argsort_matches_numpy_for_any_value_range(spread, count):
    rng = np.random.default_rng(count)
    codes = rng.choice(rng.integers(-spread, spread, 300), count)
    assert stable_argsort(codes).tolist() == np.argsort(codes, kind="stable").tolist()


def test_running_min_resets_for_each_list():
    scores = np.array([1.0, 1.1, 1.2, 1.3, 0.5, np.nan, 7.0, 7.5])
    position = np.array([1, 2, 3, 4, 5, 6, 1, 2])
    np.testing.assert_array_equal(
        running_min(scores, position), [1.0, 1.0, 1.0, 1.0, 0.5, np.nan, 7.0, 7.0]
    )


def test_usernames_propagate_to_warm_and_cold_recommendations_without_a_join(
    model, shop
):
    recommendations = (
        Recommender.for_targets(model, shop.users.selectExpr("*", "2 AS length"))
        .lists()
        .collect()
    )
    usernames = dict(shop.users.collect())
    assert recommendations and all(
        row.username == usernames[row.user_id] for row in recommendations
    )


def test_user_history_is_not_checkpointed_per_category(model, shop, stored):
    expected = (
        create_duckdb_connection(shop.folder)
        .sql(recommendations_sql.RECOMMEND_BY_CATEGORY)
        .to_arrow_table()
    )
    recommendations = Recommender.for_users(model, shop.requests, 3).shelves()
    assert_same_table(
        recommendations.select(*expected.column_names).toArrow(), expected
    )
    assert not any({"category", "coefficient"} <= {*df.columns} for df in stored)


def test_searching_categories_separately_preserves_results(model, shop, monkeypatch):
    monkeypatch.setattr("shelfrank.plans.block_search._MOST_SHELVES_TOGETHER", 1)
    expected = (
        create_duckdb_connection(shop.folder)
        .sql(recommendations_sql.RECOMMEND_BY_CATEGORY)
        .to_arrow_table()
    )
    recommendations = Recommender.for_users(model, shop.requests, 3).shelves()
    assert_same_table(
        recommendations.select(*expected.column_names).toArrow(), expected
    )


def test_backfill_skips_full_recommendation_lists(model, shop, monkeypatch):
    backfill_rows = []
    original_repeat = recommend.repeat_rows
    monkeypatch.setattr(
        recommend,
        "repeat_rows",
        lambda *args: backfill_rows.extend(args[0].collect()) or original_repeat(*args),
    )
    users = model.spark.sql("SELECT explode(array('full', 'short')) AS user_id")
    recommendations = model.spark.sql(
        "SELECT 'full' AS user_id, 1 AS position, 'any' AS product_id"
    )
    backfilled = Recommender.for_users(model, users, 1).filled(recommendations)
    assert sorted(backfilled.select("user_id", "source").collect()) == [
        ("full", "warm"),
        ("short", "global"),
    ]
    assert {row.user_id for row in backfill_rows} == {"short"}


def test_explanations_skip_hot_key_detection_on_requested_edges(model, shop, stored):
    model.spark.conf.set(BROADCAST_BYTES.name, -1)
    expected = (
        create_duckdb_connection(shop.folder)
        .sql(recommendations_sql.EXPLAIN_RECOMMENDATIONS)
        .to_arrow_table()
    )
    assert_same_table(
        Recommender.for_users(model, shop.requests).explained().toArrow(), expected
    )
    assert ["dst"] not in get_counted_keys(stored) and [
        "src",
        "dst",
    ] not in get_counted_keys(stored)


def test_per_iteration_checkpoint_size_does_not_scale_with_damping_count(
    model, shop, stored
):
    def measure_checkpoint_bytes(dampings):
        stored.clear()
        run_damping_sweep(model.baskets, dampings, iterations=1)
        return sum(
            len(row.carried)
            for df in stored
            if "carried" in df.columns
            for row in df.collect()
        )

    assert (
        0
        < measure_checkpoint_bytes([0.1, 0.3, 0.5, 0.7, 0.9])
        < 1.2 * measure_checkpoint_bytes([0.5])
    )


def test_single_use_item_blocks_are_not_checkpointed(model, shop, stored):
    expected = (
        create_duckdb_connection(shop.folder)
        .sql(recommendations_sql.RECOMMEND_WARM)
        .to_arrow_table()
    )
    recommendations = model.with_details(
        recommend.format_warm_scores(Recommender.for_users(model, shop.requests).warm())
    )
    assert_same_table(
        recommendations.select(*expected.column_names).toArrow(), expected
    )
    assert not any("entries" in df.columns for df in stored)


def test_packed_edges_use_under_five_bytes_each():
    rng = np.random.default_rng(1)
    count = 100_000
    span = BLOCK_ROWS.default
    keys = rng.integers(0, 100 * span, count)
    positions = rng.choice(rng.integers(0, span, 5000), count)
    values = rng.choice(rng.integers(100, 600, 200) / 100, count)
    assert piece(keys, positions, values, span).nbytes < 5 * count


def test_hot_keys_are_detected_once_across_hops(cluster, stored):
    edges = cluster.range(60).selectExpr(
        "id AS user_id", "explode(array(id % 2, id % 2 + 1)) product_id", "1D weight"
    )
    products = cluster.range(4).toDF("product_id")
    hops = compute_hop_distances(
        Baskets.from_edges(edges), products, products.where("product_id = 0")
    )
    assert sorted(hops.collect()) == [(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, None, None)]
    assert get_counted_keys(stored).count(["product_id"]) == 1


def test_single_user_is_scored_once_without_shuffling_large_catalogue(
    model, shop, stored
):
    model.spark.conf.set(BROADCAST_BYTES.name, 500)
    recommendations = recommend.recommend_for_user(model, "U0001", 3)
    assert "hashpartitioning(product_id" not in get_executed_plan(
        recommendations
    ) and not get_counted_keys(stored)
    assert [row.position for row in recommendations.collect()] == [1, 2, 3]


def test_hot_user_detection_runs_only_when_skew_is_possible(spark, cluster, stored):
    for session, expected_keys in ((spark, []), (cluster, [["user_id"]])):
        edges = session.range(100).selectExpr(
            "greatest(id, 39) AS user_id", "id AS product_id", "1D AS weight"
        )
        assert Baskets.from_edges(edges).largest == 40
        assert get_counted_keys(stored) == expected_keys


def test_search_matches_are_not_checkpointed_or_shuffled_by_product(
    model, shop, stored, monkeypatch
):
    monkeypatch.setattr(catalogue, "fitted_model", lambda *_: model)
    results = catalogue.search_ranked(model.spark, shop.folder)
    assert "hashpartitioning(product_id" not in get_executed_plan(results)
    assert not any({"search_id", "product_id"} <= {*df.columns} for df in stored)
    assert_same_table(
        results.toArrow(),
        create_duckdb_connection(shop.folder)
        .sql(catalogue_sql.SEARCH_RANKED)
        .to_arrow_table(),
    )

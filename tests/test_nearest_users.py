"""Tests that user similarity search uses packed blocks of per-product reviewer lists."""

from __future__ import annotations

import pytest

from shelfrank.jobs import similarity, similarity_sql
from shelfrank.plans.dot_search import DotSearch
from shelfrank.plans.settings import BLOCK_ROWS
from tests.compare import assert_same_table, create_duckdb_connection


def test_overlaps_are_exact_without_materializing_user_pairs(
    spark, awkward_shop, monkeypatch
):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS.name, 60)
    monkeypatch.setattr(
        DotSearch, "top", lambda *_, **__: pytest.fail("Pairs were scored as rows.")
    )
    expected = (
        create_duckdb_connection(awkward_shop)
        .sql(similarity_sql.SIMILAR_USERS)
        .to_arrow_table()
    )
    assert_same_table(
        similarity.similar_users(session, awkward_shop).toArrow(), expected
    )

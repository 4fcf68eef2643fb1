"""Tests that product similarity search uses packed edge blocks."""

from __future__ import annotations

import pytest

from shelfrank.jobs import similarity, similarity_sql
from shelfrank.plans.dot_search import DotSearch
from shelfrank.plans.settings import BLOCK_ROWS, BUSY_BASKET
from tests.compare import assert_same_table, create_duckdb_connection


def test_cosine_similarity_is_exact_without_materializing_product_pairs(
    spark, awkward_shop, monkeypatch
):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS.name, 200)
    session.conf.set(BUSY_BASKET.name, 10)
    monkeypatch.setattr(
        DotSearch, "top", lambda *_, **__: pytest.fail("Pairs were scored as rows.")
    )
    expected = (
        create_duckdb_connection(awkward_shop)
        .sql(similarity_sql.SIMILAR_PRODUCTS)
        .to_arrow_table()
    )
    assert_same_table(
        similarity.similar_products(session, awkward_shop).toArrow(), expected
    )

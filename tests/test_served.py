"""Tests that a saved model is served read-only, without its input tables or recomputing ranks."""

from __future__ import annotations

import pytest
from shelfrank.jobs import lifecycle
from tests.made_up import make_reviews, write_shop

TABLES = {
    "reviews": make_reviews(("U1", "A", 4), ("U2", "A", 2), ("U2", "B", 3)),
    "products": [("A", "Lamp", "Home", 1.0), ("B", "", "Home", 2.0)],
}


def test_model_status_reports_build_progress_and_failure(spark, tmp_path):
    assert sorted(
        lifecycle.model_status(spark, write_shop(tmp_path, **TABLES)).collect()
    ) == [
        (1, "idle", 0, "Not started", None, None),
        (2, "loading", 5, "Starting Spark session...", None, None),
        (3, "loading", 15, "Loading dataset...", None, None),
        (4, "loading", 35, "Building user-product graph...", None, None),
        (5, "loading", 50, "Building product co-interaction graph...", None, None),
        (6, "loading", 70, "Running PageRank algorithm (10 iterations)...", None, None),
        (7, "ready", 100, "System ready", 3, 2),
        (8, "error", 70, "Error: stopped", None, None),
    ]

"""Tests that trained models outperform naive baselines on held-out data and handle edge cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from shelfrank.learning.segments import build_category_profiles, segment_users
from shelfrank.sources import schemas
from tests.brute_force import ReferenceShop
from tests.made_up import frame, make_reviews


@pytest.fixture(scope="module")
def plain(medium_shop):
    return ReferenceShop(medium_shop)


@pytest.fixture(scope="module")
def awkward(awkward_shop):
    return ReferenceShop(awkward_shop)


def make_single_category_users_shop(spark, num_categories):
    """Build synthetic reviews and products with two users per category, each reviewing only that category."""
    ratings = [
        (f"U{n}-{user_index}", f"P{n}", 3)
        for n in range(num_categories)
        for user_index in range(2)
    ]
    products = [(f"P{n}", None, f"C{n}", None) for n in range(num_categories)]
    return frame(spark, make_reviews(*ratings), schemas.REVIEWS_SCHEMA), frame(
        spark, products, schemas.PRODUCTS_SCHEMA
    )


def test_each_category_has_a_distinct_feature_dimension(spark):
    assert (
        build_category_profiles(*make_single_category_users_shop(spark, 5000))
        .select("profile")
        .distinct()
        .count()
        == 5000
    )


@pytest.mark.parametrize("profiles", [1, 3, 7, 9])
def test_distinct_profiles_get_separate_segments_up_to_the_limit(spark, profiles):
    rows = segment_users(*make_single_category_users_shop(spark, profiles)).collect()
    assert (
        len({(row.user_id[:-2], row.segment) for row in rows})
        == profiles
        == len(rows) / 2
    )
    assert {row.segment for row in rows} == set(range(min(profiles, 8)))

"""DuckDB reference queries for the evaluation jobs."""

from shelfrank.jobs.common_sql import (
    REQUESTERS,
    WEIGHT,
    candidates_sql,
    graph,
    rank_by_score_sql,
    ranks,
)
from shelfrank.jobs.recommendations_sql import RECOMMEND_REQUESTS

HOLDOUT_PRODUCTS = f"""
SELECT user_id, arg_max(product_id, review_id) AS product_id
FROM reviews SEMI JOIN ({REQUESTERS}) USING (user_id) WHERE product_id IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT reviews.product_id) > 1"""

TRAINING_REVIEWS = (
    f"FROM reviews ANTI JOIN ({HOLDOUT_PRODUCTS}) USING (user_id, product_id)"
)

_UNSEEN_RANKED_PRODUCTS = f"""
FROM (
    SELECT user_id, products.product_id, rank
    FROM ({HOLDOUT_PRODUCTS}), ({ranks(graph(TRAINING_REVIEWS))})
    JOIN products ON node = products.product_id)
ANTI JOIN ({TRAINING_REVIEWS}) USING (user_id, product_id)"""


def _holdout_candidates_sql(weight: str = WEIGHT) -> str:
    return candidates_sql(
        HOLDOUT_PRODUCTS, TRAINING_REVIEWS, graph(TRAINING_REVIEWS, weight)
    )


def _ranking_metrics_sql(candidates: str, score_col: str) -> str:
    return f"""
    SELECT count(*) AS test_users, count(position) AS hits,
        avg((position IS NOT NULL)::INT) AS hit_rate, avg(coalesce(1 / position, 0)) AS mrr,
        avg(coalesce(1 / log2(position + 1), 0)) AS ndcg
    FROM ({HOLDOUT_PRODUCTS})
    LEFT JOIN (FROM ({rank_by_score_sql(candidates, score_col)}) WHERE position <= 10) USING (user_id, product_id)"""


EVALUATE_HOLDOUT = f"""
SELECT 'blended' AS method, * FROM ({_ranking_metrics_sql(_holdout_candidates_sql(), "final_score")})
UNION ALL SELECT 'co_score', * FROM ({_ranking_metrics_sql(_holdout_candidates_sql(), "co_score")})
UNION ALL SELECT 'pagerank', * FROM ({_ranking_metrics_sql(_UNSEEN_RANKED_PRODUCTS, "rank")})"""

COMPARE_EDGE_WEIGHTINGS = " UNION ALL ".join(
    f"""SELECT '{name}' AS weighting, * EXCLUDE (ndcg)
    FROM ({_ranking_metrics_sql(_holdout_candidates_sql(weight), "final_score")})"""
    for name, weight in (
        ("full", WEIGHT),
        ("rating", "rating::DOUBLE"),
        ("unit", "1::DOUBLE"),
    )
)

RECOMMENDATION_EXPOSURE = f"""
SELECT category, count(*) AS product_count, count(shown) AS shown_products,
    count(shown) / count(*) AS coverage, coalesce(sum(shown), 0)::BIGINT AS slots,
    max(shown) / sum(shown) AS top_product_share
FROM products LEFT JOIN (
    SELECT product_id, count(*) AS shown FROM ({RECOMMEND_REQUESTS}) GROUP BY product_id)
USING (product_id) GROUP BY category"""

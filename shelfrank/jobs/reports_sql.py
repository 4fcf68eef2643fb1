"""DuckDB SQL equivalents of the report jobs."""

from shelfrank.jobs.common_sql import (
    GRAPH,
    RANKS,
    WEIGHT,
    position,
    product_ranking_sql,
    round_significant_sql,
)

TOP_PRODUCTS = f"""
SELECT * EXCLUDE (rank), round(rank, 6) AS pagerank FROM ({product_ranking_sql()}) WHERE position <= 20"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category, {position(round_significant_sql("rank") + " DESC, product_id", "category")}, product_id,
    product_name, rank AS pagerank
FROM ({RANKS}) JOIN products ON node = product_id QUALIFY position <= 20"""

CATEGORY_STATS = f"""
SELECT category, {position("avg_pagerank DESC, category NULLS LAST")}, * EXCLUDE (category)
FROM (
    SELECT category, round(avg(rank), 6) AS avg_pagerank, round(max(rank), 6) AS max_pagerank,
        count(*) AS product_count
    FROM ({RANKS}) JOIN products ON node = product_id GROUP BY category)"""

GRAPH_STATS = f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id FROM reviews)) AS total_users,
    (SELECT count(*) FROM (SELECT DISTINCT product_id FROM reviews)) AS total_products,
    (SELECT count(*) FROM reviews) AS total_reviews,
    count(*) AS graph_edges, count(DISTINCT src) AS pagerank_nodes
FROM ({GRAPH})"""

DASHBOARD_REPORT = f"SELECT * FROM ({CATEGORY_STATS}), ({GRAPH_STATS})"

USER_HISTORY = f"""
SELECT user_id, {position("weight DESC NULLS LAST, product_id", "user_id")}, products.*, weight
FROM (SELECT *, round({WEIGHT}, 2) AS weight FROM reviews) JOIN products USING (product_id)
WHERE user_id IS NOT NULL"""

USER_FAVOURITE_CATEGORIES = f"""
SELECT user_id, {position("total_weight DESC, category", "user_id")}, * EXCLUDE (user_id)
FROM (
    SELECT user_id, category, count(*) AS review_count,
        round(coalesce(sum({WEIGHT}), 0), 2) AS total_weight
    FROM reviews JOIN products USING (product_id)
    WHERE user_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
QUALIFY position <= 3"""

_POPULARITY = """
SELECT product_id, category, count(review_id) AS review_count, avg(rating) AS mean_rating
FROM products LEFT JOIN reviews USING (product_id) GROUP BY ALL"""

PRODUCT_SCORECARD = f"""
SELECT product_id, review_count, mean_rating, rank AS pagerank,
    CASE WHEN rank IS NOT NULL
        THEN rank() OVER (ORDER BY {round_significant_sql("rank")} DESC NULLS LAST) END AS rank_place,
    rank() OVER (ORDER BY review_count DESC) AS count_place
FROM ({_POPULARITY}) LEFT JOIN ({RANKS}) ON node = product_id"""

UNRANKED_PRODUCTS = f"""
SELECT product_id, category, review_count,
    CASE WHEN review_count = 0 THEN 'no_reviews' ELSE 'no_co_review' END AS reason
FROM ({_POPULARITY}) ANTI JOIN ({GRAPH}) ON src = product_id"""

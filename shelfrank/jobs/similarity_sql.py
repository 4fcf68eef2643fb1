"""DuckDB SQL equivalents of the similarity jobs."""

from shelfrank.jobs.common_sql import (
    GRAPH,
    USER_PRODUCT_PAIRS,
    RANKS,
    REQUESTERS,
    position,
    round_significant_sql,
)

RELATED_PRODUCTS = f"""
SELECT src, {position(round_significant_sql("edge_weight * rank") + " DESC NULLS LAST, dst", "src")}, dst,
    edge_weight, edge_weight * rank AS final_score
FROM ({GRAPH}) JOIN ({RANKS}) ON node = dst
WHERE src IN (SELECT product_id FROM products) AND dst IN (SELECT product_id FROM products)
QUALIFY position <= 10"""

SIMILAR_PRODUCTS = f"""
WITH norms AS (
    SELECT product_id, sqrt(sum(weight * weight)) AS norm FROM ({USER_PRODUCT_PAIRS}) GROUP BY product_id)
SELECT src, {position(round_significant_sql("cosine") + " DESC, dst", "src")}, dst, cosine
FROM (
    SELECT src, dst, edge_weight / a.norm / b.norm AS cosine
    FROM ({GRAPH}) JOIN norms a ON a.product_id = src JOIN norms b ON b.product_id = dst
    WHERE edge_weight > 1e-9)
QUALIFY position <= 10"""

SIMILAR_USERS = f"""
SELECT user_id, {position("overlap DESC, neighbour_id", "user_id")}, * EXCLUDE (user_id)
FROM (
    SELECT a.user_id, b.user_id AS neighbour_id, count(*) AS shared_products,
        round(sum(a.weight * b.weight), 4) AS overlap
    FROM ({USER_PRODUCT_PAIRS}) a JOIN ({USER_PRODUCT_PAIRS}) b ON a.product_id = b.product_id AND a.user_id <> b.user_id
    WHERE a.user_id IN ({REQUESTERS}) GROUP BY ALL)
QUALIFY position <= 10"""

SHARED_USERS = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS audience FROM ({USER_PRODUCT_PAIRS}))
SELECT a.product_id AS src, b.product_id AS dst, a.audience AS src_users, b.audience AS dst_users,
    count(*) AS shared
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL"""

CO_REVIEW_RULES = f"""
SELECT src, dst, shared AS support, shared / src_users AS confidence,
    shared / src_users / (dst_users / (SELECT count(DISTINCT user_id) FROM ({USER_PRODUCT_PAIRS}))) AS lift
FROM ({SHARED_USERS}) WHERE shared >= 5 AND shared * 10 >= src_users"""

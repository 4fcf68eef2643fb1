"""DuckDB reference queries for the recommendation jobs."""

from shelfrank.jobs.common_sql import (
    GRAPH,
    USER_PRODUCT_PAIRS,
    REQUESTERS,
    candidates_sql,
    cold_start_recommendations_sql,
    lists,
    rank_by_score_sql,
    position,
    product_ranking_sql,
    warm_recommendations_sql,
)
from shelfrank.jobs.reports_sql import TOP_PRODUCTS, USER_HISTORY

CANDIDATE_SCORES = f"""
WITH own AS (SELECT product_id FROM ({USER_PRODUCT_PAIRS}) WHERE user_id = 'U0001')
SELECT dst, sum(edge_weight) AS co_score FROM ({GRAPH})
WHERE src IN (FROM own) AND dst NOT IN (FROM own) GROUP BY dst"""

RECOMMEND_WARM = warm_recommendations_sql(REQUESTERS)

RECOMMEND_COLD = cold_start_recommendations_sql("FROM users")

RECOMMEND_ALL_USERS = lists("FROM users")

_MAX_TOP_N = "(SELECT max(coalesce(top_n, 10)) FROM rec_requests)"
RECOMMEND_REQUESTS = f"""
SELECT request_id, position, answers.* EXCLUDE (position)
FROM rec_requests JOIN ({lists(REQUESTERS, length=_MAX_TOP_N)}) answers USING (user_id)
WHERE position <= coalesce(top_n, 10)"""

RECOMMEND_PAGE = f"""
SELECT user_id, username, coalesce(history, []) AS history, coalesce(recommended, []) AS recommended
FROM ({REQUESTERS}) LEFT JOIN users USING (user_id)
LEFT JOIN (
    SELECT user_id, list(product_id ORDER BY position) AS history
    FROM ({USER_HISTORY}) GROUP BY user_id) USING (user_id)
LEFT JOIN (
    SELECT user_id, list(product_id ORDER BY position) AS recommended
    FROM ({lists(REQUESTERS)}) GROUP BY user_id) USING (user_id)"""

RECOMMEND_BACKFILLED = f"""
WITH warm AS MATERIALIZED ({RECOMMEND_WARM})
SELECT user_id, {position("source DESC, place", "user_id")}, product_id, source
FROM (
    SELECT user_id, position AS place, product_id, 'warm' AS source FROM warm
    UNION ALL
    SELECT user_id, position, product_id, 'global'
    FROM (FROM ({REQUESTERS}), ({product_ranking_sql()}))
    ANTI JOIN warm USING (user_id, product_id) ANTI JOIN reviews USING (user_id, product_id))
QUALIFY position <= 10"""

RECOMMEND_BY_CATEGORY = f"""
SELECT user_id, category, position, product_id, final_score
FROM ({rank_by_score_sql(candidates_sql(REQUESTERS), group="user_id, category")})
SEMI JOIN (FROM reviews JOIN products USING (product_id)) USING (user_id, category)
WHERE position <= 3"""

EXPLAIN_RECOMMENDATIONS = f"""
SELECT user_id, position, dst AS product_id, src AS because_of,
    count(*) OVER slot AS supporter_count,
    edge_weight / nullif(round(sum(edge_weight) OVER slot, 6), 0) AS share
FROM (SELECT user_id, position, product_id AS dst FROM ({RECOMMEND_WARM}))
JOIN (SELECT user_id, product_id AS src FROM ({USER_PRODUCT_PAIRS})) USING (user_id)
JOIN ({GRAPH}) USING (src, dst)
WINDOW slot AS (PARTITION BY user_id, position)
QUALIFY row_number() OVER (slot ORDER BY round(edge_weight, 4) DESC NULLS LAST, src) = 1"""

PRODUCT_AUDIENCES = f"""
SELECT product_id, {position("co_score DESC NULLS LAST, user_id", "product_id")}, user_id, co_score
FROM (
    SELECT user_id, dst AS product_id, round(sum(edge_weight), 4) AS co_score
    FROM ({USER_PRODUCT_PAIRS}) JOIN ({GRAPH}) ON src = product_id
    WHERE dst IN (SELECT product_id FROM ({TOP_PRODUCTS})) GROUP BY user_id, dst)
SEMI JOIN users USING (user_id) ANTI JOIN reviews USING (user_id, product_id)
QUALIFY position <= 100"""

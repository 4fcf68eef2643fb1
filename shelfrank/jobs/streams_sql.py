"""DuckDB SQL queries that compute the final output of the streaming jobs."""

from shelfrank.jobs.common_sql import ADDED_REVIEWS, WEIGHT, position
from shelfrank.jobs.ingest_sql import SCAN_REVIEWS
from shelfrank.jobs.recommendations_sql import RECOMMEND_REQUESTS
from shelfrank.jobs.reports_sql import GRAPH_STATS
from shelfrank.jobs.updates_sql import MERGE_REVIEW_FEED

_UTC_DAY = "make_timestamp(epoch_us(event_time))::DATE"

STREAM_REVIEW_FILES = f"""
SELECT review_id, user_id, product_id, {WEIGHT} AS weight FROM ({SCAN_REVIEWS})"""

STREAM_REVIEW_UPSERT = f"SELECT *, {WEIGHT} AS weight FROM ({MERGE_REVIEW_FEED})"

STREAM_FIRST_REVIEWS = f"""
SELECT user_id, product_id, event_id, review_id, rating,
    make_timestamp(epoch_us(added.event_time)) AS event_time
FROM ({ADDED_REVIEWS}) added ANTI JOIN reviews USING (user_id, product_id)
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id ORDER BY added.event_time, event_id) = 1"""

STREAM_PRODUCT_GRAPH = f"""
WITH weighed AS MATERIALIZED (
    SELECT user_id, product_id, {WEIGHT} AS weight, event_id IS NOT NULL AS is_new
    FROM (FROM reviews UNION ALL BY NAME {ADDED_REVIEWS}))
SELECT a.product_id AS src, b.product_id AS dst, sum(a.weight * b.weight) AS added_weight
FROM weighed a JOIN weighed b ON a.user_id = b.user_id AND a.product_id <> b.product_id
WHERE a.is_new OR b.is_new GROUP BY ALL"""

STREAM_GRAPH_STATS = f"SELECT * EXCLUDE (graph_edges) FROM ({GRAPH_STATS})"

STREAM_CATEGORY_ACTIVITY = f"""
SELECT {_UTC_DAY} AS review_day, category, count(*) AS review_count,
    count(DISTINCT user_id) AS reviewer_count, avg({WEIGHT}) AS mean_weight
FROM ({ADDED_REVIEWS}) JOIN products USING (product_id) GROUP BY ALL"""

STREAM_WITH_LATENESS_BOUND = f"""
SELECT {_UTC_DAY} AS review_day, category, count(*) FILTER (NOT late) AS review_count,
    count(DISTINCT user_id) FILTER (NOT late) AS reviewer_count,
    avg({WEIGHT}) FILTER (NOT late) AS mean_weight, count(*) FILTER (late) AS late_count
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(event_time) > 86400000000 AS late FROM ({ADDED_REVIEWS}))
JOIN products USING (product_id) GROUP BY ALL"""

STREAM_TRENDING_PRODUCTS = f"""
SELECT window_start, {position("total_weight DESC, product_id", "window_start")},
    * EXCLUDE (window_start)
FROM (
    SELECT ({_UTC_DAY} - days_back::INT)::TIMESTAMP AS window_start, product_id,
        count(*) AS review_count, round(coalesce(sum({WEIGHT}), 0), 2) AS total_weight
    FROM (SELECT *, unnest(range(7)) AS days_back FROM ({ADDED_REVIEWS}))
    SEMI JOIN products USING (product_id) GROUP BY ALL)
QUALIFY position <= 20"""

STREAM_RECOMMEND_REQUESTS = f"""
SELECT request_id, user_id, CASE
        WHEN user_id IS NULL OR top_n < 0 THEN 'rejected'
        WHEN user_id IN (SELECT user_id FROM reviews) THEN 'warm' ELSE 'cold' END AS status,
    coalesce(product_ids, []) AS product_ids
FROM rec_requests LEFT JOIN (
    SELECT request_id, list(product_id ORDER BY position) AS product_ids
    FROM ({RECOMMEND_REQUESTS}) GROUP BY request_id) USING (request_id)"""

STREAM_REQUEST_FOLLOWUPS = f"""
SELECT request_id, event_id, user_id, product_id, position
FROM rec_requests JOIN ({ADDED_REVIEWS}) USING (user_id)
LEFT JOIN ({RECOMMEND_REQUESTS}) USING (request_id, user_id, product_id)
WHERE epoch_us(event_time) - epoch_us(requested_at) BETWEEN 0 AND 86400000000 - 1"""

"""DuckDB SQL equivalents of the update jobs, each written as a full recomputation."""

from shelfrank.jobs.common_sql import REQUESTERS, graph, lists, ranks
from shelfrank.jobs.ingest_sql import (
    LOAD_REVIEW_FILES,
    PRODUCT_RECORDS,
    REVIEW_RECORDS,
    USER_RECORDS,
)

MERGE_CATALOG_FILES = f"""
WITH latest AS (
    SELECT * EXCLUDE (line_id) FROM ({PRODUCT_RECORDS})
    WHERE product_id IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_id DESC) = 1)
SELECT latest.*, CASE
    WHEN products.product_id IS NULL THEN 'inserted'
    WHEN latest IS DISTINCT FROM products THEN 'updated' ELSE 'unchanged' END AS action
FROM latest LEFT JOIN products USING (product_id)
UNION ALL SELECT *, 'unchanged' FROM products ANTI JOIN latest USING (product_id)"""

MERGE_REVIEW_FEED = """
SELECT DISTINCT * FROM reviews ANTI JOIN review_feed USING (review_id)
UNION ALL
SELECT review_id, user_id, product_id, rating, helpful_votes, verified FROM review_feed
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY event_time DESC, event_id DESC) = 1
    AND op <> 'delete'"""

_OLD_GRAPH = graph("SELECT DISTINCT * FROM reviews")
_NEW_GRAPH = graph(MERGE_REVIEW_FEED)

REFRESH_PRODUCT_GRAPH = f"""
SELECT src, dst,
    CASE WHEN a.src IS NULL THEN 'added' WHEN b.src IS NULL THEN 'removed' ELSE 'reweighted' END
        AS change,
    round(a.edge_weight, 4) AS old_weight, round(b.edge_weight, 4) AS new_weight
FROM ({_OLD_GRAPH}) a FULL JOIN ({_NEW_GRAPH}) b USING (src, dst)
WHERE change <> 'reweighted' OR old_weight IS DISTINCT FROM new_weight"""

REFRESH_RANKS = f"""
SELECT node, a.rank AS old_rank, b.rank AS new_rank,
    CASE WHEN a.rank IS NULL THEN 'entered' WHEN b.rank IS NULL THEN 'left' ELSE 'stayed' END
        AS status
FROM ({ranks(_OLD_GRAPH)}) a FULL JOIN ({ranks(_NEW_GRAPH)}) b USING (node)"""

REFRESH_RECOMMENDATIONS = f"""
SELECT * EXCLUDE (product_name, category, price) FROM ({lists(REQUESTERS, MERGE_REVIEW_FEED)})"""

_MERGED_USERS = f"""
SELECT user_id, arg_max_null(username, line_id) AS username
FROM (
    SELECT -9223372036854775807 AS line_id, * FROM users
    UNION ALL FROM ({USER_RECORDS}) WHERE username IS NOT NULL AND user_id <> 'user_id')
GROUP BY user_id"""

_LOADED_REVIEWS = f"""
FROM reviews UNION ALL
SELECT * EXCLUDE (line_id) FROM ({REVIEW_RECORDS})
SEMI JOIN (FROM ({LOAD_REVIEW_FILES}) WHERE verdict = 'accepted') USING (line_id)"""

# Each CTE shadows the table of the same name, so nested queries read the updated rows.
REBUILD_FROM_DELIVERIES = f"""
WITH products AS MATERIALIZED (SELECT * EXCLUDE (action) FROM ({MERGE_CATALOG_FILES})),
    users AS MATERIALIZED ({_MERGED_USERS}),
    reviews AS MATERIALIZED ({_LOADED_REVIEWS})
FROM (
    WITH reviews AS MATERIALIZED ({MERGE_REVIEW_FEED})
    SELECT user_id, position, username, listed.* EXCLUDE (user_id, position)
    FROM ({lists("FROM users")}) listed JOIN users USING (user_id))"""

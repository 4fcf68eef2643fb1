"""DuckDB reference queries for the graph jobs."""

from shelfrank.jobs.common_sql import GRAPH, USER_PRODUCT_PAIRS, WEIGHT

INTERACTION_EDGES = f"SELECT user_id, product_id, {WEIGHT} AS weight FROM reviews"

SEEN_PRODUCTS = f"SELECT user_id, product_id FROM ({USER_PRODUCT_PAIRS})"

PRODUCT_GRAPH = GRAPH

CAPPED_PRODUCT_GRAPH = f"""
WITH kept AS (
    FROM ({USER_PRODUCT_PAIRS})
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY round(weight, 2) DESC, product_id) <= 50)
SELECT a.product_id AS src, b.product_id AS dst, count(*) AS user_count,
    sum(a.weight * b.weight) AS edge_weight
FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL"""

OUT_STRENGTH = (
    f"SELECT src, sum(edge_weight) AS total_out_weight FROM ({GRAPH}) GROUP BY src"
)

TRANSITION_EDGES = f"""
SELECT src, dst,
    edge_weight / nullif(round(sum(edge_weight) OVER (PARTITION BY src), 6), 0) AS norm_weight
FROM ({GRAPH})"""

GRAPH_NODES = f"SELECT DISTINCT src AS node FROM ({GRAPH})"

CATEGORY_GRAPH = f"""
SELECT *,
    total_weight / nullif(round(sum(total_weight) OVER (PARTITION BY src_category), 6), 0) AS share
FROM (
    SELECT a.category AS src_category, b.category AS dst_category, count(*) AS edge_count,
        coalesce(sum(edge_weight), 0) AS total_weight
    FROM ({GRAPH}) JOIN products a ON a.product_id = src JOIN products b ON b.product_id = dst
    GROUP BY ALL)"""

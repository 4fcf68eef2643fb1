"""DuckDB reference queries for the ranking jobs."""

from shelfrank.jobs.common_sql import (
    GRAPH,
    USER_PRODUCT_PAIRS,
    RANKS,
    graph,
    position,
    ranks,
    round_significant_sql,
)

PRODUCT_PAGERANK = RANKS

EDGE_LIST_PAGERANK = ranks(
    "FROM product_links WHERE src IS NOT NULL AND dst IS NOT NULL"
)

PAGERANK_DAMPING_SWEEP = " UNION ALL ".join(
    f"SELECT {damping}::DOUBLE AS damping, * FROM ({ranks(GRAPH, damping)})"
    for damping in (0.5, 0.7, 0.85, 0.95)
)

_IS_SEED = (
    f"node IN (SELECT product_id FROM ({USER_PRODUCT_PAIRS}) WHERE user_id = 'U0001')"
)
_SEED_SHARE = f"({_IS_SEED})::INT / nullif(sum(({_IS_SEED})::INT) OVER (), 0)"
PERSONALIZED_PAGERANK = f"""
SELECT {position(round_significant_sql("rank") + " DESC, product_id")}, product_id, rank AS score
FROM ({ranks(GRAPH, restart=_SEED_SHARE)}) JOIN products ON node = product_id
WHERE rank > 1e-12 AND NOT {_IS_SEED} QUALIFY position <= 100"""

_EDGES_WITHIN_CATEGORIES = f"""
SELECT {{'id': src, 'category': a.category}} AS src, {{'id': dst, 'category': a.category}} AS dst,
    edge_weight
FROM ({GRAPH}) g JOIN products a ON a.product_id = g.src
JOIN products b ON b.product_id = g.dst AND a.category = b.category"""
CATEGORY_PAGERANK = f"""
SELECT node.id AS node, node.category AS category, rank
FROM ({ranks(_EDGES_WITHIN_CATEGORIES, restart="1 / count(*) OVER (PARTITION BY node.category)")})"""

_USER_PRODUCT_EDGES = f"""
SELECT unnest([a, b]) AS src, unnest([b, a]) AS dst, weight AS edge_weight
FROM (
    SELECT ['user', user_id] AS a, ['product', product_id] AS b, weight FROM ({USER_PRODUCT_PAIRS}))"""
REVIEWER_INFLUENCE = f"""
SELECT node[1] AS kind, node[2] AS node, rank FROM ({ranks(_USER_PRODUCT_EDGES)})"""

_CLEAN_REVIEWS = """
FROM reviews SEMI JOIN users USING (user_id) SEMI JOIN products USING (product_id)
WHERE rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY review_id) = 1"""
RANKS_AFTER_CLEANING = f"""
SELECT node, raw.rank AS raw_rank, clean.rank AS clean_rank
FROM ({RANKS}) raw LEFT JOIN ({ranks(graph(_CLEAN_REVIEWS))}) clean USING (node)"""

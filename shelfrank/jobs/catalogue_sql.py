"""DuckDB reference queries for the catalogue jobs."""

from shelfrank.jobs.common_sql import RANKS, position, round_significant_sql

LIST_USERS = "SELECT * FROM users"

LIST_PRODUCTS = "SELECT * FROM products"

SEARCH_PRODUCTS = """
SELECT search_id, products.* FROM catalog_searches JOIN products
ON (coalesce(query_text, '') = '' OR contains(lower(product_name), lower(query_text)))
AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, category))"""

SEARCH_RANKED = f"""
SELECT search_id, {position(round_significant_sql("rank") + " DESC NULLS LAST, product_id", "search_id")},
    product_id, rank AS pagerank, count(*) OVER (PARTITION BY search_id) AS match_count
FROM ({SEARCH_PRODUCTS}) LEFT JOIN ({RANKS}) ON node = product_id QUALIFY position <= 10"""

"""DuckDB reference queries for the model lifecycle jobs."""

from shelfrank.jobs.common_sql import RANKS, lists
from shelfrank.jobs.reports_sql import CATEGORY_STATS, GRAPH_STATS, TOP_PRODUCTS

BUILD_MODEL = (
    f"SELECT *, node IN (SELECT product_id FROM products) AS catalogued FROM ({RANKS})"
)

RESUME_MODEL_BUILD = RANKS

RECOMMEND_FROM_FILES = f"""
SELECT * EXCLUDE (user_id)
    REPLACE (nullif(product_name, '') AS product_name, nullif(category, '') AS category)
FROM ({lists("SELECT 'U0001' AS user_id")})"""

RECOMMEND_FROM_MODEL = f"""
FROM ({lists("SELECT unnest(['U0001', 'guest']) AS user_id", length="25")})
WHERE user_id = 'U0001' OR position <= 10"""

REPORTS_FROM_MODEL = f"""
SELECT 'top_products' AS report, * FROM ({TOP_PRODUCTS})
UNION ALL BY NAME SELECT 'category_stats' AS report, * FROM ({CATEGORY_STATS})
UNION ALL BY NAME SELECT 'graph_stats' AS report, 1 AS position, * FROM ({GRAPH_STATS})"""

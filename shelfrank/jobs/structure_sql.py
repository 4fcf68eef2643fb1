"""DuckDB SQL equivalents of the graph structure jobs that do not need to iterate until convergence."""

from shelfrank.jobs.common_sql import GRAPH, USER_PRODUCT_PAIRS
from shelfrank.jobs.similarity_sql import SHARED_USERS

_LABEL_PROPAGATION_CTES = "".join(
    f""",
labels_{i + 1} AS MATERIALIZED (
    SELECT dst AS node, community FROM voters JOIN labels_{i} ON src = node GROUP BY dst, community
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community) = 1)"""
    for i in range(10)
)
PRODUCT_COMMUNITIES = f"""
WITH voters AS MATERIALIZED (
    SELECT DISTINCT src, unnest([src, dst]) AS dst FROM ({SHARED_USERS})
    WHERE shared >= 2 AND shared * 10 >= greatest(src_users, dst_users)),
labels_0 AS (SELECT DISTINCT src AS node, src AS community FROM voters){_LABEL_PROPAGATION_CTES}
SELECT *, count(*) OVER (PARTITION BY community) AS community_size FROM labels_10"""

DEGREE_DISTRIBUTION = f"""
SELECT kind, degree, count(*) AS node_count
FROM (
    SELECT 'products_per_user' AS kind, count(*) AS degree FROM ({USER_PRODUCT_PAIRS}) GROUP BY user_id
    UNION ALL SELECT 'users_per_product', count(*) FROM ({USER_PRODUCT_PAIRS}) GROUP BY product_id
    UNION ALL SELECT 'neighbours_per_product', count(*) FROM ({GRAPH}) GROUP BY src)
GROUP BY ALL"""

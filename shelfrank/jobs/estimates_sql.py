"""DuckDB reference query for the only estimation job with an exact result."""

from shelfrank.jobs.similarity_sql import SHARED_USERS

APPROX_SIMILAR_PRODUCTS = f"""
SELECT src AS product_a, dst AS product_b, shared / (src_users + dst_users - shared) AS jaccard
FROM ({SHARED_USERS}) WHERE src < dst AND least(src_users, dst_users) >= 5 AND jaccard >= 0.5"""

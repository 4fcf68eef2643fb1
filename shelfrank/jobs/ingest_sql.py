"""DuckDB reference queries for the ingest jobs."""

from shelfrank.jobs.common_sql import graph, position, ranks, round_significant_sql


def _parse_csv_sql(table_name: str) -> str:
    return f"""
    SELECT line_id, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM {table_name} WHERE line_no <> 1 AND replace(raw_text, ' ', '') <> ''"""


def _parse_number_sql(index: int, pattern: str, sql_type: str) -> str:
    field = f"fields[{index}]"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS {sql_type}) END"


_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

REVIEW_RECORDS = f"""
SELECT line_id, fields[1] AS review_id, fields[2] AS user_id, fields[3] AS product_id,
    {_parse_number_sql(4, _INTEGER_PATTERN, "INT")} AS rating, {_parse_number_sql(5, _INTEGER_PATTERN, "INT")} AS helpful_votes,
    fields[6] AS verified
FROM ({_parse_csv_sql("review_lines")})"""

PRODUCT_RECORDS = f"""
SELECT line_id, fields[1] AS product_id, fields[2] AS product_name, fields[3] AS category,
    {_parse_number_sql(4, _DECIMAL_PATTERN, "FLOAT")} AS price
FROM ({_parse_csv_sql("product_lines")})"""

USER_RECORDS = f"SELECT line_id, fields[1] AS user_id, fields[2] AS username FROM ({_parse_csv_sql('user_lines')})"

SCAN_REVIEWS = f"SELECT * EXCLUDE (line_id) FROM ({REVIEW_RECORDS})"

SCAN_PRODUCTS = f"SELECT * EXCLUDE (line_id) FROM ({PRODUCT_RECORDS})"

SCAN_USERS = f"SELECT * EXCLUDE (line_id) FROM ({USER_RECORDS})"

LEADERBOARD_FROM_RAW_FILES = f"""
SELECT {position(round_significant_sql("rank") + " DESC, product_id, product_name, category, price")},
    listings.*, round(rank, 6) AS pagerank
FROM ({ranks(graph(SCAN_REVIEWS))}) JOIN ({SCAN_PRODUCTS}) listings ON node = product_id
QUALIFY position <= 20"""

LOAD_REVIEW_FILES = f"""
SELECT line_id, review_id, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN review_id IN (SELECT review_id FROM reviews)
        OR line_id > min(line_id) OVER (PARTITION BY review_id, fault) THEN 'duplicate'
    ELSE 'accepted' END AS verdict
FROM (
    SELECT line_id, review_id, CASE
        WHEN review_id IS NULL OR user_id IS NULL OR product_id IS NULL THEN 'missing_id'
        WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
        WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
        WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END AS fault
    FROM ({REVIEW_RECORDS}))"""

_AUDIT_CHECKS = {
    "null_user": "reviews WHERE user_id IS NULL",
    "null_product": "reviews WHERE product_id IS NULL",
    "unknown_user": "reviews ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL",
    "unknown_product": "reviews ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL",
    "bad_rating": "reviews WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5",
    "bad_votes": "reviews WHERE helpful_votes IS NULL OR helpful_votes < 0",
    "bad_flag": "reviews WHERE verified IS NULL OR verified NOT IN ('True', 'False')",
    "repeated_review_id": "reviews QUALIFY row_number() OVER (PARTITION BY review_id) > 1",
    "repeated_pair": """reviews WHERE user_id IS NOT NULL AND product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, product_id) > 1""",
    "null_category": "products WHERE category IS NULL",
    "bad_price": "products WHERE price IS NULL OR price <= 0",
}
DATASET_AUDIT = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS row_count FROM (FROM {failing_rows})"
    for name, failing_rows in _AUDIT_CHECKS.items()
)

DEDUPE_REVIEWS = """
SELECT * FROM reviews
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY review_id) = 1"""

EXPORT_DATASET = """
SELECT dataset, nullif(review_id, '') AS review_id, nullif(user_id, '') AS user_id,
    nullif(product_id, '') AS product_id, rating, helpful_votes, nullif(verified, '') AS verified,
    nullif(product_name, '') AS product_name, nullif(category, '') AS category, price,
    nullif(username, '') AS username
FROM (
    SELECT 'reviews' AS dataset, * FROM reviews
    UNION ALL BY NAME SELECT 'products' AS dataset, * FROM products
    UNION ALL BY NAME SELECT 'users' AS dataset, * FROM users)"""

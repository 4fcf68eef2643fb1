"""Building blocks for the DuckDB reference queries.

The queries generate every review pair and score every candidate, so they share no optimizations with
the Spark code they validate. Each query builder returns a complete query.
"""

WEIGHT = (
    "rating::DOUBLE + CASE WHEN verified = 'True' THEN 0.5 ELSE 0 END"
    " + coalesce(least(helpful_votes / 50, 0.5), 0.5)"
)
USER_PRODUCT_PAIRS = f"""
    SELECT user_id, product_id, coalesce(sum({WEIGHT}), 0) AS weight FROM reviews
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""
REQUESTERS = "SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL"
ADDED_REVIEWS = "SELECT DISTINCT * FROM review_feed WHERE op = 'add'"


def round_significant_sql(expr: str) -> str:
    return f"printf('%.8e', {expr})::DOUBLE"


def position(order_by: str, group: str = "") -> str:
    partition_clause = f"PARTITION BY {group}" if group else ""
    return (
        f"row_number() OVER ({partition_clause} ORDER BY {order_by})::INT AS position"
    )


def graph(reviews: str = "FROM reviews", weight: str = WEIGHT) -> str:
    return f"""
    WITH weighed AS MATERIALIZED (SELECT user_id, product_id, {weight} AS weight FROM ({reviews}))
    SELECT a.product_id AS src, b.product_id AS dst, sum(a.weight * b.weight) AS edge_weight
    FROM weighed a JOIN weighed b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL"""


def ranks(
    edges: str, damping: float = 0.85, restart: str = "1 / count(*) OVER ()"
) -> str:
    """Build a ten-iteration PageRank query; ``restart`` is the SQL for the restart probability per ``node``."""
    iteration_ctes = "".join(
        f""",
    ranks_{i + 1} AS MATERIALIZED (
        SELECT node, (1 - {damping}) * restart + {damping} * coalesce(inflow, 0) AS rank
        FROM starts LEFT JOIN (
            SELECT dst AS node, sum(rank * chance) AS inflow
            FROM moves JOIN ranks_{i} ON src = node GROUP BY dst) USING (node))"""
        for i in range(10)
    )
    return f"""
    WITH arcs AS MATERIALIZED ({edges}),
    moves AS MATERIALIZED (
        SELECT src, dst, edge_weight / total AS chance
        FROM (SELECT *, sum(edge_weight) OVER (PARTITION BY src) AS total FROM arcs)
        WHERE abs(total) > 1e-9),
    starts AS MATERIALIZED (
        SELECT node, {restart} AS restart
        FROM (SELECT src AS node FROM arcs UNION SELECT dst FROM arcs)),
    ranks_0 AS (SELECT node, restart AS rank FROM starts){iteration_ctes}
    FROM ranks_10"""


GRAPH = graph()
RANKS = ranks(GRAPH)


def product_ranking_sql(product_ranks: str = RANKS) -> str:
    return f"""
    SELECT {position(round_significant_sql("rank") + " DESC, product_id")}, products.*, rank
    FROM ({product_ranks}) JOIN products ON node = product_id"""


def candidates_sql(
    users: str, history: str = "FROM reviews", edges: str = GRAPH
) -> str:
    """Build a query for each user's unseen neighbouring products in the catalogue, with unrounded scores."""
    return f"""
    WITH seen AS MATERIALIZED (
        SELECT DISTINCT user_id, product_id FROM ({history}) SEMI JOIN ({users}) USING (user_id)),
    pulled AS (
        SELECT user_id, dst AS product_id, sum(edge_weight) AS co_score
        FROM seen JOIN ({edges}) ON src = product_id GROUP BY user_id, dst)
    SELECT user_id, products.*, co_score, rank AS pagerank, co_score * rank AS final_score
    FROM pulled ANTI JOIN seen USING (user_id, product_id)
    JOIN products USING (product_id) JOIN ({ranks(edges)}) ON node = product_id"""


def rank_by_score_sql(
    candidates: str, score_col: str = "final_score", group: str = "user_id"
) -> str:
    order_by = f"{round_significant_sql(score_col)} DESC NULLS LAST, product_id"
    return f"SELECT {position(order_by, group)}, * FROM ({candidates})"


def warm_recommendations_sql(
    users: str, history: str = "FROM reviews", length: str = "10"
) -> str:
    return f"""
    SELECT user_id, position, product_id, product_name, category, price,
        round(co_score, 4) AS co_score, round(pagerank, 6) AS pagerank,
        round(final_score, 4) AS final_score
    FROM ({rank_by_score_sql(candidates_sql(users, history))}) WHERE position <= {length}"""


def cold_start_recommendations_sql(
    users: str, history: str = "FROM reviews", length: str = "10"
) -> str:
    return f"""
    SELECT user_id, position, product_id, product_name, category, price, 0::DOUBLE AS co_score,
        round(rank, 6) AS pagerank, round(rank, 6) AS final_score
    FROM ({users}) ANTI JOIN ({history}) USING (user_id)
    JOIN ({product_ranking_sql()}) ON position <= {length}"""


def lists(users: str, history: str = "FROM reviews", length: str = "10") -> str:
    return f"{warm_recommendations_sql(users, history, length)} UNION ALL {cold_start_recommendations_sql(users, history, length)}"

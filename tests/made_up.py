"""Synthetic input tables for the tests. All names, reviews and malformed lines are fictitious."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import schemas

START = datetime(2025, 3, 3, tzinfo=UTC)

_SCHEMAS = {
    "reviews": schemas.REVIEWS_SCHEMA,
    "products": schemas.PRODUCTS_SCHEMA,
    "users": schemas.USERS_SCHEMA,
    "review_lines": schemas.RAW_LINES_SCHEMA,
    "product_lines": schemas.RAW_LINES_SCHEMA,
    "user_lines": schemas.RAW_LINES_SCHEMA,
    "review_feed": schemas.REVIEW_FEED_SCHEMA,
    "rec_requests": schemas.REQUESTS_SCHEMA,
    "product_links": schemas.PRODUCT_LINKS_SCHEMA,
    "catalog_searches": schemas.SEARCHES_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
_EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'say "when", twice',
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn\r\nand both",
    "GRÜNE Lampe 小型 🌿",
    "100%_.*",
    "#first\ttab",
    '"',
    "long " * 900 + "needle",
]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_shop(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_reviews(*ratings: tuple) -> list[tuple]:
    """Build unverified, zero-vote reviews with sequential IDs from (user, product, rating) tuples."""
    return [(f"R{n:04d}", *rating, 0, "False") for n, rating in enumerate(ratings, 1)]


def make_event(
    event_id: int, op: str, review: Sequence, event_hour: float, arrival_hour: float
) -> tuple:
    return (
        event_id,
        op,
        *review,
        START + timedelta(hours=event_hour),
        START + timedelta(hours=arrival_hour),
    )


def make_raw_lines(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    lines = [
        (name, n, text)
        for name, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]
    return [(5_000_000_000 + index, *line) for index, line in enumerate(lines)]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate a small dataset covering edge cases such as nulls, duplicates, skew and malformed lines."""
    rng = random.Random(seed)
    users = [f"U{n:04d}" for n in range(1, 61)]
    products = [f"P{n}" for n in range(1, 201)]
    reviews = _make_edge_case_reviews(rng, users, products)
    catalogue_ids = sorted(
        {r[2] for r in reviews if r[2]} - {"P2", "P17", "chain-20"}
    ) + ["unreviewed"]
    categories = ["Garden"] * 6 + ["garden", "Garden ", "Arts, Crafts", "Café", None]
    names = _EDGE_CASE_TEXTS + ["Lamp", "Desk lamp", "Clamp"] * 4
    search_terms = [
        None,
        "",
        "l",
        "LAMP",
        " lamp",
        "grüne",
        "🌿",
        ".*",
        "%",
        "o\nl",
        "needle",
    ]
    category_filters = [
        None,
        [],
        [None],
        ["Garden", "Garden", None],
        ["garden", "Café"],
    ]
    request_users = [
        *users[:12],
        *["U0001"] * 6,
        "walker-3",
        "islander",
        "lost",
        "new",
        "u0001",
        None,
    ]
    return {
        "reviews": reviews,
        "products": [
            (
                p,
                rng.choice(names),
                rng.choice(categories),
                rng.choice([None, 0, -1, 19.99, 1e10]),
            )
            for p in catalogue_ids
        ],
        "users": [
            (u, rng.choice(names))
            for u in [*users[:55], "lost", "loner", "new", "walker-3"]
        ],
        "review_feed": _make_edge_case_feed(rng, reviews, users, products),
        "rec_requests": [
            (
                n,
                user,
                rng.choice([None, 0, -1, 3, 40, 2**31 - 1]),
                START + timedelta(hours=n),
            )
            for n, user in enumerate(request_users * 2)
        ],
        "product_links": [
            *[
                (
                    rng.choice([None, "P1", *products[:20]]),
                    rng.choice([None, *products[:25]]),
                    w,
                )
                for w in [None, 0.0, 0.25, 1.5, 7.0] * 12
            ],
            *[("P1", p, 1.0) for p in products[:40]],
            *[(p, "P1", 2.0) for p in products[10:50]],
            *[("even", "P1", 2.5), ("even", "P2", -2.5), ("P3", "P4", -0.125)],
        ],
        "catalog_searches": [
            (n, *search)
            for n, search in enumerate(
                itertools.product(search_terms, category_filters)
            )
        ],
        **_make_edge_case_raw_lines(reviews, catalogue_ids),
    }


def _make_edge_case_reviews(
    rng: random.Random, users: list[str], products: list[str]
) -> list[tuple]:
    def make_review(user: str | None, product: str | None) -> tuple:
        rating = rng.choice([None, 0, 1, 2, 3, 4, 4, 5, 5, 10])
        votes = rng.choice([None, 0, 0, 0, 7, 25, 900, -3, -400])
        return (
            user,
            product,
            rating,
            votes,
            rng.choice(["True", "False", "true", " True", "", None]),
        )

    rows = [
        make_review(u, p)
        for u in users
        for p in rng.choices(products[1:30], k=rng.randint(1, 8))
    ]
    rows += [make_review(user, "P1") for user in users[:45]]
    rows += [make_review("U0002", product) for product in products[20:]]
    rows += [
        make_review(user, product) for user in users[2:4] for product in products[15:45]
    ]
    rows += [
        make_review(None, "P3"),
        make_review(None, "P4"),
        make_review("U0001", None),
        make_review("lost", None),
    ]
    fixed_ratings = [
        *[
            (f"walker-{n}", f"chain-{n + step:02d}", 3)
            for n in range(24)
            for step in (0, 1)
        ],
        *[(f"twin-{n}", product, 4) for n in range(6) for product in ("left", "right")],
        *[("islander", "isle", 2), ("islet", "isle", 2), ("islet", "unrated", None)],
        *[("even", "pivot", 2), ("even", "plus", 3), ("even", "minus", -3)],
        *[("walker-0", "P5", 5), ("loner", "alone", 5), ("loner", "alone", 1)],
        *[("P1", "U0002", 4), ("P1", "P1", 4)],
    ]
    rows += [(*row, 0, "False") for row in fixed_ratings]
    rng.shuffle(rows)
    reviews = [(f"R{n}", *row) for n, row in enumerate(rows)]
    return reviews + reviews[:10] + [reviews[11]] * 40


def _make_edge_case_feed(
    rng: random.Random, reviews: list[tuple], users: list[str], products: list[str]
) -> list[tuple]:
    events = []
    for n in range(150):
        op = rng.choice(["add", "add", "add", "edit", "delete", "DELETE"])
        review_id = rng.choice([f"N{rng.randrange(40)}", rng.choice(reviews)[0]])
        values = (
            rng.choice([None, "new", *["U0001"] * 5, *users[:12]]),
            rng.choice([None, "fresh", *products[:12]]),
            rng.choice([None, 0, 2, 5]),
            rng.choice([None, 3, -9]),
            "True",
        )
        review = (review_id, *((None,) * 5 if op == "delete" else values))
        events.append(
            make_event(n, op, review, 6 * rng.randrange(14), rng.randrange(200))
        )
    deleted_ids = [r[0] for r in reviews if r[1] in ("islander", "walker-3", "U0005")]
    events += [
        make_event(200 + n, "delete", (r, *(None,) * 5), 99, 99)
        for n, r in enumerate(deleted_ids)
    ]
    return events + events[::7]


def _make_edge_case_raw_lines(
    reviews: list[tuple], catalogue_ids: list[str]
) -> dict[str, list[tuple]]:
    valid_lines = [
        f"L{n},{r[1]},{r[2]},{n % 5 + 1},{n},True" for n, r in enumerate(reviews[:120])
    ]
    numbers = ["4.5", " 4", "4 ", "3000000000", "٤", '"3"', "-0"]
    prices = ["$1", "1e2", ".5", "7.", "2f", "0x1p3", '"1,5"', "-0"]
    malformed_lines = [
        "",
        "   ",
        "\t",
        ",,,,,",
        "a;b;c",
        "#only",
        '"",""',
        "x," * 30_000,
    ]
    return {
        "review_lines": make_raw_lines(
            {
                "a.csv": [
                    "VERIFIED,rating",
                    *valid_lines[:60],
                    "VERIFIED,rating",
                    *malformed_lines,
                    *valid_lines[:5],
                ],
                "_b/c=d.csv": [
                    "",
                    *valid_lines[60:],
                    "R1,U0001,P1,5,0,True",
                    "X,U0001,P1,9",
                    "X,U0001,P1,+4",
                ],
                "e.csv": [
                    "L0,U0001,P1,5,0,True",
                    *[f"M,U0003,P3,{n},{n},yes,more" for n in numbers],
                ],
                "header only.csv": ["review_id"],
            }
        ),
        "product_lines": make_raw_lines(
            {
                "a.csv": [
                    "price,name",
                    *[f"{p},Lamp,Garden,19.99" for p in catalogue_ids],
                    *malformed_lines,
                ],
                "b.csv": [
                    "product_id",
                    *[
                        f'P{n},"a ""b"", c\\",,{price}'
                        for n, price in enumerate(prices)
                    ],
                    "brand new,Kite,Toys,3",
                ],
            }
        ),
        "user_lines": make_raw_lines(
            {
                "a.csv": [
                    "user_id",
                    "U1, Grün 🌿 ",
                    "U1,\\N",
                    "U2,null",
                    *malformed_lines,
                ]
            }
        ),
    }

"""Tests for sweep-based URL rule matching against a brute-force reference. All hosts are synthetic."""

from __future__ import annotations

import random

from shelfrank.llm.url_rules import apply_url_rules
from tests.llm.made_up import table

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id long, url string"


def test_matches_nested_rules_across_many_partitions(scattered):
    rng = random.Random(9)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "aa", "b", "é"], k=rng.randint(1, max_labels))
        )
        return host, rng.choice(["", *["/"] * 9]) and "/" + "".join(
            rng.choices("a/🌿", k=rng.randrange(max_path_length))
        )

    rules = {
        generate_host_and_path(3, 5): rng.choice(["allow", "block"]) for _ in range(150)
    }
    url_parts = [generate_host_and_path(4, 7) for _ in range(500)] + [
        ("b.a", "/a/a")
    ] * 400

    def reference_match(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            host,
            path,
            longest_match and "".join(longest_match),
            rules.get(longest_match, "unsure"),
        )

    pages_df = table(
        scattered,
        [
            (page_id, f"http://{host}{path}?q")
            for page_id, (host, path) in enumerate(url_parts)
        ],
        PAGES_SCHEMA,
    )
    result_df = apply_url_rules(
        pages_df,
        table(
            scattered,
            [(verdict, *rule) for rule, verdict in rules.items()],
            RULES_SCHEMA,
        ),
        "unsure",
    )
    assert sorted(result_df.collect()) == [
        (page_id, *reference_match(*parts)) for page_id, parts in enumerate(url_parts)
    ]


def test_handles_edge_case_urls_and_rules(spark):
    rules = [("allow", "COM", "/"), ("block", "com", "/"), ("allow", "org", None)]
    rules += [(None, "net", "/"), ("block", None, "")]
    expected = {
        None: ("", "", None, "allow"),
        "a.com/x": ("", "", None, "allow"),
        "HTTP://ÄB.Com/X#y://z.org/": ("Äb.com", "/X", "com/", "block"),
        "http://a.com?/x": ("a.com", "", None, "allow"),
        "http://a.com:80/": ("a.com:80", "/", None, "allow"),
        "http://telecom/": ("telecom", "/", None, "allow"),
        "://org": ("org", "", "org", "allow"),
        "http://a.net/" + "x" * 200_000: ("a.net", "/" + "x" * 200_000, None, "allow"),
    }
    pages_df = table(
        spark,
        [*enumerate(expected), (1, "a.com/x"), (None, "http://a.com/")],
        PAGES_SCHEMA,
    )
    pages_df, rules = pages_df.selectExpr(
        "*", "1 AS host", "2 AS key", "3 AS verdict"
    ), table(spark, rules, RULES_SCHEMA)
    assert [
        row[1:] for row in sorted(apply_url_rules(pages_df, rules).collect())
    ] == list(expected.values())
    assert apply_url_rules(pages_df.limit(0), rules).isEmpty()
    assert {row[3:] for row in apply_url_rules(pages_df, rules.limit(0)).collect()} == {
        (None, "allow")
    }

"""Tests for main text extraction. All sites and pages are synthetic."""

from __future__ import annotations

from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm.page_differencing import find_lcs_positions, main_texts
from shelfrank.llm.page_lines import Role, extract_page_lines
from tests.llm.made_up import table

PAGES_SCHEMA = "page_id long, url string, html string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def wrap_in_divs(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


@given(SEQUENCES, SEQUENCES)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = sorted(set(find_lcs_positions(np.array(left), np.array(right))))
    remaining = iter(right)
    assert len(positions) == lcs_length(0, 0) and all(
        left[position] in remaining for position in positions
    )


def test_fully_aligns_long_sequences_with_repeated_values():
    rng = np.random.default_rng(2)
    sequence = rng.integers(10, size=30_000)
    subsequence = sequence[rng.random(len(sequence)) < 0.8]
    assert (
        sequence[sorted(find_lcs_positions(sequence, subsequence))].tolist()
        == subsequence.tolist()
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<title>t</title><p>a<b>b</b>\n c&nbsp;&amp;&#x41;<br>d &lt;p&gt; 1 < 2",
            ["ab c &A", "d <p> 1 < 2"],
        ),
        (
            '<script>var t="</p>";</script><STYLE>p{}</STYLE ><!-- <p>x --><p title="a>b">kept',
            ["kept"],
        ),
        (
            '<p class="ad">buy<p>text<div id="cookie-notice"><div>ok</div>more</div>end',
            ["text", "end"],
        ),
        (
            "outside<article><header><h1>Title</h1></header>body<footer>tags</footer></article>",
            ["Title", "body"],
        ),
        (
            '<article>post<section class="comments"><article>reply</article></section></article>',
            ["post"],
        ),
        (
            '<form><div class="has-sidebar"><nav>menu</nav><main>all in a form</main></div></form>',
            ["all in a form"],
        ),
        (
            '<ul><li><a href="/">Home</a><li><a href="/b">Blog</a></ul><p><a>Link</a> in text',
            ["Link in text"],
        ),
        (
            '<p>shown <span hidden>not</span><span class="ad">nor</span> here</p><footer>only</footer>',
            ["shown here"],
        ),
        (
            "<p>&#"
            + "0" * 9000
            + "65;&#"
            + "9" * 9000
            + ";</p></b></div><script>unclosed",
            ["A\ufffd"],
        ),
    ],
    ids=range(9),
)
def test_extracts_non_boilerplate_lines(page, expected):
    assert [
        text for text, role in extract_page_lines(page) if role != Role.FURNITURE
    ] == expected


def test_malformed_html_does_not_take_quadratic_time():
    for fragment in ("<b>x", "</i>", "<", "<a href='", "<!--", "<script>", "<p a=b "):
        assert len(extract_page_lines(fragment * 60_000)) <= 1


def test_detects_templates_without_semantic_markup(scattered):
    rows, expected = [], {}
    for page_id in range(300):
        section = ["news", "shop", "wiki"][page_id % 3]
        # One story quotes a template line; only an order-aware alignment can distinguish it from the template.
        story = [
            f"Story {page_id}",
            *[f"Welcome to {section}"] * (page_id == 150),
            f"End of story {page_id}",
        ]
        page = wrap_in_divs(
            "Big site",
            f"Welcome to {section}",
            f"Index of {section}",
            *story,
            "Imprint",
        )
        rows.append((page_id, f"https://Big.example/{section}/{page_id}?page=1", page))
        expected[page_id] = (" ".join(story), 4, 0)
    rows.append((300, "https://big.example/news/0?page=2", rows[0][2]))
    rows += [
        (301, "https://alone.example/", wrap_in_divs("Imprint")),
        (302, None, "<p>a"),
        (303, None, "<p>a<p>b"),
    ]
    expected |= {
        300: expected[0],
        301: ("Imprint", 0, 0),
        302: ("a", 0, 0),
        303: ("a b", 0, 0),
    }
    assert {
        row[0]: row[2:]
        for row in main_texts(table(scattered, rows, PAGES_SCHEMA)).collect()
    } == expected


def test_markup_preserves_shared_content_and_flags_dynamic_boilerplate(spark):
    page_template = "<nav>Menu</nav><aside>Advert {0}</aside><article><p>Quote<p>Own {0}</p><div>Read on</div></article>"
    rows = [
        (page_id, f"http://a.example/{page_id}", page_template.format(page_id))
        for page_id in range(3)
    ]
    pages_df = table(
        spark,
        [
            *rows,
            rows[0],
            (None, "http://a.example/0", "<p>x"),
            (9, "http://b.example/", None),
        ],
        PAGES_SCHEMA,
    )
    pages_df = pages_df.selectExpr("*", "1 AS text", "2 AS shared", "3 AS host")
    actual = sorted(row[2:] for row in main_texts(pages_df).collect())
    assert actual == [
        ("", 0, 0),
        *((f"Quote Own {page_id}", 2, 1) for page_id in range(3)),
    ]
    assert (
        main_texts(pages_df, trust_markup=False).where("page_id = 1").first().text
        == "Advert 1 Own 1"
    )
    assert main_texts(pages_df.limit(0)).isEmpty()


def test_removes_template_regardless_of_duplicate_page_count(scattered):
    rows = [
        (n, f"http://a.example/{n}", wrap_in_divs("Menu", f"Story {n}", "Imprint"))
        for n in range(3)
    ]
    expected = {n: (f"Story {n}", 2, 0) for n in range(3)}
    for n in range(10, 160):
        adverts = f"<aside>Advert {n}</aside>" * (n // 50)
        rows.append((n, f"http://a.example/1?utm={n}", adverts + rows[1][2]))
        expected[n] = ("Story 1", 2, n // 50)
    actual = {
        row[0]: row[2:]
        for row in main_texts(table(scattered, rows, PAGES_SCHEMA)).collect()
    }
    assert len(actual.items() & expected.items()) == len(expected) == len(actual)


def test_template_search_skips_all_superset_pages(spark):
    rows = [(0, "http://a.example/post", wrap_in_divs("Menu", "Post", "Imprint"))]
    rows += [
        (
            n,
            f"{rows[0][1]}?reply={n}",
            wrap_in_divs("Menu", "Post", f"Reply {n}", "Imprint"),
        )
        for n in range(1, 150)
    ]
    rows += [(150, "http://a.example/story", wrap_in_divs("Menu", "Story", "Imprint"))]
    rows += [(151, "http://a.example/void", wrap_in_divs("Menu", "Imprint"))]
    actual = {
        row.page_id: row.text
        for row in main_texts(table(spark, rows, PAGES_SCHEMA)).collect()
    }
    assert (actual[0], actual[150], actual[151]) == ("Post", "Story", "Menu Imprint")

"""Tests for sanitising direct identifiers and quasi-identifiers. All people, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.identifiers import find_mentions
from shelfrank.llm.sanitisation import (
    SanitisationPolicy,
    sanitise,
    find_sensitive_spans,
)
from tests.llm.made_up import documents, generate_text, table

FRAGMENTS = [
    *"@.+- (a)_é",
    "1",
    "25",
    "0256",
    "007",
    "x.y",
    "1.2.3",
    "4111 1111",
    "555-0100",
    "+1 ",
]


def digits(text: str) -> list[int]:
    return [int(char) for char in text if char in "0123456789"]


def is_card(text: str) -> bool:
    odd_position_digits = digits(text)[::-2]
    even_position_digits = digits(text)[-2::-2]
    return (
        14 <= len(digits(text)) <= 19
        and (
            sum(odd_position_digits)
            + sum(sum(divmod(2 * d, 10)) for d in even_position_digits)
        )
        % 10
        == 0
    )


IDENTIFIER_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def reference_identifiers(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in IDENTIFIER_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert [mention[:3] for mention in find_mentions(text)] == reference_identifiers(
        text
    )


def test_long_character_runs_do_not_take_quadratic_time():
    text = (
        "a" * 500_000
        + " @ "
        + "7" * 500_000
        + ".1.1.1 "
        + "0" * 9000
        + ".1.1.1 a@b.c+d@e.f"
    )
    assert [mention.kind for mention in find_mentions(text)] == ["email", "email", "ip"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    texts = {
        doc_id: generate_text(rng, 30, vocabulary=40) for doc_id in range(100, 300)
    }
    for doc_id in range(6):
        texts[doc_id] = (
            f"{generate_text(rng, 5, 40)} Quillfeather, Mossgate: qf@example.org {generate_text(rng, 5, 40)}"
        )
    duplicates = dict.fromkeys(range(10, 45), "bystander wrote to once@example.org")
    overlapping_spans_text = "é +41 111 111 111 114 has Gout"
    return (
        texts
        | duplicates
        | {7: "🌿 a walk in MOSSGATE", 8: overlapping_spans_text, 9: None}
    )


def test_generalises_or_removes_terms_by_disclosure_risk(scattered, texts):
    assert 0.95 < 1 + math.log(6 / 7) / math.log(len(texts) / 6) < 1
    docs_df = documents(scattered, texts)
    taxonomy_df = table(
        scattered,
        [("Mossgate", "town"), ("mossgate", "quillfeather")],
        "word string, broader string",
    )
    spans_df = find_sensitive_spans(
        docs_df, SanitisationPolicy(protected=["gout"]), taxonomy_df
    ).checkpoint()
    spans_by_doc = dict(spans_df.collect())
    sanitised = dict(sanitise(docs_df, spans_df).collect())

    assert spans_by_doc[7] == [(12, "term", 20, "town")]
    assert [span[:3] for span in spans_by_doc[8]] == [
        (2, "phone", 21),
        (3, "card", 21),
        (26, "protected", 30),
    ]
    assert sanitised[8] == "é [PHONE] has [PROTECTED]"
    assert sanitised[0] == texts[0].replace(
        "Quillfeather, Mossgate: qf@example.org", ", town: [EMAIL]"
    )
    assert sanitised[10] == "bystander wrote to [EMAIL]"
    assert all(
        sanitised[doc_id] == texts[doc_id] and spans_by_doc[doc_id] == []
        for doc_id in [9, *range(100, 300)]
    )


def test_keeps_terms_below_disclosure_threshold(spark, texts):
    spans_by_doc = dict(
        find_sensitive_spans(
            documents(spark, texts), SanitisationPolicy(generalise_from=0.99)
        ).collect()
    )
    assert spans_by_doc[7] == [] and [span.kind for span in spans_by_doc[0]] == [
        "term",
        "email",
    ]


def test_detects_terms_regardless_of_distance_from_entity(scattered):
    rng = random.Random(5)
    texts = {
        doc_id: generate_text(rng, 30, vocabulary=40) for doc_id in range(100, 300)
    }
    signature = generate_text(rng, 25, 40)
    notice = generate_text(rng, 200, 40)
    # Synthetic messages: the first name is never near its email address, the second is near it in half
    # of its messages, and the third appears only in duplicated text.
    for n in range(6):
        texts[n] = (
            f"Quillfeather {generate_text(rng, 90, 40)} {signature} qf@example.org"
        )
        texts[10 + n] = (
            f"{generate_text(rng, 9, 40)} Mossgate {generate_text(rng, 3 if n < 3 else 90, 40)} mg@example.org"
        )
        texts[20 + n] = f"{n} bystander {notice} once@example.org"
    rows = find_sensitive_spans(documents(scattered, texts)).collect()
    terms = {
        (n, texts[n][s.start : s.end], s.replacement)
        for n, spans in rows
        for s in spans
        if s.kind == "term"
    }
    assert terms == {
        (n + first_id, name, "")
        for n in range(6)
        for first_id, name in [(0, "Quillfeather"), (10, "Mossgate")]
    }

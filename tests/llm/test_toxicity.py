"""Tests for maximal scoring segments against a brute-force reference, and for the toxicity model on held-out texts."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm.segments import ExtremeValueDistribution, find_maximal_segments
from shelfrank.llm.toxicity import (
    filter_non_toxic_documents,
    fit_model,
    score_documents,
)
from tests.llm.made_up import (
    INSULTS,
    documents,
    replace_random_words,
    generate_text,
    table,
)


def reference_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    """Find the highest-scoring segment (the shortest on ties), then recurse on both sides of it."""
    candidates = [
        (sum(scores[i : j + 1]), i - j, i, j)
        for i in range(start, stop)
        for j in range(i, stop)
    ]
    score, _, first, last = max(candidates, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *reference_segments(scores, start, first),
        (first, last, score),
        *reference_segments(scores, last + 1, stop),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 3, 4]), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    actual = find_maximal_segments(
        positions, [scores[position] for position in positions], -2
    )
    assert actual == reference_segments(scores, 0, len(scores))


def test_p_values_are_calibrated_on_random_segments():
    rng = random.Random(5)
    hits_per_text = [
        sorted(rng.sample(range(2000), rng.binomialvariate(2000, 0.002)))
        for _ in range(3000)
    ]
    segments_per_text = [
        find_maximal_segments(hits, [2 + rng.expovariate(0.8) for _ in hits], -3.0)
        for hits in hits_per_text
    ]
    scores = [segment.score for segments in segments_per_text for segment in segments]
    distribution = ExtremeValueDistribution.fit(
        2000 * len(hits_per_text), len(scores), sum(scores), lowest=2.0
    )
    false_positives = sum(
        any(distribution.p_value(segment.score, 2000) <= 0.05 for segment in segments)
        for segments in segments_per_text
    )
    assert false_positives / len(hits_per_text) == pytest.approx(0.05, abs=0.015)
    assert (
        distribution.evidence([9, 9], 2000)
        > distribution.evidence([9], 2000)
        > distribution.evidence([9], 20_000)
    )


@pytest.fixture(scope="module")
def model(scattered):
    rng = random.Random(1)
    texts = {doc_id: generate_text(rng, 60, 300) for doc_id in range(600)}
    toxic_texts = {
        doc_id: replace_random_words(rng, texts[doc_id], 3, INSULTS)
        for doc_id in range(80)
    }
    toxic_texts |= dict.fromkeys(range(1000, 1300), "teapot blockhead saucer lummox")
    labels = [
        (doc_id, int(doc_id in toxic_texts)) for doc_id in texts | toxic_texts
    ] + [(None, 1), (99, None), (98, 7), (-1, 1)]
    return fit_model(
        documents(scattered, texts | toxic_texts),
        table(scattered, labels, "doc_id long, toxic int"),
    )


def test_classifies_held_out_texts_correctly(spark, model):
    rng = random.Random(2)
    clean_texts = {
        doc_id: generate_text(rng, rng.choice([1, 40, 3000]), 300)
        for doc_id in range(60)
    }
    toxic_texts = {
        doc_id: replace_random_words(rng, generate_text(rng, 50, 300), 2, INSULTS)
        for doc_id in range(60, 120)
    }
    clean_texts |= {200: None, 201: "", 202: "teapot saucer teapot saucer"}
    assert (
        dict(
            filter_non_toxic_documents(
                documents(spark, clean_texts | toxic_texts), model
            ).collect()
        )
        == clean_texts
    )


def test_locates_each_toxic_passage_in_long_text(spark, model):
    filler = generate_text(random.Random(3), 30_000, 300)
    passages = ["Blockhead, w1 LUMMOX", "nincompoop” é “dunderhead"]
    text = f"🌿 {filler} {passages[0]} {filler} {passages[1]}."
    (row,) = score_documents(documents(spark, {1: text}), model).collect()
    assert row.score > 0.9
    assert [text[passage.start : passage.end] for passage in row.passages] == passages

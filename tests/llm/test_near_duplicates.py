"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from shelfrank.llm import near_duplicates
from shelfrank.llm.arrays import mix64
from shelfrank.llm.components import connected_components
from shelfrank.llm.corpus import ExactDuplicates, read_table, texts_of
from shelfrank.llm.weighted_minhash import (
    SimilarityConfig,
    draw_consistent_samples,
    compute_sketches,
)
from tests.llm.made_up import documents, replace_random_words, generate_text, table


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[src], components[src]))
    return {node: min(component) for node, component in components.items()}


def reference_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    def count_shingles(tokens: list[str]) -> Counter:
        return Counter(
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        )

    texts = {doc_id: text or "" for doc_id, text in texts.items()}
    shingle_counts = {
        text: count_shingles(text.lower().replace("!", " ").split())
        for text in texts.values()
    }
    doc_frequencies = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 - 0.5 * math.log(count, len(shingle_counts) + 1)
        for shingle, count in doc_frequencies.items()
    }
    vectors = {
        text: Counter(
            {
                shingle: (1 + math.log(count)) * idf[shingle]
                for shingle, count in counts.items()
            }
        )
        for text, counts in shingle_counts.items()
    }

    def are_similar(left: str, right: str) -> bool:
        intersection = (vectors[left] & vectors[right]).total()
        return (
            left == right
            or intersection > 0
            and intersection >= 0.8 * (vectors[left] | vectors[right]).total()
        )

    pairs = itertools.combinations(texts, 2)
    return reference_components(
        texts, (pair for pair in pairs if are_similar(*map(texts.get, pair)))
    )


@pytest.mark.parametrize("scale", [1.0, 0.5, 0.1])
def test_minhash_collision_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    shingles = mix64(np.arange(300, dtype=np.uint64))
    weights_a = rng.uniform(0.1, 9, 300)
    weights_b = weights_a * scale * rng.uniform(0.7, 1.3, 300)
    expected = np.minimum(weights_a, weights_b)[20:].sum() / (
        np.maximum(weights_a, weights_b)[20:].sum() + weights_a[:20].sum()
    )
    collisions = draw_consistent_samples(
        shingles, weights_a, 4001
    ) == draw_consistent_samples(shingles[20:], weights_b[20:], 4001)
    assert collisions.mean() == pytest.approx(expected, abs=0.025)


def test_clusters_match_all_pairs_reference(scattered, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_TEXTS", 8)
    rng = random.Random(4)
    texts = [generate_text(rng, 200) for _ in range(30)]
    texts += [
        replace_random_words(rng, text, rng.randrange(9))
        for text in texts[:20]
        for _ in range(2)
    ]
    texts += [
        replace_random_words(rng, texts[20], rng.randrange(7)) for _ in range(60)
    ] + [texts[21]] * 60
    # Near-duplicate pairs in which neither text is similar to the centre of their buckets.
    outliers = [replace_random_words(rng, texts[20], 5) for _ in range(8)]
    texts += outliers + [replace_random_words(rng, text, 1) for text in outliers]
    for _ in range(15):
        texts.append(replace_random_words(rng, texts[-1], 3))
    texts += [
        None,
        "",
        "!",
        "!!",
        "two words",
        "Two words!",
        "words two",
        "ha " * 900,
        "ha " * 700,
        "ha " * 9,
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    expected = reference_clusters(texts)
    assert 50 < len(set(expected.values())) < 100
    assert (
        dict(
            near_duplicates.find_duplicate_clusters(
                documents(scattered, texts)
            ).collect()
        )
        == expected
    )


def test_clusters_similar_star_members_that_do_not_match_centre(spark, monkeypatch):
    def build_single_star(sketches_df):
        return sketches_df.selectExpr(
            "doc_id",
            "weight",
            "shared_weight",
            "octet_length(vector) AS size",
            "0L AS centre",
        )

    monkeypatch.setattr(near_duplicates, "_stars", build_single_star)
    rng = random.Random(5)
    originals = [generate_text(rng, 200) for _ in range(4)]
    texts = dict(
        enumerate(replace_random_words(rng, text, 1) for text in originals * 3)
    )
    clusters = dict(
        near_duplicates.find_duplicate_clusters(documents(spark, texts)).collect()
    )
    assert clusters == {doc_id: doc_id % 4 for doc_id in texts}


def test_connected_components_on_long_chain_and_star(spark):
    chain = random.Random(6).sample(range(400), 400)
    edges = [
        *itertools.pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table(spark, edges, "doc_id long, class_id long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_counting_and_sketching_reuse_one_text_shuffle(spark, small_shop, capsys):
    sketches_df = compute_sketches(
        ExactDuplicates.of(texts_of(read_table(spark, small_shop, "documents"))),
        SimilarityConfig(),
    )
    sketches_df.collect()
    sketches_df.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert (
        plan.count("ReusedExchange") == plan.count("FileScan") == 1
        and plan.count("- Exchange") == 3
    )


def test_duplicates_above_broadcast_threshold_add_no_shuffle(
    scattered, small_shop, capsys
):
    sketches_df = compute_sketches(
        ExactDuplicates.of(texts_of(read_table(scattered, small_shop, "documents"))),
        SimilarityConfig(),
    )
    sketches_df.collect()
    sketches_df.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert (
        plan.count("ReusedExchange") == plan.count("FileScan") == 1
        and plan.count("- Exchange") == 3
    )


def test_handles_blocks_with_only_exact_duplicates(scattered):
    texts = dict.fromkeys(range(40), "one text over and over again")
    assert dict(
        near_duplicates.find_duplicate_clusters(documents(scattered, texts)).collect()
    ) == dict.fromkeys(texts, 0)

"""Tests for source mixing: target sizes against an iterative water-filling reference, and document resampling."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfrank.llm import mixing
from tests.llm.made_up import table


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    capped, caps = {}, {source: max_repeats * size for source, size in sizes.items()}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        targets = {
            source: scale * weight for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: caps[source] for source in targets if targets[source] > caps[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.mark.parametrize(
    ("session", "budget"), [("scattered", 1.5), ("spark", 0.2), ("spark", 9.0)]
)
def test_targets_match_reference(request, session, budget):
    rng = random.Random(7)
    sizes = {
        source: rng.choice([0, 10, 10, 500, 9000])
        for source in [None, *map(str, range(60))]
    }
    weights = {source: rng.choice([0.0, 1.0, 2.0, 3.0]) for source in sizes}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources_df = table(
        request.getfixturevalue(session),
        rows,
        "source string, source_size long, weight double",
    )
    actual = dict(
        mixing.compute_repetition_rates(sources_df, budget)
        .select("source", "target")
        .collect()
    )
    assert actual == pytest.approx(reference_targets(sizes, weights, budget, 2.0))


def test_assigns_weights_round_robin_in_code_point_order_nulls_last(spark):
    rows = [
        (1, "a\x0bb\xa0c", None),
        (2, None, "🌿"),
        (3, " ", "\uffff"),
        (4, "x y", "b"),
        (5, "z", "b"),
        (6, "x", "Z"),
    ]
    sizes_df = mixing.compute_document_sizes(
        table(spark, rows, "doc_id long, text string, source string")
    )
    actual = mixing.assign_source_weights(sizes_df, (3, 1, 2)).collect()
    assert set(actual) == {
        ("Z", 1, 3.0),
        ("b", 3, 1.0),
        ("\uffff", 0, 2.0),
        ("🌿", 0, 3.0),
        (None, 2, 1.0),
    }


def test_copy_counts_match_rates_regardless_of_query_plan(spark, scattered):
    rates = {"hot": 1.25, None: 0.5, "whole": 2.0, "none": 0.0}
    rows = [(doc_id, [*rates, "hot", "unknown"][doc_id % 6]) for doc_id in range(6000)]

    def resample(session, seed):
        docs_df = table(session, rows, "doc_id long, source string")
        rates_df = table(session, rates.items(), "source string, rate double")
        return sorted(mixing.repeat_documents(docs_df, rates_df, seed).collect())

    actual = resample(spark, seed=0)
    assert actual == resample(scattered, seed=0) != resample(spark, seed=1)
    assert {row[1:] for row in actual} == {
        ("hot", 1),
        ("hot", 2),
        (None, 1),
        ("whole", 1),
        ("whole", 2),
    }
    assert Counter(row.source for row in actual) == pytest.approx(
        {"hot": 2500, None: 500, "whole": 2000}, abs=60
    )


def test_selects_first_seed_closest_to_target_per_source(spark, scattered):
    rng = random.Random(8)
    rows = [
        (n, ["a", None, "whole"][n % 3], int(40 * rng.paretovariate(1.2)))
        for n in range(90)
    ]
    rates = {"a": 0.6, None: 1.3, "whole": 2.0, "absent": 0.5}
    targets = {
        source: rate * sum(row[2] for row in rows if row[1] == source)
        for source, rate in rates.items()
    }

    def make_inputs(session):
        rate_rows = [(source, rates[source], targets[source]) for source in rates]
        sizes_df = table(session, rows, "doc_id long, source string, size long")
        return (
            table(session, rate_rows, "source string, rate double, target double"),
            sizes_df,
        )

    def count_sampled_words(seed):
        rates_df, sizes_df = make_inputs(spark)
        return Counter(
            dict(
                mixing.repeat_documents(sizes_df, rates_df, seed)
                .groupBy("source")
                .sum("size")
                .collect()
            )
        )

    word_counts = {seed: count_sampled_words(seed) for seed in range(4, 8)}
    expected = {
        source: min(
            word_counts,
            key=lambda seed: abs(word_counts[seed][source] - targets[source]),
        )
        for source in rates
    }
    best_seeds_df = mixing.with_best_seeds(*make_inputs(scattered), seed=1, tries=4)
    assert dict(best_seeds_df.select("source", "seed").collect()) == expected

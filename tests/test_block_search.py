"""Tests that search over packed blocks matches brute-force scoring. All test data is synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from shelfrank.plans import block_search
from shelfrank.plans.block_search import (
    BlockSearch,
    pack_posting_chunks,
    assign_item_positions,
)
from shelfrank.plans.item_block import ItemBlock
from shelfrank.plans.settings import BLOCK_ROWS, BUSY_BASKET
from tests.compare import assert_same_rows
from tests.made_up import frame
from tests.test_dot_search import VALUE_GENERATORS, brute_force_search


@pytest.fixture(scope="module")
def small_blocks(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS.name, 200)
    session.conf.set(BUSY_BASKET.name, 10)
    return session


def make_random_case(kind, num_items):
    """Generate postings, probes and exclusions. Keys are negative to avoid colliding with item positions."""
    rng = random.Random(kind)
    generate_value = VALUE_GENERATORS[kind]
    boosts = {f"item-{n}": rng.choice([1.0, 2.0]) for n in range(num_items)}
    postings = [
        (-key, item, generate_value(rng), boosts[item])
        for key in range(1, 13)
        for item in rng.sample(
            sorted(boosts), [1, 7, num_items // 2, num_items][key % 4]
        )
    ]
    probes = [
        (query, -key, generate_value(rng), [0, 1, 2, 3, 60][query % 5])
        for query in range(60)
        for key in rng.sample(range(1, 14), rng.choice([1, 1, 2, 3, 9]))
    ]
    return (
        postings,
        probes,
        {(rng.randrange(60), rng.choice(sorted(boosts))) for _ in range(3 * num_items)},
    )


def search_one_block(postings, probes, excluded):
    boosts = {item: boost for _, item, _, boost in postings}
    positions = {item: index for index, item in enumerate(boosts)}
    entries = sorted((key, positions[item], value) for key, item, value, _ in postings)
    keys, sizes = np.unique([key for key, _, _ in entries], return_counts=True)
    tiebreaker = np.argsort(np.argsort([*positions]))
    block = ItemBlock(
        pa.table(
            {
                "item": [*positions],
                "place": [*positions.values()],
                "boost": [*boosts.values()],
                "tie": tiebreaker,
            }
        ),
        pa.table({"key": keys, "size": sizes}),
        pa.table([*map(list, zip(*entries))], names=["key", "item", "value"]),
        shelves=1,
        digits=9,
    )
    query_rows = [probe[:3] for probe in probes] + [
        (query, positions[item], None) for query, item in excluded
    ]
    lengths = [
        length for _, length in sorted({(probe[0], probe[3]) for probe in probes})
    ]
    limits = pa.table({"length": lengths, "floor": np.full(len(lengths), -np.inf)})
    results = block.best(
        pa.table([*map(list, zip(*query_rows))], names=["query", "key", "coefficient"]),
        limits,
    )
    return [(row["query"], row["item"]) for row in results.sort_by("query").to_pylist()]


@pytest.mark.parametrize("kind", VALUE_GENERATORS)
def test_pruning_long_posting_lists_matches_brute_force(kind):
    inputs = make_random_case(kind, 1500)
    assert search_one_block(*inputs) == [
        (query, item) for query, _, item, _ in brute_force_search(*inputs)
    ]


def test_many_ties_are_resolved_in_one_pass(monkeypatch):
    depths, original_dots = [], ItemBlock._dots
    monkeypatch.setattr(
        ItemBlock, "_dots", lambda *args: depths.append(args[3]) or original_dots(*args)
    )
    postings = [
        (key, f"item-{n:04d}", n * 0.7, 1 / (n * 0.7))
        for key in (-1, -2)
        for n in range(3000, 0, -1)
    ]
    assert search_one_block(postings, [(0, -1, 2.0, 1), (0, -2, 3.0, 1)], []) == [
        (0, "item-0001")
    ]
    assert len(depths) == 1


def test_ties_within_rounding_are_broken_by_lowest_item_id():
    postings = [(-1, f"item-{n:03d}", 1.0 if n else 1 - 1e-11, 1.0) for n in range(500)]
    assert search_one_block(postings, [(0, -1, 2.0, 1)], []) == [(0, "item-000")]


@pytest.mark.parametrize("kind", ["signed or missing", "tied within rounding"])
def test_score_thresholds_from_earlier_blocks_preserve_results(small_blocks, kind):
    postings, probes, excluded = make_random_case(kind, 40)
    postings_df = frame(
        small_blocks, postings, "key bigint, item string, value double, boost double"
    )
    items = assign_item_positions(
        postings_df.groupBy("item", "boost")
        .count()
        .selectExpr("item", "boost", "0 AS shelf", "count AS load")
    )
    positions = dict(items.frame.select("item", "place").collect())
    lengths = {query: length for query, _, _, length in probes}
    queries = probes + [
        (query, positions[item], None, lengths[query]) for query, item in excluded
    ]
    queries = frame(
        small_blocks, queries, "query int, key bigint, coefficient double, length int"
    )
    engine = BlockSearch(
        items, pack_posting_chunks(postings_df.join(items.frame, "item"), len(postings))
    )
    results = engine.top(queries.selectExpr("*", "0 AS shelf"), ["query"]).select(
        "query", "position", "item", "score"
    )
    assert_same_rows(results.collect(), brute_force_search(postings, probes, excluded))


def test_item_block_reads_are_shared_across_query_blocks(small_blocks, monkeypatch):
    postings, probes, _ = make_random_case("signed or missing", 40)
    probes = [
        (query + 60 * copy, *rest) for query, *rest in probes for copy in range(2)
    ]
    postings_df = frame(
        small_blocks, postings, "key bigint, item string, value double, boost double"
    )
    items = assign_item_positions(
        postings_df.groupBy("item", "boost")
        .count()
        .selectExpr("item", "boost", "0 AS shelf", "count AS load")
    )
    queries = frame(
        small_blocks, probes, "query int, key bigint, coefficient double, length int"
    )
    read_counts = []
    original_search = BlockSearch._found

    def record_reads(self, tiles):
        read_counts.extend(
            row["count"] for row in tiles.groupBy("items").count().collect()
        )
        return original_search(self, tiles)

    monkeypatch.setattr(BlockSearch, "_found", record_reads)
    monkeypatch.setattr(block_search, "task_count", lambda *_: 12)
    monkeypatch.setattr(type(small_blocks.sparkContext), "defaultParallelism", 1)
    chunks = pack_posting_chunks(postings_df.join(items.frame, "item"), len(postings))
    results = BlockSearch(items, chunks).top(
        queries.selectExpr("*", "0 AS shelf"), ["query"]
    )
    assert_same_rows(
        results.drop("dot", "boost").collect(),
        brute_force_search(postings, probes, set()),
    )
    assert len(read_counts) > 1 and max(read_counts) <= 3

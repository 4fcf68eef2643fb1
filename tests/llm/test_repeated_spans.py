"""Tests for repeated span removal using compacted paths, against a reference that indexes every sliding window."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfrank.llm import repeated_spans
from shelfrank.llm.arrays import sliding
from shelfrank.llm.repeated_spans import remove_repeated_spans
from tests.llm.made_up import documents, replace_random_words, generate_text, table


def reference_removed_positions(
    texts: dict[int, str | None], window: int
) -> dict[int, set[int]]:
    first_doc_ids, removed = {}, {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").split()
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            i
            for i in starts
            if first_doc_ids.setdefault(tuple(words[i : i + window]), doc_id) != doc_id
        ]
        removed[doc_id] = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
    return removed


def make_branching_texts(window: int) -> dict[int, str | None]:
    rng = random.Random(window)
    passage = generate_text(rng, 3 * window)
    texts = [
        generate_text(rng, rng.randrange(5 * window), vocabulary=2) for _ in range(30)
    ]
    texts += [
        f"{generate_text(rng, 3)}\t\n{replace_random_words(rng, passage, rng.randrange(3))}  é"
        for _ in range(60)
    ]
    texts += [
        f"{passage} {passage}",
        "ha " * 4 * window,
        "ha " * window,
        "ha ho " * window,
        "ho ha " * window,
    ]
    texts += [
        *texts[:40:4],
        None,
        "",
        " \n",
        "short",
        "short",
        f"{generate_text(rng, window)} " * 3,
    ]
    return dict(zip(rng.sample(range(-200, 200), len(texts)), texts))


def get_removed_positions(row) -> set[int]:
    return {position for start, end in row.removed for position in range(start, end)}


@pytest.mark.parametrize(
    ("session", "window"), [("scattered", 7), ("spark", 50), ("spark", 1)]
)
def test_removed_spans_match_reference(request, session, window):
    texts = make_branching_texts(window)
    rows = remove_repeated_spans(
        documents(request.getfixturevalue(session), texts), window
    ).collect()
    assert {
        row.doc_id: get_removed_positions(row) for row in rows
    } == reference_removed_positions(texts, window)
    for row in rows:
        words, removed = (texts[row.doc_id] or "").split(), get_removed_positions(row)
        expected_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        assert (row.n_words, row.n_removed, row.text) == (
            len(words),
            len(removed),
            expected_text,
        )


def test_hash_collisions_do_not_remove_unique_spans(spark, monkeypatch):
    # Use a deliberately weak hash so that most windows collide.
    monkeypatch.setattr(
        repeated_spans, "sliding", lambda *args: sliding(*args) % np.uint64(251)
    )
    texts = make_branching_texts(7)
    rows = remove_repeated_spans(documents(spark, texts), 7).collect()
    expected = reference_removed_positions(texts, 7)
    assert all(
        get_removed_positions(row) <= expected[row.doc_id] for row in rows
    ) and any(row.removed for row in rows)


def test_paths_split_only_at_branch_or_merge_points(spark):
    walks = {
        1: [10, 11, 12, 13, 14, 15],
        2: [20, 10, 11, 12, 13, 14, 21],
        3: [13, 14, 15],
    }
    steps = [
        (edge, [*walk, ~edge][position + 1], doc_id, position, 1)
        for doc_id, walk in walks.items()
        for position, edge in enumerate(walk)
    ]
    edges_df = repeated_spans._find_repeated_edges(
        table(spark, steps, repeated_spans._STEPS)
    )
    paths_df = repeated_spans._find_nonbranching_paths(edges_df, window=50).select(
        "edge", "doc_id", "position", "n_words"
    )
    assert sorted(paths_df.collect()) == [
        (10, 1, 0, 52),
        (13, 1, 3, 51),
        (15, 1, 5, 50),
    ]

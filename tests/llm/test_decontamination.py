"""Test phrase and proximity search against a brute-force scan, and test the contamination report."""

from __future__ import annotations

import random

import pytest

from shelfrank.llm import layout, phrase_index
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.phrase_index import PhraseIndex
from tests.llm.made_up import documents, generate_text, table, words


def reference_matches(
    tokens: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    spans = []
    for start in (
        position for position, token in enumerate(tokens) if token == phrase[0]
    ):
        num_matched = 0
        for position in range(start, min(len(tokens), start + len(phrase) + slop)):
            num_matched += tokens[position] == phrase[num_matched]
            if num_matched == len(phrase):
                spans.append((start, position + 1))
                break
    return spans


@pytest.mark.parametrize(("session", "slop"), [("scattered", 0), ("spark", 2)])
def test_search_matches_brute_force(request, tmp_path, monkeypatch, session, slop):
    monkeypatch.setattr(phrase_index, "_BLOCK_BYTES", 1000)
    monkeypatch.setattr(phrase_index, "_CANDIDATES_AT_ONCE", 60)
    monkeypatch.setattr(layout, "_WAVE_BYTES", 2000)
    spark = request.getfixturevalue(session)
    rng = random.Random(10)
    texts = {
        doc_id: generate_text(rng, rng.randrange(40), vocabulary=4)
        for doc_id in range(50)
    }
    phrases = {str(i): words(rng, rng.randint(1, 6), vocabulary=5) for i in range(60)}
    PhraseIndex.build(documents(spark, texts), str(tmp_path / "index"), shard_bytes=400)

    rows = [*phrases.items(), *phrases.items(), ("none", []), ("null", None)]
    queries_df = table(spark, rows, "label string, terms array<string>")
    assert sorted(
        PhraseIndex.open(spark, str(tmp_path / "index"))
        .search(queries_df, slop)
        .collect()
    ) == sorted(
        (doc_id, label, *match)
        for doc_id, text in texts.items()
        for label, phrase in phrases.items()
        for match in reference_matches(text.split(), phrase, slop)
    )


def test_report_merges_overlapping_matches(spark):
    texts = {
        1: "so ONE two, three-four five; and short Ö",
        2: "one two",
        3: "three four",
        4: None,
    }
    texts[5] = "no id here, short ö"
    items = [
        (10, "One two three four"),
        (9, "three four five"),
        (9, "short Ö"),
        (None, "no id"),
        (7, None),
        (8, "?"),
    ]
    index = PhraseIndex.build(documents(spark, texts))
    benchmark_df = table(spark, items, "item_id long, text string")
    assert sorted(find_contamination(index, benchmark_df, window=3).collect()) == [
        (1, 9, [(1, 6), (7, 9)], 7, ["10", "9"]),
        (2, 2, [], 0, []),
        (3, 2, [], 0, []),
        (4, 0, [], 0, []),
        (5, 5, [(0, 2)], 2, []),
    ]
    assert [
        row.n_hit for row in find_contamination(index, benchmark_df.limit(0)).collect()
    ] == [0] * 5


def test_handles_shard_with_no_tokens(spark):
    index = PhraseIndex.build(documents(spark, {1: None, 2: "?!"}))
    benchmark_df = table(spark, [(1, "word")], "item_id long, text string")
    assert sorted(find_contamination(index, benchmark_df).collect()) == [
        (1, 0, [], 0, []),
        (2, 0, [], 0, []),
    ]

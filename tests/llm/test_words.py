"""Tests for vectorised tokenization against reference regular expressions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm.arrays import pieces
from shelfrank.llm.words import TokenizedTexts, compute_document_frequencies

TEXTS = st.lists(
    st.none() | st.text("abAB19é小🌿 \t\n\v\x00\x1f.'\xa0", max_size=40),
    min_size=1,
    max_size=6,
)


def to_word_lists(tokens: TokenizedTexts) -> list[list[str]]:
    words = tokens.strings().to_pylist()
    return [words[start:stop] for start, stop in zip(tokens.bounds, tokens.bounds[1:])]


@given(TEXTS)
def test_verbatim_tokens_have_correct_text_offsets_and_hashes(texts):
    tokens = TokenizedTexts.verbatim(pa.array(["skipped", *texts], pa.string())[1:])
    matches = [list(re.finditer(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
    assert to_word_lists(tokens) == [
        [match[0] for match in text_matches] for text_matches in matches
    ]
    matches = sum(matches, [])
    assert list(zip(*tokens.code_points(np.arange(len(matches))))) == [
        match.span() for match in matches
    ]
    hash_word_pairs = set(
        zip(tokens.hashes().tolist(), (match[0] for match in matches))
    )
    assert (
        len(hash_word_pairs)
        == len({word_hash for word_hash, _ in hash_word_pairs})
        == len({word for _, word in hash_word_pairs})
    )


@given(TEXTS)
def test_ascii_folded_tokens_match_reference(texts):
    lowercase_texts = [(text or "").encode().lower().decode() for text in texts]
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text) for text in lowercase_texts
    ]
    assert (
        to_word_lists(TokenizedTexts.ascii_folded(pa.array(texts, pa.string())))
        == expected
    )


def test_folded_tokens_split_on_unicode_punctuation():
    tokens = TokenizedTexts.folded(pa.array(["«ÉTÉ»—“İyi”\xa0小。Straße"]))
    assert to_word_lists(tokens) == [["été", "iyi", "小", "straße"]]
    assert list(zip(*tokens.code_points(np.arange(4)))) == [
        (1, 4),
        (7, 10),
        (12, 13),
        (14, 20),
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * position + "b" + "a" * (999 - position) for position in range(1000)
    ]
    assert len(set(TokenizedTexts.verbatim(pa.array(variants)).hashes())) == 1000


def test_shingles_do_not_cross_document_boundaries():
    long, empty, short, shared_prefix = TokenizedTexts.folded(
        pa.array(["a b c a b", None, "a b", "A, B c"])
    ).shingles(3)
    assert [len(set(shingles)) for shingles in (long, empty, short, shared_prefix)] == [
        3,
        0,
        1,
        1,
    ]
    assert shared_prefix[0] == long[0] and short[0] not in long


def test_document_frequency_counts_each_word_once_per_document():
    tokens = TokenizedTexts.verbatim(pa.array(["a a b", "", "a"]))
    assert sorted(compute_document_frequencies(tokens.hashes(), tokens.counts)[1]) == [
        1,
        2,
    ]


def test_oversized_item_gets_its_own_chunk():
    assert list(pieces(np.array([2, 3, 9, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]

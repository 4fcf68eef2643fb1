"""Tests for line deduplication bitmaps against a reference that maps each line to its first document."""

from __future__ import annotations

import random

from shelfrank.llm.line_dedup import apply_bitmaps, decode_bitmap, build_keep_bitmaps
from tests.llm.made_up import documents


def reference_keep_masks(texts: dict[int, str | None]) -> dict[int, list[bool]]:
    first_doc_ids, keep_masks = {}, {}
    for doc_id in sorted(texts):
        keys = [
            line.encode().strip().lower().decode()
            for line in (texts[doc_id] or "").split("\n")
        ]
        keep_masks[doc_id] = [
            len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
    return keep_masks


def test_line_spanning_many_partitions_is_kept_only_in_first_document(scattered):
    rng = random.Random(8)
    lines = [
        "the hot line",
        " THE Hot line\r",
        "\xa0the hot line",
        "ééééééééé",
        "éééééééééé",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "",
    ]
    lines += ["the hot line"] * 20 + [f"line number {i}" for i in range(25)]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randrange(9)))
        for doc_id in range(-20, 130)
    }
    texts |= {-99: "the hot line\n" * 400, 200: None, 201: "the hot line"}
    docs_df = documents(scattered, texts)
    expected = reference_keep_masks(texts)

    bitmaps_df = build_keep_bitmaps(docs_df).checkpoint()
    rows = bitmaps_df.collect()
    assert {
        row.doc_id: decode_bitmap(row.keep, row.n_lines).tolist() for row in rows
    } == expected
    assert all(row.n_dropped == expected[row.doc_id].count(False) for row in rows)
    assert dict(apply_bitmaps(docs_df, bitmaps_df).select("doc.*").collect()) == {
        doc_id: text
        and "\n".join(
            line for line, keep in zip(text.split("\n"), expected[doc_id]) if keep
        )
        for doc_id, text in texts.items()
    }


def test_long_document_bitmap_is_compact(spark):
    text = "\n".join(f"line number {i}" for i in range(50_000))
    row = (
        build_keep_bitmaps(documents(spark, {1: "line number 49999", 2: text}))
        .where("doc_id = 2")
        .first()
    )
    assert (row.n_lines, row.n_dropped) == (50_000, 1) and len(row.keep) < 50

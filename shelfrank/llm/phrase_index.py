"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. Each shard is one row of a Parquet table and stores the
positions of every term in a few megabytes of text. This spreads the postings of frequent terms
across all shards. A search sends the query phrases to the shards, so postings are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    as_blobs,
    as_lists,
    counts_to_offsets,
    counts_to_group_ids,
    pieces,
    concat_ranges,
)
from shelfrank.llm.corpus import ascii_lower, to_valid_utf8, texts_of
from shelfrank.llm.layout import join_query_blocks
from shelfrank.llm.words import TokenizedTexts, rebatch_by_text_size
from shelfrank.plans.lineage import materialize, new_scratch_path

_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# ``gaps`` holds delta-encoded positions, concatenated by term, as 32-bit integers.
_SHARDS = "shard long, doc_ids array<long>, n_words array<long>, terms array<string>, frequencies binary, gaps binary"
_MATCHES = "doc_id long, label string, start long, end long"
# Rows are large, so the writer must check the row group size after every row.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_BLOCK_BYTES = 4 * 1024 * 1024
_CANDIDATES_AT_ONCE = 500_000
_POSITION_BITS = 32


def tokenize_terms(text: Column | str) -> Column:
    """Tokenize text into index terms, dropping ASCII punctuation and lowercasing A-Z."""
    return F.regexp_extract_all(ascii_lower(to_valid_utf8(text)), F.lit(_TERM), 0)


@dataclass(frozen=True)
class PhraseIndex:
    """Positional index of every word in a corpus. Terms are stored as strings, so matches are exact."""

    shards: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, shard_bytes: int = 4 << 20
    ) -> PhraseIndex:
        """Index ``docs`` into the new directory ``path``, by default under the checkpoint directory.

        Null text is treated as empty. Rows with a null id are dropped, rows are deduplicated by id,
        and other columns are ignored. A text larger than ``shard_bytes`` gets its own shard.
        """
        path = path or new_scratch_path(docs.sparkSession, "phrase-index")
        shards = texts_of(docs).mapInArrow(
            partial(_build_inverted_index, shard_bytes=shard_bytes), _SHARDS
        )
        shards.write.options(**_WRITER_OPTIONS).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(spark.read.schema(_SHARDS).parquet(path))

    @property
    def documents(self) -> DataFrame:
        """The doc_id and n_words of every indexed document."""
        return self.shards.select(F.inline(F.arrays_zip("doc_ids", "n_words"))).toDF(
            "doc_id", "n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return doc_id, label, start and end for every occurrence of the ``phrases`` (label, terms).

        Terms must appear in order, with at most ``slop`` intervening words in total.
        Start and end are word offsets, end exclusive; only the shortest match at each start is
        returned. Empty phrases match nothing, and duplicate phrase rows are ignored.
        """
        if slop < 0:
            raise ValueError(f"The slop cannot be negative: {slop}")
        queries = phrases.select(F.col("label").cast("string"), "terms").where(
            F.size("terms") > 0
        )
        queries = materialize(queries.distinct())
        block_id = F.pmod(
            F.xxhash64("label", "terms"),
            F.lit(max(1, math.ceil(queries.size / _BLOCK_BYTES))),
        )
        query_blocks = queries.frame.groupBy(block_id.alias("block")).agg(
            F.collect_list(F.struct("label", "terms")).alias("phrases")
        )
        shards_with_queries = join_query_blocks(self.shards, materialize(query_blocks))
        return shards_with_queries.mapInArrow(partial(_search, slop=slop), _MATCHES)


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    def to_single_row(values: np.ndarray | pa.Array, pack=as_lists) -> pa.Array:
        return pack(values, np.array([0, len(values)]))

    for batch in rebatch_by_text_size(batches, shard_bytes):
        words = TokenizedTexts.ascii_folded(batch["text"])
        encoded = words.strings().dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        positions = np.sort(
            term_ids << _POSITION_BITS | np.arange(len(term_ids))
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "shard": batch["doc_id"][:1],
                "doc_ids": to_single_row(batch["doc_id"]),
                "n_words": to_single_row(words.counts),
                "terms": to_single_row(encoded.dictionary),
                "frequencies": to_single_row(
                    np.bincount(term_ids).astype(np.int32), as_blobs
                ),
                "gaps": to_single_row(
                    np.diff(positions, prepend=np.int32(0)), as_blobs
                ),
            }
        )


class _Postings:
    """The posting lists of one shard. Positions are numbered continuously across its documents."""

    def __init__(self, frequencies: pa.Buffer, gaps: pa.Buffer):
        self.frequencies = np.frombuffer(frequencies, np.int32)
        self._positions = np.cumsum(np.frombuffer(gaps, np.int32), dtype=np.int64)
        self._bounds = counts_to_offsets(self.frequencies)
        keys = counts_to_group_ids(self.frequencies) << _POSITION_BITS | self._positions
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def of(self, terms: np.ndarray) -> np.ndarray:
        return self._positions[
            concat_ranges(self._bounds[terms], self.frequencies[terms])
        ]

    def next_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past all positions if none exists."""
        base = terms << _POSITION_BITS
        return self._keys[np.searchsorted(self._keys, base + positions)] - base


def _search(batches: Iterator[pa.RecordBatch], slop: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_struct_array():
            postings = _Postings(
                shard["frequencies"].as_buffer(), shard["gaps"].as_buffer()
            )
            labels, query_terms = shard["phrases"].values.flatten()
            terms = pc.index_in(query_terms.flatten(), shard["terms"].values).fill_null(
                -1
            )
            terms = terms.to_numpy().astype(np.int64)
            lengths = query_terms.value_lengths().to_numpy()
            doc_offsets = counts_to_offsets(shard["n_words"].values.to_numpy())
            for phrase_idx, start, end in _find_phrase_matches(
                postings, terms, lengths, slop
            ):
                doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
                matches = {
                    "doc_id": shard["doc_ids"].values.take(doc_idx),
                    "label": labels.take(phrase_idx),
                    "start": start - doc_offsets[doc_idx],
                    "end": end - doc_offsets[doc_idx],
                }
                yield pa.record_batch(matches).filter(end <= doc_offsets[doc_idx + 1])


def _find_phrase_matches(
    postings: _Postings, terms: np.ndarray, lengths: np.ndarray, slop: int
) -> Iterator[tuple]:
    """Yield the phrase index, start and end of all matches.

    ``terms`` holds the concatenated term ids of the phrases, with -1 for terms missing from the shard.
    Candidate starts are the rarest term's postings minus its offset in the phrase. They are
    intersected with the other terms' posting lists in order of increasing frequency.
    """
    phrase_offsets = counts_to_offsets(lengths)[:-1]
    matchable = np.flatnonzero(np.minimum.reduceat(terms, phrase_offsets) >= 0)
    term_indices = concat_ranges(phrase_offsets[matchable], lengths[matchable])
    frequency_order = np.zeros(len(terms), np.int64)
    frequency_order[term_indices] = term_indices[
        np.lexsort(
            (
                postings.frequencies[terms[term_indices]],
                counts_to_group_ids(lengths[matchable]),
            )
        )
    ]
    rarest = frequency_order[phrase_offsets[matchable]]
    counts = postings.frequencies[terms[rarest]]

    for chunk in pieces(counts, _CANDIDATES_AT_ONCE // (slop + 1)):
        phrase_idx = np.repeat(matchable[chunk], counts[chunk])
        start = postings.of(terms[rarest[chunk]]) - (
            np.repeat(rarest[chunk], counts[chunk]) - phrase_offsets[phrase_idx]
        )
        if slop:
            shifted_starts = (start[:, None] - np.arange(slop + 1)).ravel()
            phrase_idx, start = np.unique(
                [np.repeat(phrase_idx, slop + 1), shifted_starts], axis=1
            )
        phrase_idx = phrase_idx[start >= 0]
        start = start[start >= 0]
        for rank in range(1, lengths[phrase_idx].max(initial=0)):
            term_idx = frequency_order[
                phrase_offsets[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
            ]
            expected = start + term_idx - phrase_offsets[phrase_idx]
            within_slop = (
                postings.next_from(terms[term_idx], expected) <= expected + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        yield _verify_term_order(
            postings, terms, phrase_offsets, lengths, phrase_idx, start, slop
        )


def _verify_term_order(
    postings: _Postings,
    terms: np.ndarray,
    phrase_offsets: np.ndarray,
    lengths: np.ndarray,
    phrase_idx: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep candidates whose terms appear in order within ``slop``, and compute their end positions."""
    end = start
    for offset in range(lengths[phrase_idx].max(initial=0)):
        term_ids = terms[
            phrase_offsets[phrase_idx] + np.minimum(offset, lengths[phrase_idx] - 1)
        ]
        last_position = np.where(
            offset < lengths[phrase_idx], postings.next_from(term_ids, end), end - 1
        )
        within_slop = last_position <= start + offset + (slop if offset else 0)
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
        end = last_position[within_slop] + 1
    return phrase_idx, start, end

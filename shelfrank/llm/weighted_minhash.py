"""TF-IDF vectors of word shingles and their weighted MinHash sketches (improved consistent weighted sampling).

Document frequencies are exact. Documents are hash-partitioned into blocks; each block sends its distinct
shingles and local counts to the buckets that own them, and receives the global totals in the same order.
Each shingle is thus shuffled once per block, as a few bytes of a packed array, however many documents contain it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.llm.arrays import (
    as_blobs,
    counts_to_offsets,
    chain,
    from_blobs,
    mix64,
    mark_run_starts,
)
from shelfrank.llm.corpus import ExactDuplicates, drop_duplicates_in_group
from shelfrank.llm.layout import get_shuffle_partitions
from shelfrank.llm.words import TokenizedTexts, rebatch_by_text_size

_BLOCK_BYTES = 6 * 1024 * 1024
_MAX_TASKS = 100_000
_SHINGLE_BATCH_SIZE = 128
# The two high bytes of sorted hashes repeat, so they compress well in a separate column.
_FREQUENCY_REQUEST_SCHEMA = (
    "bucket int, block int, low_bytes binary, high_bytes binary, counts binary"
)
_FREQUENCY_RESPONSE_SCHEMA = "block int, bucket int, totals binary"
_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "weight": pa.float64(),
        "shared_weight": pa.float64(),
        "bands": pa.list_(pa.int64()),
        "vector": pa.binary(),
    }
)
# One sparse vector entry. Shingles unique to a document are omitted; they only count towards its total weight.
ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("count", "<u4"), ("idf", "<f4")])


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    Two documents are near duplicates if their weighted Jaccard similarity is at least ``threshold``.
    A shingle is ``shingle_words`` lower-cased words with weight ``(1 + ln tf) * idf``, where idf
    decreases with ln df from 1 (in one document) to ``idf_floor`` (in all documents). A floor of 0 gives
    the standard idf, under which lightly edited copies become less similar the more of them there are.

    A pair is a candidate if all ``rows`` samples match in at least one of the ``bands``. With the
    defaults, the false negative rate at the threshold is 3 in 100,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    bands: int = 26
    rows: int = 5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.idf_floor <= 1):
            raise ValueError(
                f"The threshold must lie in (0, 1] and the idf floor in [0, 1]: {self}"
            )
        if min(self.shingle_words, self.bands, self.rows) < 1:
            raise ValueError(f"Shingle words, bands and rows must be positive: {self}")

    def idf(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        return (
            1 - (1 - self.idf_floor) * np.log(doc_freqs) / math.log(n_docs + 1)
        ).astype(np.float32)


def compute_sketches(corpus: ExactDuplicates, config: SimilarityConfig) -> DataFrame:
    """Return doc_id, weight, shared_weight, band keys and vector for each potential near duplicate.

    A document can only match if the fraction of its weight in shingles shared with other documents meets
    the threshold, so filtering out the rest loses no pairs. Exact duplicates count as one document.
    """
    (docs, n_bytes), n_docs = corpus.for_shuffle(), corpus.original_count
    n_blocks = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(n_bytes / _BLOCK_BYTES)
    )

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(min(n_blocks, _MAX_TASKS), key).groupBy(key)

    blocks = repartition_and_group(
        docs.withColumn("block", F.pmod(F.hash("doc_id"), F.lit(n_blocks))), "block"
    )
    requests = blocks.applyInArrow(
        lambda block: _build_frequency_requests(
            drop_duplicates_in_group(block), config, n_blocks
        ),
        _FREQUENCY_REQUEST_SCHEMA,
    )
    responses = repartition_and_group(requests, "bucket").applyInArrow(
        _build_frequency_responses, _FREQUENCY_RESPONSE_SCHEMA
    )
    return blocks.cogroup(repartition_and_group(responses, "block")).applyInArrow(
        lambda block, totals: _sketch_block(
            drop_duplicates_in_group(block), totals, config, n_docs
        ),
        from_arrow_schema(_SKETCH_SCHEMA),
    )


def draw_consistent_samples(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Draw ``n_samples`` samples from a weighted set (Ioffe, "Improved consistent sampling", 2010).

    The probability that two sets match on a sample equals their weighted Jaccard similarity. For each
    shingle, r and c are drawn from Gamma(2, 1) and b from U(0, 1) by hashing the shingle and sample index.
    The sample is the shingle minimizing ``ln c - r * (t - b + 1)``, with its level ``t = floor(ln w / r + b)``.
    """
    salts = mix64(np.arange(5 * math.ceil(n_samples / 2), dtype=np.uint64)).reshape(
        5, 1, -1
    )
    min_scores = np.full(n_samples, np.inf)
    samples = np.zeros(n_samples, np.uint64)
    columns = np.arange(n_samples)
    log_weights = np.log(weights).astype(np.float32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        random_bits = mix64(shingles[batch, None] ^ salts).view(np.uint32)[
            ..., :n_samples
        ] >> np.uint32(9)
        uniform = (
            random_bits.view(np.int32).astype(np.float32) + np.float32(0.5)
        ) * np.float32(2**-23)
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        b = uniform[4]
        level = np.floor(log_weights[batch, None] / r + b)
        scores = np.log(c) - r * (level - b + 1)
        min_idx = scores.argmin(axis=0)
        candidates = chain(
            shingles[batch][min_idx],
            level[min_idx, columns].astype(np.int64).view(np.uint64),
        )
        samples = np.where(scores[min_idx, columns] < min_scores, candidates, samples)
        min_scores = np.minimum(min_scores, scores[min_idx, columns])
    return samples


def _count_terms(
    block: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's distinct shingles and their counts, concatenated, plus the document offsets."""
    term_counts = [
        np.unique(shingles, return_counts=True)
        for batch in rebatch_by_text_size(block.to_batches())
        for shingles in TokenizedTexts.folded(batch["text"]).shingles(shingle_size)
    ]
    shingles, counts = zip(*term_counts)
    return (
        np.concatenate(shingles),
        np.concatenate(counts),
        counts_to_offsets([len(doc_counts) for doc_counts in counts]),
    )


def _build_frequency_requests(
    block: pa.Table, config: SimilarityConfig, n_buckets: int
) -> pa.Table:
    if not len(block):
        return pa.table({})
    vocabulary, counts = np.unique(
        _count_terms(block, config.shingle_words)[0], return_counts=True
    )
    buckets = (vocabulary >> np.uint64(32)).view(np.int64) * n_buckets >> 32
    starts = np.flatnonzero(mark_run_starts(buckets))
    offsets = np.append(starts, len(buckets))
    hash_parts = vocabulary.view("<u2").reshape(-1, 4)
    return pa.table(
        {
            "bucket": buckets[starts].astype(np.int32),
            "block": pa.repeat(block["block"][0], len(starts)),
            "low_bytes": as_blobs(hash_parts[:, :3], offsets),
            "high_bytes": as_blobs(hash_parts[:, 3], offsets),
            "counts": as_blobs(counts.astype(np.int32), offsets),
        }
    )


def _build_frequency_responses(bucket: pa.Table) -> pa.Table:
    low, high = (
        from_blobs(bucket[name], np.uint16)[0] for name in ("low_bytes", "high_bytes")
    )
    counts, offsets = from_blobs(bucket["counts"], np.int32)
    _, shingle_idx = np.unique(
        np.column_stack([low.reshape(-1, 3), high]).ravel().view(np.uint64),
        return_inverse=True,
    )
    totals = np.bincount(shingle_idx, counts).astype(np.int64)[shingle_idx]
    return bucket.select(["block", "bucket"]).append_column(
        "totals", as_blobs(totals, offsets)
    )


def _sketch_block(
    block: pa.Table, responses: pa.Table, config: SimilarityConfig, n_docs: int
) -> pa.Table:
    rows = _sketch_rows(block, responses, config, n_docs) if len(block) else ()
    return pa.Table.from_pylist(list(rows), _SKETCH_SCHEMA)


def _sketch_rows(
    block: pa.Table, responses: pa.Table, config: SimilarityConfig, n_docs: int
) -> Iterator[dict]:
    shingles, counts, offsets = _count_terms(block, config.shingle_words)
    totals, _ = from_blobs(responses.sort_by("bucket")["totals"], np.int64)
    doc_freqs = totals[np.unique(shingles, return_inverse=True)[1]]
    idf = config.idf(doc_freqs, n_docs)
    weights = (1 + np.log(counts)) * idf
    for doc_id, doc_slice in zip(
        block["doc_id"].to_pylist(), map(slice, offsets, offsets[1:])
    ):
        is_shared = doc_freqs[doc_slice] > 1
        weight = weights[doc_slice].sum()
        shared_weight = weights[doc_slice][is_shared].sum()
        if not shared_weight or not meets_threshold(
            shared_weight, config.threshold * weight
        ):
            continue
        samples = draw_consistent_samples(
            shingles[doc_slice], weights[doc_slice], config.bands * config.rows
        )
        bands = reduce(
            chain,
            samples.reshape(config.rows, -1),
            np.arange(config.bands, dtype=np.uint64),
        )
        vector = np.rec.fromarrays(
            [values[doc_slice][is_shared] for values in (shingles, counts, idf)],
            dtype=ENTRY_DTYPE,
        )
        yield dict(
            zip(
                _SKETCH_SCHEMA.names,
                (doc_id, weight, shared_weight, bands.view(np.int64), vector.tobytes()),
            )
        )


def meets_threshold(value, threshold):
    """Check ``value >= threshold`` for scalars, arrays or columns, tolerating floating-point error in long sums."""
    return value >= threshold * (1 - 1e-9)

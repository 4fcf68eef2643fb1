"""Deduplicate lines across documents, keeping each line only in the first document that contains it.

Only 128-bit line hashes are sorted, and the output is one compressed bitmap per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    as_lists,
    to_struct_array,
    counts_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from shelfrank.llm.corpus import deduplicate_documents, to_valid_utf8, texts_of
from shelfrank.llm.sparse_joins import sparse_left_join
from shelfrank.llm.words import rebatch_by_text_size
from shelfrank.plans.lineage import checkpointed

_LINE_HASHES_SCHEMA = "doc_id long, n_lines long, lines array<struct<high: long, low: long, position: long>>"
_SCAN_SCHEMA = "doc_id long, high long, low long, position long, is_later boolean"
_RAW_DEFLATE_WBITS = -15


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return doc_id, n_lines, n_dropped and ``keep``, a DEFLATE-compressed bitmap of the lines to keep.

    Texts are split on ``\\n``. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z. A line with at least ``min_length`` code points after trimming is kept only in the smallest
    doc_id that contains it, including any repeats within that document.

    Rows are range-partitioned by hash, document and position, so a very common line is spread over
    many tasks. Each task scans its partition in a single pass.

    Null or empty text counts as one empty line. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input produces empty output.
    """
    hashed = checkpointed(
        texts_of(docs).mapInArrow(
            partial(_hash_lines, min_length=min_length), _LINE_HASHES_SCHEMA
        )
    )
    sort_keys = ["high", "low", "doc_id", "position"]
    lines = (
        hashed.select("doc_id", F.inline("lines"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    scanned = checkpointed(lines.mapInArrow(_scan_range, _SCAN_SCHEMA))

    # A hash can span partitions, and each reports only its local first document, so resolve these globally.
    boundary_lines = scanned.where("NOT is_later").withColumn(
        "is_later",
        F.col("doc_id") > F.min("doc_id").over(Window.partitionBy("high", "low")),
    )
    dropped = (
        scanned.unionByName(boundary_lines)
        .where("is_later")
        .groupBy("doc_id")
        .agg(
            F.collect_list("position").alias("positions"),
            F.count("*").alias("n_dropped"),
        )
    )
    return (
        hashed.select("doc_id", "n_lines")
        .join(dropped, "doc_id", "left")
        .select(
            "doc_id",
            "n_lines",
            F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
            F.arrow_udf(_encode_bitmaps, "binary")("n_lines", "positions").alias(
                "keep"
            ),
        )
    )


def decode_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a compressed bitmap into a boolean mask of the lines to keep."""
    return (
        np.unpackbits(
            np.frombuffer(zlib.decompress(bitmap, _RAW_DEFLATE_WBITS), np.uint8),
            count=n_lines,
        )
        > 0
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return n_lines, n_dropped and ``doc``, the full document row with dropped lines removed from ``text``.

    Documents with no dropped lines or no bitmap are unchanged, including null text, and are usually
    not shuffled. A document whose lines are all dropped is kept with empty text.
    """
    doc_structs = deduplicate_documents(docs).select(
        "doc_id", F.struct("*").alias("doc")
    )
    text_to_filter = F.when(F.col("n_dropped") > 0, to_valid_utf8("doc.text"))
    filtered_text = F.coalesce(
        F.arrow_udf(_filter_lines, "string")(text_to_filter, "keep"), "doc.text"
    )
    return sparse_left_join(
        doc_structs, bitmaps.where("n_dropped > 0"), "doc_id"
    ).select(
        F.coalesce("n_lines", _line_count(to_valid_utf8("doc.text"))).alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.col("doc").withField("text", filtered_text).alias("doc"),
    )


def _line_count(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        counts = lines.value_lengths().to_numpy().astype(np.int64)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                keys.take(eligible).cast(pa.binary()).to_pylist(),
            )
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        hashes = to_struct_array(
            high=high, low=low, position=concat_ranges(0, counts)[eligible]
        )
        hashes_per_doc = as_lists(
            hashes, np.searchsorted(eligible, counts_to_offsets(counts))
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_lines": counts, "lines": hashes_per_doc}
        )


def _scan_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield lines already seen in an earlier document, plus first occurrences of hashes that may span partitions."""
    first_hash = prev_hash = prev_first_id = None
    for batch in filter(len, batches):
        high, low, doc_ids = (
            batch[name].to_numpy() for name in ("high", "low", "doc_id")
        )
        run_starts = mark_run_starts(high, low)
        run_ids = np.cumsum(run_starts) - 1
        first_ids = doc_ids[run_starts]
        if prev_hash == (high[0], low[0]):
            first_ids[0] = prev_first_id
        first_hash = first_hash or (high[0], low[0])
        prev_hash = (high[-1], low[-1])
        prev_first_id = first_ids[-1]
        is_duplicate = doc_ids > first_ids[run_ids]
        may_span_partitions = (run_ids == run_ids[-1]) | (
            (high == first_hash[0]) & (low == first_hash[1])
        )
        yield batch.append_column("is_later", pa.array(is_duplicate)).filter(
            is_duplicate | may_span_partitions
        )


def _encode_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    bitmaps = []
    for count, positions in zip(n_lines.to_pylist(), dropped.to_pylist()):
        keep_mask = np.ones(count, bool)
        keep_mask[positions or []] = False
        bitmaps.append(zlib.compress(np.packbits(keep_mask), wbits=_RAW_DEFLATE_WBITS))
    return pa.array(bitmaps, pa.binary())


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: str, bitmap: bytes) -> str:
        lines = text.split("\n")
        return "\n".join(compress(lines, decode_bitmap(bitmap, len(lines))))

    rows = ((text.as_py(), bitmap.as_py()) for text, bitmap in zip(texts, bitmaps))
    return pa.array(
        (text and apply_bitmap(text, bitmap) for text, bitmap in rows), pa.string()
    )

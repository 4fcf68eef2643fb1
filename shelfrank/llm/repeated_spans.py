"""Remove long passages that also occur in an earlier document, using De Bruijn graph compaction.

Each window of k words is an edge from the node for its first k - 1 words to the node for its
last k - 1, and a document is a walk along these edges. A passage shared by several documents
is a nonbranching path that all of them traverse, so it can be processed as one record:

1. Use minimizers to prune spans whose edges occur in no other document, with no false negatives.
2. Count the remaining edges and record the source (first occurrence) of each.
3. Join the repeated edges with their successors to find the endpoints of nonbranching paths.
4. Read each path at its source, and remove it from a later document only if the words match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    as_blobs,
    as_lists,
    to_struct_array,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    mark_run_starts,
    sliding,
    flatten_lists,
)
from shelfrank.llm.corpus import ExactDuplicates, texts_of
from shelfrank.llm.layout import join_counted
from shelfrank.llm.sparse_joins import split_by_bloom_filter
from shelfrank.llm.words import TokenizedTexts, rebatch_by_text_size
from shelfrank.plans.lineage import checkpointed, measure
from shelfrank.plans.parallel import union_all
from shelfrank.plans.settings import HOT_KEY_ROWS

_STRETCHES = (
    "doc_id long, stretches array<struct<minimizer: long, position: int, n_edges: int>>"
)
_STEPS = "edge long, successor long, doc_id long, position long, shards int"
_READ_PATHS = "edge long, source_id long, n_words long, shards int, digest binary"
_RESULT = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return doc_id, n_words, n_removed, the ``removed`` word ranges and the remaining ``text``.

    Words are delimited by ASCII whitespace. A word is removed if it is part of ``window`` consecutive
    words that also occur in a document with a smaller id. Windows are evaluated on the original input,
    and repeats within a single document are kept. The remaining words are joined by single spaces.

    Edges are identified by 64-bit hashes. Spans are verified with SHA-256, so a collision cannot
    cause an incorrect removal; at worst, one duplicate window is missed.

    Null or blank text has no words. Rows with a null id are dropped, rows are deduplicated by id,
    other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"A window must hold at least one word: {window}")
    texts = texts_of(docs)
    exact_duplicates = ExactDuplicates.of(texts)
    candidate_spans = _find_candidate_spans(exact_duplicates.originals, window)
    duplicate_flags = exact_duplicates.copies.frame.select(
        "doc_id", F.lit(True).alias("is_copy")
    )
    unaffected_docs, candidate_docs = split_by_bloom_filter(
        texts, measure(union_all([candidate_spans, duplicate_flags]).select("doc_id"))
    )

    # The rest is a single query plan, so all joins with the texts reuse one shuffle.
    def join_texts(df: DataFrame, how: str = "inner") -> DataFrame:
        return candidate_docs.join(df.hint("merge"), "doc_id", how)

    edge_steps = join_texts(candidate_spans).mapInArrow(
        partial(_emit_edge_steps, window=window), _STEPS
    )
    paths = _collect_per_document(
        _find_nonbranching_paths(_find_repeated_edges(edge_steps), window), "paths"
    )
    paths = join_texts(paths).mapInArrow(_read_sources, _READ_PATHS)
    docs_with_spans = join_texts(
        _collect_per_document(_find_duplicate_occurrences(edge_steps, paths), "spans"),
        "left",
    )
    flagged_docs = docs_with_spans.join(duplicate_flags.hint("merge"), "doc_id", "left")
    return union_all([flagged_docs, unaffected_docs]).mapInArrow(
        partial(_remove_spans, window=window), _RESULT
    )


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's runs of edges whose minimizer also occurs in another document.

    Equal windows have equal minimizers, so no occurrence of a repeated edge is missed. A minimizer's
    count also determines how many ``shards`` (salt buckets) its edge occurrences are split across.
    """
    runs = checkpointed(
        texts.mapInArrow(partial(_split_minimizer_runs, window=window), _STRETCHES)
    )
    runs = runs.select("doc_id", F.inline("stretches"))
    shared_minimizers = (
        runs.groupBy("minimizer")
        .agg(
            F.count("*").alias("occurrences"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .where("is_shared")
    )
    n_shards = (
        F.ceil(F.col("occurrences") / HOT_KEY_ROWS.of(texts.sparkSession))
        .cast("int")
        .alias("shards")
    )
    candidates = join_counted(runs, shared_minimizers, "minimizer").select(
        "doc_id", "position", "n_edges", n_shards
    )
    return checkpointed(_collect_per_document(candidates, "stretches"))


def _find_repeated_edges(edge_steps: DataFrame) -> DataFrame:
    """Return edges that occur in multiple documents. ``successor`` is null unless all occurrences share it."""
    return (
        edge_steps.groupBy("edge")
        .agg(
            F.count("*").alias("walks"),
            F.min(F.struct("doc_id", "position", "shards")).alias("source"),
            F.max("doc_id").alias("last_id"),
            F.when(F.min("successor") == F.max("successor"), F.min("successor")).alias(
                "successor"
            ),
        )
        .where("source.doc_id < last_id")
    )


def _find_nonbranching_paths(edges: DataFrame, window: int) -> DataFrame:
    """Return one row per maximal path, with its first edge, source location and length in words.

    Two edges are merged if the first is always followed by the second and both have the same count.
    A path starts at an edge with no merged predecessor and ends at one that branches or has no merged
    successor. Paths are contiguous in their source document, so each start is paired with the next end.
    """
    # Both sides of the join read the same edge aggregates, so Spark computes and shuffles them once.
    incoming = edges.select(
        F.col("successor").alias("edge"), "walks", F.col("source").alias("previous")
    )
    linked_edges = incoming.where("edge IS NOT NULL").join(
        edges, ["edge", "walks"], "full"
    )
    path_start = F.when(F.isnull("previous"), F.col("source"))
    path_end = F.when(F.isnull("successor"), F.coalesce("source", "previous"))
    endpoints = linked_edges.select(
        "edge", F.posexplode(F.array(path_start, path_end)).alias("is_last", "at")
    ).where("at IS NOT NULL")
    last_position = F.lead("position").over(
        Window.partitionBy("doc_id").orderBy("position", "is_last")
    )
    return (
        endpoints.select("edge", "is_last", "at.*")
        .withColumn("n_words", last_position - F.col("position") + window)
        .where("is_last = 0 AND n_words IS NOT NULL")
        .drop("is_last")
    )


def _find_duplicate_occurrences(edge_steps: DataFrame, paths: DataFrame) -> DataFrame:
    """Find where each path starts in documents after its source. The join is salted to handle frequent paths."""
    salted_steps = edge_steps.select(
        "edge", "doc_id", "position", F.pmod(F.hash("doc_id"), "shards").alias("shard")
    )
    replicated_paths = paths.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    occurrences = salted_steps.join(
        replicated_paths.hint("merge"), ["edge", "shard"]
    ).where("doc_id > source_id")
    return occurrences.select("doc_id", "position", "n_words", "digest")


def _collect_per_document(rows: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's rows into an array of structs. Assumes at most one row per word."""
    return rows.groupBy("doc_id").agg(
        F.collect_list(F.struct(*rows.drop("doc_id").columns)).alias(output_col)
    )


def _split_minimizer_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split each document into runs of edges with the same minimizer (the smallest n-gram hash in the window)."""
    ngram_size = max(1, window // 3)
    for batch in rebatch_by_text_size(batches):
        words = TokenizedTexts.verbatim(batch["text"])
        n_edges = np.maximum(words.counts - window + 1, 0)
        doc_idx = counts_to_group_ids(n_edges)
        position = concat_ranges(0, n_edges)
        min_hashes = sliding(
            sliding(words.hashes(), ngram_size), window - ngram_size + 1, np.minimum
        )
        minimizers = min_hashes[words.bounds[doc_idx] + position].view(np.int64)
        starts = np.flatnonzero(mark_run_starts(doc_idx, minimizers))
        runs = to_struct_array(
            minimizer=minimizers[starts],
            position=position[starts].astype(np.int32),
            n_edges=np.diff(starts, append=len(doc_idx)).astype(np.int32),
        )
        runs_per_doc = as_lists(
            runs, np.searchsorted(starts, counts_to_offsets(n_edges))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "stretches": runs_per_doc})


def _emit_edge_steps(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit each candidate edge with its successor, or with its bitwise complement at the end of a document."""
    for batch in rebatch_by_text_size(batches):
        words = TokenizedTexts.verbatim(batch["text"])
        edges = np.append(sliding(words.hashes(), window).view(np.int64), 0)
        doc_idx, spans = flatten_lists(batch["stretches"])
        n_edges = spans.field("n_edges").to_numpy()
        doc_idx = np.repeat(doc_idx, n_edges)
        position = concat_ranges(spans.field("position").to_numpy(), n_edges)
        word_idx = words.bounds[doc_idx] + position
        yield pa.record_batch(
            {
                "edge": edges[word_idx],
                "successor": np.where(
                    word_idx + window < words.bounds[doc_idx + 1],
                    edges[word_idx + 1],
                    ~edges[word_idx],
                ),
                "doc_id": batch["doc_id"].take(doc_idx),
                "position": position,
                "shards": np.repeat(spans.field("shards").to_numpy(), n_edges),
            }
        )


def _read_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = TokenizedTexts.verbatim(batch["text"])
        doc_idx, paths = flatten_lists(batch["paths"])
        yield pa.record_batch(
            {
                "edge": paths.field("edge"),
                "source_id": batch["doc_id"].take(doc_idx),
                "n_words": paths.field("n_words"),
                "shards": paths.field("shards"),
                "digest": _hash_spans(
                    *words.single_spaced(), *_get_word_ranges(words, doc_idx, paths)
                ),
            }
        )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = TokenizedTexts.verbatim(batch["text"])
        data, offsets = words.single_spaced()
        doc_idx, spans = flatten_lists(batch["spans"])
        starts, ends = _get_word_ranges(words, doc_idx, spans)
        is_verified = np.asarray(
            pc.equal(_hash_spans(data, offsets, starts, ends), spans.field("digest"))
        )
        start_counts, end_counts = (
            np.bincount(bounds[is_verified], minlength=len(offsets))
            for bounds in (starts, ends)
        )
        is_exact_duplicate = np.asarray(batch["is_copy"].is_valid()) & (
            words.counts >= window
        )
        is_removed = (np.cumsum(start_counts - end_counts)[:-1] > 0) | np.repeat(
            is_exact_duplicate, words.counts
        )

        sizes = np.diff(offsets)
        remaining_text = as_blobs(
            data[np.repeat(~is_removed, sizes)],
            counts_to_offsets(sizes * ~is_removed)[words.bounds],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(counts_to_offsets(is_removed)[words.bounds]),
                "removed": _to_consecutive_ranges(words, np.flatnonzero(is_removed)),
                "text": pc.ascii_rtrim(remaining_text.view(pa.string()), " "),
            }
        )


def _get_word_ranges(
    words: TokenizedTexts, text: np.ndarray, spans: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    starts = words.bounds[text] + spans.field("position").to_numpy()
    return starts, np.minimum(
        starts + spans.field("n_words").to_numpy(), words.bounds[text + 1]
    )


def _hash_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    spans = zip(offsets[starts].tolist(), offsets[ends].tolist())
    return pa.array(
        [hashlib.sha256(data[start:end]).digest() for start, end in spans], pa.binary()
    )


def _to_consecutive_ranges(
    words: TokenizedTexts, word_indices: np.ndarray
) -> pa.ListArray:
    """Group consecutive word indices into end-exclusive ranges for each document."""
    doc_idx = words.texts_of(word_indices)
    run_starts = np.flatnonzero(
        mark_run_starts(doc_idx, word_indices - np.arange(len(word_indices)))
    )
    start = word_indices[run_starts] - words.bounds[doc_idx[run_starts]]
    runs = to_struct_array(
        start=start, end=start + np.diff(run_starts, append=len(word_indices))
    )
    return as_lists(runs, np.searchsorted(word_indices[run_starts], words.bounds))

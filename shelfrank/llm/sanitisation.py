"""Redact personally identifiable information (PII) and terms that could re-identify it.

Masking an address is not enough if a rare word beside it identifies the same person. Following
Sánchez and Batet ("C-sanitized", 2016), the disclosure risk of a term t for a protected entity c is
their pointwise mutual information in the corpus, normalised by the entity's information content:

    disclosure = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

It is 0 for a term that is independent of the entity, and 1 for a term that only occurs with it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.arrays import chain, mix64, get_hash_slots
from shelfrank.llm.corpus import deduplicate_documents, to_valid_utf8, texts_of
from shelfrank.llm.identifiers import (
    PII_KINDS,
    PROTECTED,
    PII_PREFILTER_PATTERN,
    find_mentions,
)
from shelfrank.llm.layout import join_counted
from shelfrank.llm.sparse_joins import sparse_left_join, split_by_bloom_filter
from shelfrank.llm.words import (
    TokenizedTexts,
    compute_document_frequencies,
    rebatch_by_text_size,
)
from shelfrank.plans.lineage import checkpointed, materialize
from shelfrank.plans.skew import ShardedGroups, salted_join

TERM = "term"

_MENTIONS_SCHEMA = "doc_id long, kind string, start long, end long, entity binary, context long, digest binary, sketch long"
_SHINGLE_WORDS = 3
_SKETCH_BATCH_SIZE = 1024
# Sketches of unrelated texts differ in about 32 bits; those of near-duplicates in only a few.
_HAMMING_THRESHOLD = 16
_BLOOM_HASH_BITS = 25
_COUNT_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected entities and disclosure thresholds for sanitisation.

    ``protected`` lists words or phrases to redact in addition to direct identifiers. A term
    co-occurs with an entity if it appears anywhere in the same document. To discount coincidences
    and duplicates, they must co-occur in at least ``min_support`` distinct documents.
    Near-duplicates with the same ``context_words`` on each side of the entity count as one. A term
    is generalised when its disclosure reaches ``generalise_from``, and removed when it reaches
    ``remove_from``.
    """

    protected: Sequence[str] = ()
    context_words: int = 20
    min_support: int = 2
    generalise_from: float = 0.95
    remove_from: float = 1.0

    def protected_pattern(self) -> re.Pattern | None:
        longest_first = sorted(filter(None, self.protected), key=len, reverse=True)
        alternation = "|".join(map(re.escape, longest_first))
        return (
            re.compile(rf"(?<!\w)(?:{alternation})(?!\w)", re.IGNORECASE)
            if alternation
            else None
        )


def find_sensitive_spans(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return doc_id and ``spans`` (start, kind, end, replacement) for each document.

    Spans are sorted by start and kind. Offsets are in code points, end exclusive. An entity's
    replacement is the name of its kind. A disclosing term has the kind ``term`` and is flagged at
    every occurrence, even in documents without the entity. It is generalised to its ``broader`` word
    in ``taxonomy`` (word, broader), or to a placeholder if it has no safe hypernym. A removed term
    has an empty replacement.

    Null or empty texts have no spans. Rows with a null id are dropped, the rest are deduplicated by
    id, and other columns are ignored. Empty input produces an empty result.
    """
    texts = texts_of(docs)
    mentions = checkpointed(
        texts.mapInArrow(partial(_find_mentions, policy=policy), _MENTIONS_SCHEMA)
    )
    disclosing_terms = checkpointed(_find_disclosing_terms(texts, mentions, policy))
    occurrences = texts.mapInArrow(
        partial(_locate_terms, sieve=_BloomFilter.of(disclosing_terms)),
        "doc_id long, term long, start long, end long",
    )
    term_spans = join_counted(
        occurrences, _with_replacements(disclosing_terms, policy, taxonomy), "term"
    )
    entity_spans = mentions.withColumn(
        "replacement", F.format_string("[%s]", F.upper("kind"))
    )

    columns = ["doc_id", "start", "kind", "end", "replacement"]
    all_spans = entity_spans.select(columns).union(
        term_spans.withColumn("kind", F.lit(TERM)).select(columns)
    )
    all_spans = all_spans.withColumn(
        "rank", F.array_position(F.lit([*PII_KINDS, PROTECTED, TERM]), F.col("kind"))
    )
    is_entity = F.col("kind") != TERM
    max_entity_end = F.max(F.when(is_entity, F.col("end")).otherwise(0))
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rank", "kind", "end", "replacement"))
    )
    spans = (
        all_spans.withColumn(
            "hidden_to",
            max_entity_end.over(Window.partitionBy("doc_id").orderBy("start", "rank")),
        )
        .where(is_entity | (F.col("end") > F.col("hidden_to")))
        .groupBy("doc_id")
        .agg(
            F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
                "spans"
            )
        )
    )
    return (
        texts.select("doc_id")
        .join(spans.hint("merge"), "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
    )


def sanitise(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Apply the replacements from ``find_sensitive_spans`` to the documents, preserving all columns.

    Overlapping spans are merged and use the first span's replacement. Texts without spans,
    including nulls, are unchanged.
    """
    doc_structs = deduplicate_documents(docs).select(
        "doc_id", F.struct("*").alias("doc")
    )
    text_to_redact = F.when(F.size("spans") > 0, to_valid_utf8("doc.text"))
    sanitised_text = F.coalesce(
        F.arrow_udf(_replace_spans, "string")(text_to_redact, "spans"), "doc.text"
    )
    sanitised_doc = F.col("doc").withField("text", sanitised_text).alias("doc")
    return (
        sparse_left_join(doc_structs, spans.where(F.size("spans") > 0), "doc_id")
        .select(sanitised_doc)
        .select("doc.*")
    )


def _find_disclosing_terms(
    texts: DataFrame, mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return term, word, occurrences (document frequency) and maximum disclosure for terms that reach the threshold."""
    threshold = min(policy.generalise_from, policy.remove_from)
    information_content = F.log(F.lit(texts.count()) / F.col("with_entity"))
    # A more frequent term cannot reach the threshold, even if it appears in all the entity's documents.
    max_doc_frequency = F.ceil(
        F.col("with_entity") * F.exp((1 - threshold) * information_content)
    )
    entity_docs = materialize(
        _find_entity_documents(mentions, policy).withColumn(
            "ceiling", max_doc_frequency
        ),
        highest=F.max("ceiling"),
    )
    rare_terms = checkpointed(
        texts.mapInArrow(_count_terms, "term long, texts long")
        .groupBy("term")
        .agg(F.sum("texts").alias("occurrences"))
        .where(
            F.col("occurrences").between(
                policy.min_support, entity_docs.metrics["highest"] or 0
            )
        )
    )
    _, candidate_texts = split_by_bloom_filter(texts, entity_docs.select("doc_id"))
    terms = candidate_texts.mapInArrow(
        partial(_list_terms, sieve=_BloomFilter.of(rare_terms), policy=policy),
        "doc_id long, term long, word string, within binary",
    )
    is_dissimilar = (
        F.bit_count(F.bit_or("sketch").bitwiseXOR(F.bit_and("sketch")))
        >= _HAMMING_THRESHOLD
    )
    support = F.when(is_dissimilar, F.count("*")).otherwise(F.count_distinct("context"))
    disclosure = 1 + F.try_divide(
        F.log(F.col("with_both") / F.col("occurrences")), information_content
    )
    return (
        salted_join(
            entity_docs.frame,
            join_counted(terms, rare_terms, "term"),
            ShardedGroups.of(entity_docs, "doc_id"),
        )
        .where(
            (F.col("occurrences") <= F.col("ceiling"))
            & ~F.col("within").eqNullSafe(F.col("entity"))
        )
        .groupBy("entity", "with_entity", "term", "occurrences")
        .agg(
            F.min("word").alias("word"),
            F.sum("copies").alias("with_both"),
            support.alias("wordings"),
        )
        .where((F.col("wordings") >= policy.min_support) & (disclosure >= threshold))
        .groupBy("term", "occurrences")
        .agg(F.min("word").alias("word"), F.max(disclosure).alias("disclosure"))
    )


def _find_entity_documents(
    mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return one row per recurring entity and distinct text containing it, with the document count in ``copies``."""
    entity_docs = checkpointed(
        mentions.groupBy("entity", "doc_id", "digest", "sketch")
        .agg(F.xxhash64(F.sort_array(F.collect_set("context"))).alias("context"))
        .groupBy("entity", "digest", "sketch", "context")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    entity_counts = entity_docs.groupBy("entity").agg(
        F.count("*").alias("occurrences"), F.sum("copies").alias("with_entity")
    )
    recurring_entities = entity_counts.where(F.col("occurrences") >= policy.min_support)
    return join_counted(entity_docs.drop("digest"), recurring_entities, "entity").drop(
        "occurrences"
    )


def _with_replacements(
    disclosing_terms: DataFrame, policy: SanitisationPolicy, taxonomy: DataFrame | None
) -> DataFrame:
    generalisation = F.when(F.col("word").rlike("^[0-9]+$"), "[NUMBER]").otherwise(
        "[TERM]"
    )
    if taxonomy is not None:
        safe_hypernyms = (
            taxonomy.select(
                F.lower("word").alias("word"), F.lower("broader").alias("broader")
            )
            .join(
                disclosing_terms.select(F.col("word").alias("broader")),
                "broader",
                "left_anti",
            )
            .groupBy("word")
            .agg(F.min("broader").alias("broader"))
        )
        disclosing_terms = disclosing_terms.join(safe_hypernyms, "word", "left")
        generalisation = F.coalesce("broader", generalisation)
    replacement = F.when(F.col("disclosure") >= policy.remove_from, "").otherwise(
        generalisation
    )
    return disclosing_terms.select(
        "term", "occurrences", replacement.alias("replacement")
    )


@dataclass(frozen=True)
class _BloomFilter:
    """A fixed-size (4 MB), single-hash Bloom filter over terms.

    It filters out most words before the shuffle; the subsequent exact join removes false positives.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, terms: DataFrame) -> _BloomFilter:
        slots = terms.select(
            F.shiftrightunsigned("term", 64 - _BLOOM_HASH_BITS).alias("slot")
        )
        bit_blocks = slots.groupBy(F.shiftright("slot", 6)).agg(
            F.expr("bit_or(shiftleft(1L, int(slot % 64)))")
        )
        block_indices, values = (
            column.to_numpy() for column in bit_blocks.toArrow().columns
        )
        bits = np.zeros(1 << _BLOOM_HASH_BITS - 6, np.int64)
        bits[block_indices] = values
        return cls(bits)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        slots = get_hash_slots(hashes, _BLOOM_HASH_BITS)
        return np.flatnonzero(self.bits[slots >> 6] >> (slots & 63) & 1)


def _find_mentions(
    batches: Iterator[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield mentions with hashes of their context and full text. Entity values leave the task only as digests."""
    protected_pattern = policy.protected_pattern()
    if protected_pattern is None:
        batches = (
            batch.filter(pc.match_substring_regex(batch["text"], PII_PREFILTER_PATTERN))
            for batch in batches
        )
    for batch in rebatch_by_text_size(batches):
        texts = enumerate(batch["text"].to_pylist())
        mentions = [
            (row, *mention)
            for row, text in texts
            for mention in find_mentions(text, protected_pattern)
        ]
        if not mentions:
            continue
        rows, kinds, starts, ends, values = map(list, zip(*mentions))
        matched_rows, text_indices = np.unique(rows, return_inverse=True)
        matched_texts = batch["text"].take(matched_rows)
        words = TokenizedTexts.folded(matched_texts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "kind": kinds,
                "start": starts,
                "end": ends,
                "entity": list(map(_sha256_digest, values)),
                "context": _hash_contexts(
                    words,
                    text_indices,
                    np.array(starts),
                    np.array(ends),
                    policy.context_words,
                ),
                "digest": pa.array(
                    map(_sha256_digest, matched_texts.to_pylist()), pa.binary()
                ).take(text_indices),
                "sketch": pa.array(
                    map(_compute_minhash_sketch, words.shingles(_SHINGLE_WORDS)),
                    pa.int64(),
                ).take(text_indices),
            }
        )


def _sha256_digest(text: str) -> bytes:
    return hashlib.sha256(text.encode()).digest()


def _compute_minhash_sketch(shingles: np.ndarray) -> int:
    """Pack the lowest bit of each of 64 MinHash values (Li and König, "b-bit minwise hashing", 2010)."""
    minhashes = np.full(64, np.iinfo(np.uint64).max, np.uint64)
    seeds = mix64(np.arange(64, dtype=np.uint64))
    for start in range(0, len(shingles), _SKETCH_BATCH_SIZE):
        minhashes = np.minimum(
            minhashes,
            mix64(shingles[start : start + _SKETCH_BATCH_SIZE, None] ^ seeds).min(
                axis=0
            ),
        )
    return int(np.packbits(minhashes % 2 == 1).view(np.int64)[0])


def _get_mention_word_ranges(
    words: TokenizedTexts, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of each mention, end exclusive."""
    word_indices = np.arange(len(words.starts))
    # Add each text's batch offset so that code point positions are sorted across all texts.
    word_starts, word_ends = (
        offsets + words.origins[words.texts_of(word_indices)]
        for offsets in words.code_points(word_indices)
    )
    text_offsets = words.origins[rows]
    return np.searchsorted(word_ends, starts + text_offsets, "right"), np.searchsorted(
        word_starts, ends + text_offsets
    )


def _hash_contexts(
    words: TokenizedTexts,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    context_words: int,
) -> np.ndarray:
    (mention_starts, mention_ends), hashes = (
        _get_mention_word_ranges(words, rows, starts, ends),
        words.hashes(),
    )
    context_starts = np.maximum(mention_starts - context_words, words.bounds[rows])
    context_ends = np.minimum(mention_ends + context_words, words.bounds[rows + 1])
    contexts = (
        hashes[a:b].tobytes() + hashes[c:d].tobytes()
        for a, b, c, d in zip(
            context_starts, mention_starts, mention_ends, context_ends
        )
    )
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, contexts)), np.int64)


def _list_terms(
    batches: Iterator[pa.RecordBatch], sieve: _BloomFilter, policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct terms of each text that pass the Bloom filter.

    If a term occurs only inside mentions of one entity in that text, ``within`` is the entity's
    digest; otherwise it is null.
    """
    protected_pattern = policy.protected_pattern()
    for batch in rebatch_by_text_size(batches):
        words, texts = TokenizedTexts.folded(batch["text"]), batch["text"].to_pylist()
        hashes = words.hashes()
        candidate_indices = sieve.passing(hashes)
        rows = words.texts_of(candidate_indices)
        mentions = [
            (row, *mention)
            for row in np.unique(rows)
            for mention in find_mentions(texts[row], protected_pattern)
        ]
        if not mentions:
            continue
        mention_rows, _, starts, ends, values = zip(*mentions)
        entities = pa.array(
            map(_sha256_digest, values), pa.binary()
        ).dictionary_encode()
        word_entity_ids = np.full(len(hashes), -1)
        word_ranges = _get_mention_word_ranges(
            words, *map(np.array, (mention_rows, starts, ends))
        )
        for entity_id, start, end in zip(entities.indices.to_pylist(), *word_ranges):
            word_entity_ids[start:end] = entity_id
        keys = chain(hashes[candidate_indices], rows.view(np.uint64))
        word_entity_ids = word_entity_ids[candidate_indices]
        _, first_indices, group_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        term_entity_ids = word_entity_ids[first_indices]
        term_entity_ids[group_ids[word_entity_ids != term_entity_ids[group_ids]]] = -1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[first_indices]),
                "term": hashes[candidate_indices[first_indices]].view(np.int64),
                "word": words.strings().take(candidate_indices[first_indices]),
                "within": entities.dictionary.take(
                    pa.array(term_entity_ids, mask=term_entity_ids < 0)
                ),
            }
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _COUNT_BATCH_BYTES):
        words = TokenizedTexts.folded(batch["text"])
        terms, counts = compute_document_frequencies(words.hashes(), words.counts)
        yield pa.record_batch({"term": terms.view(np.int64), "texts": counts})


def _locate_terms(
    batches: Iterator[pa.RecordBatch], sieve: _BloomFilter
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = TokenizedTexts.folded(batch["text"])
        hashes = words.hashes()
        candidate_indices = sieve.passing(hashes)
        starts, ends = words.code_points(candidate_indices)
        doc_ids = batch["doc_id"].take(words.texts_of(candidate_indices))
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "term": hashes[candidate_indices].view(np.int64),
                "start": starts,
                "end": ends,
            }
        )


def _replace_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def apply_replacements(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], span["replacement"]]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    rows = (
        (text.as_py(), text_spans.as_py()) for text, text_spans in zip(texts, spans)
    )
    return pa.array(
        (text and apply_replacements(text, text_spans) for text, text_spans in rows),
        pa.string(),
    )

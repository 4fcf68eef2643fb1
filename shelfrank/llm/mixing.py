"""Upsample and downsample documents so that each source reaches its target share of training words.

Uses only built-in Spark functions. Documents are never collected by source: source sizes use
partial aggregation, and rates are either broadcast or joined with hot sources salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import deduplicate_documents, deduplicate_by_id
from shelfrank.plans.lineage import materialize
from shelfrank.plans.ordering import with_index, with_exclusive_prefix_sum
from shelfrank.plans.skew import lookup_join

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 53


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return doc_id, source and ``size``, the word count (0 for null or blank text).

    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    return deduplicate_documents(docs).select(
        "doc_id", "source", word_count.alias("size")
    )


def assign_source_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return source, source_size and weight, assigning ``weights`` round-robin.

    Sources are ordered by code point. Null is treated as a regular source and sorts last.
    """
    if not weights or min(weights) < 0:
        raise ValueError(f"Weights must be given and cannot be negative: {weights}")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.lit([float(value) for value in weights])[
        (F.col("turn") % len(weights)).cast("int")
    ]
    indexed_sources = with_index(sources, [F.asc_nulls_last("source")], "turn")
    return indexed_sources.select("source", "source_size", weight.alias("weight"))


def compute_repetition_rates(
    sources: DataFrame, budget: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """Add a ``target`` word count and sampling ``rate`` to each (source, source_size, weight) row.

    Expects one row per source, and allocates ``budget`` times the total word count by weight. Each
    target is capped at ``max_repeats`` times the source size, with the excess redistributed to the
    other sources (water-filling). No iteration is needed: with sources sorted by when they reach
    their cap, the words per unit of weight are the maximum that any source would be allocated if
    all preceding sources were capped.

    A source with no words or without a positive weight gets a target and rate of 0.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")
    cap = F.col("source_size") * float(max_repeats)
    cap_order = [
        F.try_divide(cap, F.col("weight")).asc_nulls_last(),
        F.asc_nulls_last("source"),
    ]
    ordered = with_exclusive_prefix_sum(
        sources.select("source", "source_size", weight), [], cap_order, cap, "full"
    )
    ordered = with_exclusive_prefix_sum(
        ordered, [], cap_order, F.col("weight"), "weight_before"
    )
    measured = materialize(ordered, words=F.sum("source_size"), weight=F.sum("weight"))
    total_words, total_weight = (
        measured.metrics[name] or 0 for name in ("words", "weight")
    )

    remaining_per_weight = F.try_divide(
        budget * total_words - F.col("full"), total_weight - F.col("weight_before")
    )
    words_per_weight = (
        measured.frame.where("weight > 0").agg(F.max(remaining_per_weight)).first()[0]
        or 0.0
    )
    target = F.least(cap, F.col("weight") * words_per_weight)
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return measured.frame.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def with_best_seeds(
    rates: DataFrame, sizes: DataFrame, seed: int = 0, tries: int = 32
) -> DataFrame:
    """Add the ``seed``, out of ``tries`` candidates, that samples each source closest to its target.

    With a single seed, a source with a few unevenly sized documents can be far off its target.
    Choosing among complete samples (rejective sampling; Fuller, 2009) corrects this, and barely
    changes the inclusion probability of documents that are small relative to their source. All seeds
    are evaluated in one partial aggregation. Ties go to the earliest seed, and sources without
    documents get the first one. A different ``seed`` produces different candidates.
    """
    if tries < 1:
        raise ValueError(f"At least one seed must be tried: {tries}")
    seeds = [F.lit(seed * tries + trial) for trial in range(tries)]
    keyed_rates = materialize(rates.drop("seed").select("*", _null_safe_source_key()))
    sampled_sizes = (
        F.sum(F.col("size") * _sample_copy_count(candidate)) for candidate in seeds
    )
    abs_errors = F.transform(
        F.array(*sampled_sizes), lambda size: F.abs(size - F.col("target"))
    )
    best_offsets = (
        lookup_join(
            sizes.select("doc_id", "size", _null_safe_source_key()),
            keyed_rates,
            "source_key",
        )
        .groupBy("source_key", "target")
        .agg(abs_errors.alias("misses"))
        .select(
            "source_key",
            (F.array_position("misses", F.array_min("misses")) - 1)
            .cast("int")
            .alias("seed"),
        )
    )
    best_seed = seeds[0] + F.coalesce("seed", F.lit(0))
    return (
        keyed_rates.frame.join(best_offsets, "source_key", "left")
        .withColumn("seed", best_seed)
        .drop("source_key")
    )


def repeat_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each document floor(rate) times, plus one more copy with probability rate - floor(rate).

    Sampling hashes doc_id with the source's ``seed`` in ``rates``, or with the ``seed`` argument if
    that column is absent, so it is deterministic across reruns and task retries. All columns are
    kept, and ``copy`` numbers each document's copies from 1, replacing any column of that name.
    Documents with a null id or whose source has no rate are dropped, and rows are deduplicated by
    id. Empty input produces empty output.
    """
    content_cols = [name for name in ("text",) if name in docs.columns]
    deduped = deduplicate_by_id(docs, "doc_id", *content_cols).drop("copy")
    source_seed = F.col("seed") if "seed" in rates.columns else F.lit(seed)
    keyed_rates = materialize(
        rates.select(_null_safe_source_key(), "rate", source_seed.alias("seed"))
    )
    return (
        lookup_join(
            deduped.select(
                _null_safe_source_key(), "doc_id", F.struct("*").alias("row")
            ),
            keyed_rates,
            "source_key",
        )
        .select("row", _sample_copy_count(F.col("seed")).alias("copies"))
        .where("copies > 0")
        .select("row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    )


def _sample_copy_count(seed: Column) -> Column:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(seed, F.col("doc_id").cast("long")), 64 - _DRAW_BITS
    )
    has_extra_copy = hash_bits / float(1 << _DRAW_BITS) < F.col("rate") - F.floor(
        "rate"
    )
    return (F.floor("rate") + has_extra_copy.cast("int")).cast("int")


def _null_safe_source_key() -> Column:
    """Wrap source in a struct so that null sources match when used as a join key."""
    return F.struct("source").alias("source_key")

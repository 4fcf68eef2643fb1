"""Detect benchmark contamination by searching a positional document index for benchmark n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.phrase_index import PhraseIndex, tokenize_terms


def build_benchmark_ngrams(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Split each item into n-grams of ``window`` words; a shorter item yields a single phrase."""
    if window < 1:
        raise ValueError(f"A window must hold at least one word: {window}")
    items = benchmark.select(
        F.col("item_id").alias("label"), tokenize_terms("text").alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    terms = F.slice("words", F.col("start"), window)
    return items.withColumn("start", F.explode(starts)).select(
        "label", terms.alias("terms")
    )


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return each indexed document's n-gram overlap with the ``benchmark`` (item_id, text).

    The columns are doc_id, n_words, ``hits`` (merged word spans of the n-gram matches, end exclusive),
    ``n_hit`` (the number of words in those spans) and ``items`` (the matched item ids, as sorted
    strings). A match may contain up to ``slop`` intervening words.

    Null text has no words, and an item without words matches nothing. An item with a null id still
    produces hits but is not listed; duplicate item ids are listed once. Other columns are ignored.
    If the benchmark is empty, no document has hits.
    """
    matches = index.search(build_benchmark_ngrams(benchmark, window), slop)
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    doc_hits = (
        matches.withColumn(
            "opens",
            F.when(
                F.coalesce(prev_max_end < F.col("start"), F.lit(True)), F.col("start")
            ),
        )
        .withColumn("start", F.max("opens").over(doc_window))
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"), F.collect_set("label").alias("items"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hits"),
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "items"
            ),
        )
    )
    return index.documents.join(doc_hits.hint("merge"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("hits", F.array()).alias("hits"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
    )

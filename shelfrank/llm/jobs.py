"""Jobs that run each corpus operator on a full table in a data directory and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import (
    decontamination,
    inner_products,
    line_dedup,
    mixing,
    near_duplicates,
    page_differencing,
    repeated_spans,
    sanitisation,
    toxicity,
    url_rules,
)
from shelfrank.llm.corpus import read_table, to_valid_utf8
from shelfrank.llm.identifiers import PII_KINDS
from shelfrank.llm.phrase_index import PhraseIndex
from shelfrank.plans.lineage import checkpointed
from shelfrank.plans.skew import lookup_join

# Assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
# Each rule is (verdict, host, path).
URL_RULES = (
    (url_rules.ALLOW, "com", "/"),
    (url_rules.BLOCK, "example.com", "/en/"),
    (url_rules.ALLOW, "www.example.com", "/en/"),
    (url_rules.BLOCK, "net", "/es/"),
    (url_rules.BLOCK, "net", "/fr/"),
)

_FOLDS = 5
_QUERY_EVERY = 50
_QUANTISATION_STEPS = 256


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's direct identifier counts by PII kind, plus identifier and sensitive term spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return sanitisation.find_sensitive_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and flag the one to keep per cluster."""
    clusters = near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )
    return clusters.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of doc_ids whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.fit_model(read_table(spark, data_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    scored = toxicity.score_documents(
        read_table(spark, data_dir, "documents"), fit_toxicity(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def top_inner_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Quantise embeddings to integers and return the top ``k`` inner product matches for every 50th vec_id."""

    def quantise(value: Column) -> Column:
        scaled = value.cast("double") * _QUANTISATION_STEPS
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantise)
    )
    return inner_products.top_inner_products(
        vectors.where(F.col("vec_id") % _QUERY_EVERY == 0), vectors, k
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with counts of boilerplate lines removed."""
    return page_differencing.main_texts(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_shared",
        "n_marked",
    )


def mix_sources(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    sizes = checkpointed(mixing.compute_document_sizes(docs))
    rates = mixing.compute_repetition_rates(
        mixing.assign_source_weights(sizes, SOURCE_WEIGHTS)
    )
    mixed = mixing.repeat_documents(sizes, mixing.with_best_seeds(rates, sizes, seed))
    sampled_sizes = mixed.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    keyed_sizes, keyed_rates = (
        df.withColumn("source", F.struct("source")) for df in (sizes, rates)
    )
    return (
        lookup_join(keyed_sizes, keyed_rates, "source")
        .join(sampled_sizes, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )
    )


def dedupe_lines(spark: SparkSession, data_dir: str, min_length: int = 10) -> DataFrame:
    """Deduplicate lines across documents and return line counts and a hash of each remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, min_length)
    ).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(to_valid_utf8("doc.text"), 256).alias("kept_sha256"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest matching rule and its verdict for each page URL. Unmatched pages are allowed."""
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    )
    return url_rules.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules.toDF("verdict", "host", "path")
    )


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a count and hash of the matched items."""
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    return decontamination.find_contamination(
        index, read_table(spark, data_dir, "benchmark"), window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def dedupe_passages(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Deduplicate passages across documents and return word counts and a hash of each remaining text."""
    return repeated_spans.remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window
    ).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


JOBS = {
    job.__name__: job
    for job in (
        find_personal_data,
        find_near_duplicates,
        score_toxicity,
        top_inner_products,
        extract_main_text,
        mix_sources,
        dedupe_lines,
        filter_urls,
        find_benchmark_leaks,
        dedupe_passages,
    )
}

"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight the sources.

Each stage takes the previous stage's output, including any extra columns. Rows with a null id are
dropped and rows with the same id count once. Null text is treated as empty, and empty input
produces empty output. ``sf_dir`` also contains the ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import line_dedup, mixing, near_duplicates, toxicity
from shelfrank.llm.corpus import read_table, exclude_documents
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.jobs import SOURCE_WEIGHTS, fit_toxicity
from shelfrank.llm.phrase_index import PhraseIndex
from shelfrank.plans.lineage import checkpointed, new_scratch_path


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as non-toxic by a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.filter_non_toxic_documents(docs, fit_toxicity(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document and update ``n_chars``. No documents are dropped."""
    deduped = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    doc = F.col("doc")
    if "n_chars" in docs.columns:
        length = F.length("doc.text").cast(docs.schema["n_chars"].dataType)
        doc = F.when(
            F.col("n_dropped") > 0, doc.withField("n_chars", length)
        ).otherwise(doc)
    return deduped.select(doc.alias("doc")).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a text window from any benchmark item."""
    report = find_contamination(
        PhraseIndex.build(docs), read_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(docs, report.where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight; ``copy`` indexes the copies of each document."""
    sizes = checkpointed(mixing.compute_document_sizes(docs))
    rates = mixing.compute_repetition_rates(
        mixing.assign_source_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.repeat_documents(docs, mixing.with_best_seeds(rates, sizes))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage_output = stage(spark, docs, sf_dir)
        stage_output.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_output.schema).parquet(f"{scratch_dir}/{name}")
    return docs

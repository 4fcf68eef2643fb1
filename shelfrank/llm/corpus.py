"""Input loading and normalization shared by all corpus operators.

Documents, pages and vectors are keyed by id. Rows with a null id cannot be reported and are dropped.
Rows are deduplicated by id, keeping the one whose content sorts first. Null text is treated as empty,
and invalid UTF-8 bytes are replaced with U+FFFD. Operators read only the columns they reference, so
extra columns may have any name.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.layout import join_counted
from shelfrank.llm.sparse_joins import anti_join_ids
from shelfrank.plans.lineage import MeasuredFrame, materialize, measure
from shelfrank.plans.ordering import top_per_group
from shelfrank.plans.parallel import union_all


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(df: DataFrame, key: str, *content_cols: str) -> DataFrame:
    """Return one row per non-null id. If the ids are already unique, only the ids are shuffled."""
    valid_df = df.where(F.col(key).isNotNull())
    if not valid_df.select(key).groupBy(key).count().where("count > 1").count():
        return valid_df
    packed_df = valid_df.select(key, F.struct("*").alias("row"))
    sort_keys = [
        *(F.col("row")[name] for name in content_cols),
        F.col("row").cast("string"),
    ]
    return top_per_group(packed_df, [key], sort_keys, 1).select("row.*")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping all columns."""
    return deduplicate_by_id(docs, "doc_id", "text")


def to_valid_utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def texts_of(docs: DataFrame) -> DataFrame:
    """Return a non-null ``doc_id`` and ``text`` for each document."""
    unique_docs = deduplicate_documents(
        docs.select(F.col("doc_id").cast("long"), "text")
    )
    return unique_docs.select("doc_id", to_valid_utf8("text").alias("text"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, keeping all columns."""
    return anti_join_ids(
        deduplicate_documents(docs), materialize(rejected.select("doc_id"))
    )


@dataclass(frozen=True)
class ExactDuplicates:
    """A corpus split into originals (the lowest doc_id for each text) and their exact duplicates.

    ``texts`` and ``originals`` have columns (doc_id, text); ``copies`` has (doc_id, original_id).
    """

    texts: DataFrame
    copies: MeasuredFrame
    original_count: int
    text_bytes: int

    @classmethod
    def of(cls, texts: DataFrame) -> ExactDuplicates:
        """Find exact duplicates by SHA-256 digest to avoid shuffling the text."""
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        size = F.octet_length("text").alias("size")
        total_bytes = F.coalesce(F.sum("size"), F.lit(0))
        digests = materialize(texts.select("doc_id", digest, size), total=total_bytes)
        duplicate_groups = (
            digests.frame.groupBy("digest")
            .agg(
                F.min("doc_id").alias("original_id"), F.count("*").alias("occurrences")
            )
            .where("occurrences > 1")
        )
        duplicates_df = join_counted(digests.frame, duplicate_groups, "digest").where(
            "doc_id != original_id"
        )
        duplicates = materialize(
            duplicates_df.select("doc_id", "original_id", "size"), total=total_bytes
        )
        return cls(
            texts,
            duplicates.select("doc_id", "original_id"),
            digests.rows - duplicates.rows,
            digests.metrics["total"],
        )

    @cached_property
    def originals(self) -> DataFrame:
        return anti_join_ids(self.texts, self._copy_ids)

    def for_shuffle(self) -> tuple[DataFrame, int]:
        """Return texts and their byte size, for callers that group by id and apply ``drop_duplicates_in_group``.

        If there are too many duplicate ids to broadcast, duplicates are kept and each gets a marker
        row with null text. This avoids shuffling the text again for an anti-join.
        """
        if self._copy_ids.is_small:
            return self.originals, self.text_bytes - self.copies.metrics["total"]
        return union_all([self.texts, self._copy_ids.frame]), self.text_bytes

    @cached_property
    def _copy_ids(self) -> MeasuredFrame:
        return measure(self.copies.frame.select("doc_id"))


def drop_duplicates_in_group(group: pa.Table) -> pa.Table:
    """Drop marked duplicates from a group of ``ExactDuplicates.for_shuffle`` rows; the result may be empty."""
    if not group["text"].null_count:
        return group
    duplicate_ids = group["doc_id"].filter(group["text"].is_null()).combine_chunks()
    return group.filter(pc.invert(pc.is_in(group["doc_id"], duplicate_ids)))

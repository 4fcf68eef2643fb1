"""Data generators for the corpus tests. All text, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

INSULTS = ["blockhead", "nincompoop", "dunderhead", "lummox"]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, num_partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return table(spark, texts.items(), "doc_id long, text string")


def words(rng: random.Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(words(rng, num_words, vocabulary))


def replace_random_words(
    rng: random.Random, text: str, num_edits: int, replacements: Sequence[str] = ()
) -> str:
    """Replace ``num_edits`` random words in ``text``, using unique tokens by default."""
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = (
            rng.choice(replacements) if replacements else f"x{rng.getrandbits(40)}"
        )
    return " ".join(tokens)

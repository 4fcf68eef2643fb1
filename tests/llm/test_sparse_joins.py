"""Tests that sparse joins on ID are exact and avoid shuffling most unmatched rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.corpus import ExactDuplicates
from shelfrank.llm.sparse_joins import sparse_left_join, anti_join_ids
from shelfrank.plans.lineage import checkpointed, measure
from shelfrank.plans.settings import BROADCAST_BYTES
from tests.llm.made_up import documents, table

ID_CASES = {
    "serial": list(range(3000)),
    "high bits": [n << 33 | n % 3 for n in range(3000)],
    "any": [
        -(2**63),
        2**63 - 1,
        *random.Random(1).sample(range(-(2**61), 2**61), 3000),
    ],
    "one bit": [n * (2 * 32768 - 1) for n in range(3000)],
}


@pytest.fixture(scope="module")
def tight(spark):
    """Return a session whose broadcast threshold fits 512 IDs or a two-page bitmap."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.name, 8192)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize("kind", ID_CASES)
def test_anti_join_removes_exactly_the_matching_rows(tight, kind):
    ids = ID_CASES[kind]
    rows = [(str(n), n, None, "b") for n in [None, *ids]]
    ids_to_remove = measure(
        table(tight, zip([None, *ids[::3], *ids[::6]]), "doc_id long")
    )
    result_df = anti_join_ids(
        table(tight, rows, "id string, doc_id long, page int, row string"),
        ids_to_remove,
    )
    removed_ids = set(ids[::3])
    assert result_df.columns == ["id", "doc_id", "page", "row"]
    assert sorted(result_df.collect()) == sorted(
        row for row in rows if row[1] not in removed_ids
    )


@pytest.mark.parametrize("kind", ID_CASES)
def test_left_join_populates_exactly_the_matching_rows(tight, kind):
    ids = ID_CASES[kind]
    notes = {n: str(n) for n in ids[::3]}
    left_df = table(tight, zip([None, *ids]), "key long")
    right_df = table(tight, notes.items(), "key long, note string")
    assert Counter(
        map(tuple, sparse_left_join(left_df, right_df, "key").collect())
    ) == {(n, notes.get(n)): 1 for n in [None, *ids]}


def test_anti_join_with_few_ids_preserves_column_order(spark):
    df = table(spark, [("a", 1), ("b", 2)], "`a.b` string, doc_id int")
    assert anti_join_ids(
        df, measure(table(spark, [(1,)], "doc_id long"))
    ).collect() == [("b", 2)]


@pytest.mark.parametrize(
    "count", [0, 10, 70_000], ids=["none", "few", "more than bits"]
)
def test_anti_join_handles_any_number_of_ids(tight, count):
    result_df = anti_join_ids(tight.range(70_010), measure(tight.range(count)))
    assert result_df.agg(F.count("*"), F.min("id")).first() == (70_010 - count, count)


def test_anti_join_keeps_unmatched_rows_in_original_partition(tight):
    df = checkpointed(
        tight.range(0, 60_000, numPartitions=7).withColumn(
            "home", F.spark_partition_id()
        )
    )
    result_df = checkpointed(anti_join_ids(df, measure(tight.range(0, 60_000, 10))))
    partition_ids_df = result_df.withColumn("now", F.spark_partition_id())
    assert partition_ids_df.where("home = now").count() == result_df.count() == 54_000


def test_removes_exact_duplicates_above_broadcast_threshold(tight):
    corpus = ExactDuplicates.of(
        documents(tight, {n: f"text {n % 700}" for n in range(2000)})
    )
    assert sorted(corpus.originals.collect()) == [(n, f"text {n}") for n in range(700)]

"""Tests for stored tables, CSV directories and the model store."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfrank.jobs.lifecycle import recommend_from_files
from shelfrank.sources import schemas, stored_table, versions
from shelfrank.sources.csv_files import read_csv, write_csv
from shelfrank.sources.dataset import Dataset, read_dataset, write_dataset
from shelfrank.sources.folders import Location
from shelfrank.sources.shop import Shop
from shelfrank.sources.stored_table import StoredTable, publish
from tests.compare import assert_same_rows
from tests.made_up import frame, make_reviews

ROW_SCHEMA = "key string, value int"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, deleted boolean"


def make_reviews_df(spark, *product_ids):
    return frame(
        spark,
        make_reviews(*(("U", product_id, 4) for product_id in product_ids)),
        schemas.REVIEWS_SCHEMA,
    )


def make_dataset(spark, *product_ids):
    empty_dfs = (
        schemas.create_empty_df(spark, schema)
        for schema in (schemas.PRODUCTS_SCHEMA, schemas.USERS_SCHEMA)
    )
    return Dataset(make_reviews_df(spark, *product_ids), *empty_dfs)


def test_merges_upsert_and_delete_in_order_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "_MOST_PENDING_MERGES", 3)
    table = StoredTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    table.create(frame(spark, [("a", 1), ("b", 1), (None, 1)], ROW_SCHEMA))
    table.merge(
        frame(spark, [("a", 2, True), (None, 2, False), ("c", 2, None)], CHANGE_SCHEMA),
        batch=0,
    )
    table.merge(frame(spark, [("a", 3, False), ("c", 3, True)], CHANGE_SCHEMA), batch=1)
    assert_same_rows(table.read().collect(), [("a", 3), ("b", 1), (None, 2)])
    table.merge(frame(spark, [("b", 4)], ROW_SCHEMA), batch=2)
    table.merge(frame(spark, [("b", 5)], ROW_SCHEMA), batch=2)
    assert_same_rows(table.read().collect(), [("a", 3), ("b", 4), (None, 2)])
    assert_same_rows(
        table.read(before_batch=2).collect(), [("a", 3), ("b", 1), (None, 2)]
    )
    assert all(
        "snapshot" in Path(file_path).parent.name
        for file_path in table.read().inputFiles()
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ROW_SCHEMA).replace(
        frame(spark, [("a", 1)], ROW_SCHEMA)
    )
    with pytest.raises(Exception, match="broken on purpose"):
        table.replace(
            table.read().withColumn(
                "key", F.raise_error("broken on purpose").cast("string")
            )
        )
    assert table.read().collect() == [("a", 1)]
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert table.read().collect() == [("a", 2)]


def test_write_does_not_list_full_commit_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "_MARKERS_PER_PAGE", 10)
    for batch_id in range(95):
        with versions.Versions(spark, str(tmp_path)).new("append", batch_id):
            pass
    listed_entries, list_names = set(), Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda path: listed_entries.update(list_names(path)) or list_names(path),
    )
    table = StoredTable(spark, str(tmp_path), ROW_SCHEMA).append(
        frame(spark, [("a", 1)], ROW_SCHEMA), batch=95
    )
    assert table.holds_batch(3) and table.holds_batch(95) and not table.holds_batch(96)
    assert len(listed_entries) < 20


def test_json_output_distinguishes_null_from_empty_string(spark, tmp_path):
    publish(frame(spark, [("", None)], ROW_SCHEMA), str(tmp_path), "json")
    lines = [
        line
        for file in tmp_path.rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [{"key": "", "value": None}]


def test_export_skips_existing_dataset_unless_overwrite_is_set(
    spark, awkward_shop, tmp_path
):
    full_dataset = Shop(spark, awkward_shop).dataset
    small_dataset = full_dataset._replace(reviews=make_reviews_df(spark, "A"))
    path = str(tmp_path)
    assert write_dataset(full_dataset, path)
    assert not write_dataset(small_dataset, path)
    assert read_dataset(spark, path).reviews.count() == full_dataset.reviews.count()
    assert write_dataset(
        read_dataset(spark, path)._replace(reviews=small_dataset.reviews),
        path,
        overwrite=True,
    )
    assert read_dataset(spark, path).users.count() == full_dataset.users.count()
    assert (
        spark.read.csv(
            f"{path}/reviews.csv", schemas.REVIEWS_SCHEMA, header=True
        ).collect()
        == small_dataset.reviews.collect()
    )


def test_exported_files_are_standard_csv(spark, awkward_shop, tmp_path):
    dataset = Shop(spark, awkward_shop).dataset
    write_dataset(dataset._replace(users=dataset.users.repartition(3)), str(tmp_path))
    records = []
    for part_file in (tmp_path / "users.csv").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == ["user_id", "username"]
        records += rows
    assert_same_rows(records, dataset.users.fillna("").collect())


def test_booleans_are_written_in_format_required_for_verified_bonus(spark, tmp_path):
    path = str(tmp_path / "flags")
    write_csv(
        frame(spark, [(1, True), (2, False), (3, None)], "n int, verified boolean"),
        path,
    )
    result_df = read_csv(spark, path, "n int, verified string")
    assert_same_rows(result_df.collect(), [(1, "True"), (2, "False"), (3, None)])


def test_jobs_run_on_external_csv_files(spark, tmp_path):
    # Synthetic files with CRLF line endings, as written by external tools.
    files = {
        "reviews": "a,b,c,d,e,f\r\nR1,U1,A,4,0,False\r\nR2,U2,A,2,0,True\r\nR3,U2,B,3,0,True\r\n",
        "products": 'a,b,c,d\r\nA,Lamp,Home,1\r\nB,"Kite, red",Toys,2.5\r\n',
        "users": "a,b\r\nU1,one\r\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    recommendations_df = recommend_from_files(spark, str(tmp_path), user_id="U1")
    assert recommendations_df.collect() == [
        (1, "B", "Kite, red", "Toys", 2.5, 8.75, 0.5, 4.375)
    ]
    assert Shop(spark, str(tmp_path)).users.collect() == [("U1", "one")]
    assert not write_dataset(Shop(spark, str(tmp_path)).dataset, str(tmp_path))

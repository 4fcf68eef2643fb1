"""Tests that skew-safe operations match their standard Spark equivalents and distribute hot keys."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import significant
from shelfrank.jobs import catalogue, graph
from shelfrank.plans.lineage import (
    materialize,
    measure,
    new_scratch_path,
    get_shared_dir,
)
from shelfrank.plans.ordering import (
    repeat_rows,
    top_per_group,
    with_exclusive_prefix_sum,
)
from shelfrank.plans.skew import ShardedGroups, lookup_join
from shelfrank.plans.tiles import tiled_join
from tests.compare import assert_same_rows
from tests.made_up import frame


def skewed(session):
    """Return a skewed DataFrame in which a third of the keys are "hot" and another third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 100) END AS key"
    return session.range(1500).selectExpr("id", key_expr)


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_hot_keys_are_split_into_small_shards(cluster):
    groups = ShardedGroups.of(skewed(cluster), "key")
    assert {row.key for row in groups.hot.collect()} == {"hot", None}
    shards = groups.split(skewed(cluster)).groupBy(*groups.shard_keys).count()
    assert shards.agg(F.max("count")).first()[0] < 50


def test_sharded_group_totals_match_window_sum(cluster):
    df = skewed(cluster)
    actual = ShardedGroups.of(df, "key").with_totals(df, total=F.sum("id"))
    expected = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_same_rows(actual.collect(), expected.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(cluster, how):
    df = skewed(cluster)
    lookup_df = frame(
        cluster, [("hot", 1), ("hot", 2), ("5", 3), (None, 4)], "key string, value int"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_table_is_broadcast_only_below_threshold(spark, cluster, capsys):
    for session, expected in ((spark, True), (cluster, False)):
        joined = lookup_join(session.range(10), session.range(5), "id")
        assert ("BroadcastHashJoin" in capture_plan(joined, capsys)) == expected


def test_size_estimate_includes_string_and_array_bytes(spark):
    df = frame(
        spark,
        [("é" * 500, ["x" * 2000]), (None, None)],
        "text string, texts array<string>",
    )
    for measured in (measure(df), materialize(df)):
        assert measured.rows == 2 and 3000 < measured.size < 3100


@pytest.mark.parametrize("group", [[], ["key"]])
def test_exclusive_prefix_sum_matches_window_sum(cluster, group):
    df = skewed(cluster)
    actual = with_exclusive_prefix_sum(df, group, [F.desc("id")], F.col("id"), "before")
    expected_sum = F.sum("id").over(
        Window.partitionBy(*group).orderBy(F.desc("id"))
    ) - F.col("id")
    assert_same_rows(actual.collect(), df.withColumn("before", expected_sum).collect())


def test_small_top_k_limit_is_applied_before_shuffle(spark, capsys):
    plan = capture_plan(top_per_group(skewed(spark), ["key"], ["id"], 999), capsys)
    assert "WindowGroupLimit" in plan and "999, Partial" in plan
    assert "TakeOrderedAndProject" in capture_plan(
        top_per_group(skewed(spark), [], ["key"], 999), capsys
    )


def test_large_top_k_returns_all_requested_rows(cluster):
    top_df = top_per_group(skewed(cluster), [], [F.desc("id")], 1200).select(
        "position", "id"
    )
    assert_same_rows(top_df.collect(), [(n, 1500 - n) for n in range(1, 1201)])


def test_repeat_rows_produces_exact_counts(spark):
    df = frame(spark, [(-1,), (0,), (1,), (4096,), (9000,)], "times int")
    counts = (
        repeat_rows(df, F.col("times"), "n")
        .groupBy("times")
        .agg(F.count("n"), F.sum("n"))
    )
    assert_same_rows(
        counts.collect(), [(n, n, n * (n + 1) // 2) for n in (1, 4096, 9000)]
    )


def test_tiled_join_emits_each_pair_once_with_bounded_tile_size(cluster):
    df = cluster.range(100).selectExpr("id", "'hot' AS key", "100 AS size")
    pairs = tiled_join(
        df, df, key="key", member="id", group_size="size", largest=100, work=10_000
    )
    assert (
        pairs.count()
        == pairs.select("left.id", "right.id").distinct().count()
        == 10_000
    )
    assert pairs.groupBy("_row", "_column").count().agg(F.max("count")).first()[0] < 400


def test_significant_digit_rounding_matches_python_formatting(spark):
    values = [
        0.0,
        0.1 + 0.2,
        -1234.56789012,
        9.9999999996,
        1e-15 / 3,
        123456789012.0,
        1e-320,
    ]
    rounded = (
        frame(spark, [(v,) for v in values], "x double")
        .select(significant("x"))
        .collect()
    )
    assert [row[0] for row in rounded] == pytest.approx(
        [float(f"{v:.8e}") for v in values], rel=1e-15, abs=0
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_shop, capsys):
    plan = capture_plan(graph.seen_products(spark, small_shop), capsys)
    assert "ReadSchema: struct<user_id:string,product_id:string>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(product_id)]" in plan


def test_product_search_uses_equi_join(spark, small_shop, capsys):
    plan = capture_plan(catalogue.search_products(spark, small_shop), capsys)
    assert "HashJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan

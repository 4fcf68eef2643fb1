"""Tests for the corpus jobs and pipeline on sample data, edge cases and empty tables."""

from __future__ import annotations

import hashlib
import html
import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfrank.llm import jobs, jobs_sql
from shelfrank.llm.corpus import read_table
from tests.compare import assert_same_table, create_duckdb_connection
from tests.llm.made_up import INSULTS, replace_random_words, generate_text, table
from tests.llm.test_sanitisation import reference_identifiers

JOB_NAMES = list(jobs.JOBS)
DOCUMENT_JOBS = [
    name
    for name in JOB_NAMES
    if name not in ("top_inner_products", "extract_main_text", "filter_urls")
]
STAGES = dict(corpus_pipeline.STAGES)
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
# Column names the operators use internally, added to the inputs to test for collisions.
CONFLICTING_COLUMNS = "count row doc size score spans keep class_id n_dropped n_words rate copy position draw _shards".split()
TOXIC, SHARED_LINE, NEAR_COPY, LEAK, LONG = range(1000, 1005)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    texts = {doc_id: generate_text(rng, 120, 400) for doc_id in range(200)}
    texts |= {
        doc_id: replace_random_words(rng, texts[doc_id], 4, INSULTS)
        for doc_id in range(160, 200)
    }
    benchmark_text = generate_text(rng, 14)
    texts |= {
        TOXIC: replace_random_words(rng, generate_text(rng, 80, 400), 4, INSULTS),
        SHARED_LINE: f"{texts[0]}\nan own line",
        NEAR_COPY: replace_random_words(rng, texts[1], 1),
        LEAK: f"{generate_text(rng, 40)} {benchmark_text.upper()}",
        LONG: f"{generate_text(rng, 300_000)} {'x' * 1_000_000}",
        -(2**63): None,
    }
    sources = ["a", "a", "b", None]
    rows = [
        (doc_id, text, None, sources[doc_id % 4], text and len(text))
        for doc_id, text in texts.items()
    ]
    return {
        "documents": [
            *rows,
            rows[2],
            (3, "zzz sorts after the other text of this id", "en", "c", None),
            (None,) * 5,
        ],
        "labels": [(doc_id, int(doc_id >= 160)) for doc_id in range(200)],
        "benchmark": [(1, benchmark_text), (None, None)],
    }


def write_corpus(spark, folder, tables) -> str:
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.create_map(F.lit(1), F.lit(2)))
    for name, schema in SCHEMAS.items():
        df = table(spark, tables.get(name, []), schema).withColumns(extra_columns)
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def folders(spark, small_shop, tmp_path_factory):
    datasets = {"odd": make_edge_case_tables(), "empty": {}}
    paths = {
        name: write_corpus(spark, tmp_path_factory.mktemp(name), datasets[name])
        for name in datasets
    }
    return {"sample": small_shop} | paths


@pytest.fixture(scope="module")
def result(spark, folders):
    """Run all cases concurrently, since a single job on so few rows leaves most cores idle."""

    def run_case(name: str, folder: str):
        if name in STAGES:
            return STAGES[name](
                spark, read_table(spark, folder, "documents"), folder
            ).toArrow()
        return (corpus_pipeline.run if name == "run" else getattr(jobs, name))(
            spark, folder
        ).toArrow()

    cases = {
        "odd": ["run", *STAGES, *DOCUMENT_JOBS],
        "empty": ["run", *JOB_NAMES],
        "sample": JOB_NAMES,
    }
    with ThreadPoolExecutor(5) as pool:
        futures = {
            (name, dataset): pool.submit(run_case, name, folders[dataset])
            for dataset in cases
            for name in cases[dataset]
        }
    return lambda name, dataset: futures[name, dataset].result()


@pytest.mark.parametrize(
    "name", [name for name in JOB_NAMES if hasattr(jobs_sql, name.upper())]
)
def test_job_matches_reference_sql(result, small_shop, name):
    expected = (
        create_duckdb_connection(small_shop)
        .sql(getattr(jobs_sql, name.upper()))
        .to_arrow_table()
    )
    assert_same_table(result(name, "sample"), expected)


def test_identifier_counts_and_hashes_match_reference(result, small_shop):
    texts = dict(
        create_duckdb_connection(small_shop)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    rows = result("find_personal_data", "sample").to_pylist()
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        expected_spans = sorted(
            reference_identifiers(texts[row["doc_id"]]), key=lambda span: span[1]
        )
        serialised_spans = [":".join(map(str, span)) for span in expected_spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row["spans"].split(","))
        assert row["n_ip"] == sum(kind == "ip" for kind, _, _ in expected_spans)


def test_extracts_full_article_text(result, small_shop):
    pages = dict(
        create_duckdb_connection(small_shop)
        .sql("SELECT page_id, html FROM pages")
        .fetchall()
    )
    rows = result("extract_main_text", "sample").to_pylist()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", pages[row["page_id"]], re.DOTALL
        )[1]
        assert row["text"] == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_mix_size_is_close_to_budget(result):
    rows = result("mix_sources", "sample").to_pylist()
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
    assert sum(row["taken"] for row in rows) == pytest.approx(
        1.5 * sum(row["size"] for row in rows), rel=0.1
    )


def test_sampled_size_per_source_is_close_to_target(spark, medium_shop):
    sources = (
        jobs.mix_sources(spark, medium_shop)
        .groupBy("source_size", "target")
        .agg(F.sum("taken"))
        .collect()
    )
    assert [taken for _, _, taken in sources] == pytest.approx(
        [target for _, target, _ in sources], rel=0.05
    )


def test_detects_toxicity_in_held_out_documents(spark, medium_shop):
    scored_df = jobs.score_toxicity(spark, medium_shop).join(
        read_table(spark, medium_shop, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        map(tuple, scored_df.where("held_out").select("toxic", "predicted").collect())
    )
    assert (
        confusion_matrix[0, 1] == 0
        and confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    )


def test_held_out_labels_do_not_leak_into_training(spark, result, tmp_path):
    tables = make_edge_case_tables()
    held_out_ids = {
        row["doc_id"]
        for row in result("score_toxicity", "odd").to_pylist()
        if row["held_out"]
    }
    tables["labels"] = [
        (doc_id, 1 - toxic if doc_id in held_out_ids else toxic)
        for doc_id, toxic in tables["labels"]
    ]
    flipped_label_scores = (
        jobs.score_toxicity(spark, write_corpus(spark, tmp_path, tables))
        .select("doc_id", "score")
        .toArrow()
    )
    assert_same_table(
        flipped_label_scores,
        result("score_toxicity", "odd").select(["doc_id", "score"]),
    )


@pytest.mark.parametrize("name", ["mix_sources", "filter_urls"])
def test_native_jobs_do_not_start_python_workers(spark, small_shop, monkeypatch, name):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert getattr(jobs, name)(spark, small_shop).collect()


@pytest.mark.parametrize("name", ["run", *JOB_NAMES])
def test_empty_input_returns_no_rows(result, name):
    assert result(name, "empty").num_rows == 0


@pytest.mark.parametrize("name", DOCUMENT_JOBS)
def test_edge_case_input_returns_one_row_per_id(result, name):
    ids = {row[0] for row in make_edge_case_tables()["documents"]} - {None}
    assert sorted(result(name, "odd")["doc_id"].to_pylist()) == sorted(ids)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("toxicity", {TOXIC, *range(160, 200)}),
        ("line_dedup", set()),
        ("near_dedup", {NEAR_COPY, SHARED_LINE}),
        ("decontamination", {LEAK}),
    ],
)
def test_stage_changes_only_expected_rows(result, stage, dropped):
    expected = {
        row[0]: row
        for row in reversed(make_edge_case_tables()["documents"])
        if row[0] not in {None, *dropped}
    }
    if stage == "line_dedup":
        expected[SHARED_LINE] = (SHARED_LINE, "an own line", None, "a", 11)
    actual = [tuple(row.values()) for row in result(stage, "odd").to_pylist()]
    assert sorted(actual) == sorted(
        (*row, *[[(1, 2)]] * len(CONFLICTING_COLUMNS)) for row in expected.values()
    )


def test_pipeline_mixes_documents_that_pass_all_stages(result):
    copy_counts = Counter(result("run", "odd")["doc_id"].to_pylist())
    assert not copy_counts.keys() & {TOXIC, NEAR_COPY, LEAK, None, *range(160, 200)}
    assert copy_counts.keys() >= {LONG, SHARED_LINE, *range(160)} and set(
        copy_counts.values()
    ) == {1, 2}
    assert set(result("mixing", "odd")["copy"].to_pylist()) == {1, 2}

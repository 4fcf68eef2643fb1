"""Tests that the corpus jobs return the same rows when shuffle output is partially lost and recomputed."""

from __future__ import annotations

import pytest

import corpus_pipeline
from shelfrank.llm import jobs
from shelfrank.plans.parallel import run_concurrently
from tests.compare import assert_same_table
from tests.llm.conftest import MULTI_PARTITION_CONF
from tests.losses import losing_shuffle_output

JOBS = jobs.JOBS | {"pipeline": corpus_pipeline.run}


@pytest.fixture(scope="module")
def runs(spark, small_shop):
    session = spark.newSession()
    for key, value in MULTI_PARTITION_CONF.items():
        session.conf.set(key, value)

    def run_all():
        job_runners = (
            lambda job=job: job(session, small_shop).toArrow() for job in JOBS.values()
        )
        return dict(zip(JOBS, run_concurrently(session, *job_runners)))

    baseline_results = run_all()
    with losing_shuffle_output(session) as affected_shuffle_ids:
        recovered_results = run_all()
    assert len(affected_shuffle_ids) > len(JOBS)
    return baseline_results, recovered_results


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(runs, name):
    baseline_results, recovered_results = runs
    assert_same_table(recovered_results[name], baseline_results[name])

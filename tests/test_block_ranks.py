"""Tests that PageRank exchanges values between blocks without reshuffling the baskets."""

from __future__ import annotations

import pyarrow as pa
import pytest
from shelfrank.jobs.common import load_baskets
from shelfrank.operators.pagerank import compute_converged_ranks
from shelfrank.plans.packed import unpack
from shelfrank.plans.settings import BROADCAST_BYTES


def test_product_ids_are_not_checkpointed_every_iteration(
    spark, awkward_shop, monkeypatch
):
    df_class, checkpoints = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )

    def count_id_copies(iterations):
        checkpoints.clear()
        assert (
            compute_converged_ranks(load_baskets(spark, awkward_shop), 0.0, iterations)[
                1
            ]
            == iterations
        )
        packed = [
            column
            for df in checkpoints
            for column in df.toArrow().columns
            if column.type == pa.binary()
        ]
        return sum(
            "id" in unpack([value]).column_names
            for column in packed
            for value in column.drop_null()
        )

    assert count_id_copies(3) == count_id_copies(1)

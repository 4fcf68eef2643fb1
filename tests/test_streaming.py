"""Tests for streaming jobs: window finalization, state eviction and per-batch output."""

from __future__ import annotations

import pytest
from shelfrank.plans.lineage import materialize
from shelfrank.sources import schemas
from shelfrank.streaming.activity import BoundedLatenessActivity
from shelfrank.streaming.graph import LiveTotals
from tests.made_up import (
    make_edge_case_tables,
    make_event,
    frame,
    make_reviews,
    write_shop,
)


def test_daily_window_is_finalized_and_evicted_after_lateness_bound(spark, tmp_path):
    def make_add_event(event_id, hour, arrival):
        return make_event(
            event_id,
            "add",
            (f"R{event_id}", "U", "A", event_id, 0, "False"),
            hour,
            arrival,
        )

    job = BoundedLatenessActivity(
        spark,
        str(tmp_path),
        frame(spark, [("A", "Lamp", None, 1.0)], schemas.PRODUCTS_SCHEMA),
    )
    batches = [
        [
            make_add_event(1, hour=2, arrival=26),
            make_add_event(2, hour=2, arrival=26.5),
            make_add_event(3, hour=23.9, arrival=47.9),
        ],
        [make_add_event(4, hour=60, arrival=48)],
        [
            make_add_event(1, hour=2, arrival=26),
            make_add_event(2, hour=2, arrival=26.5),
            make_add_event(4, hour=60, arrival=48),
        ],
    ]
    states = []
    for batch_id, events in enumerate(batches):
        job.write_batch(
            materialize(frame(spark, events, schemas.REVIEW_FEED_SCHEMA)), batch_id
        )
        states.append(
            (
                {row.event_id for row in job.open_events.read().collect()},
                job.closed_days.read().count(),
            )
        )
    assert states == [({1, 3}, 0), ({4}, 1), ({4}, 1)]
    assert [row[2:] for row in sorted(job.result().collect())] == [
        (2, 1, 2.0, 1),
        (1, 1, 4.0, 0),
    ]


def test_streaming_query_publishes_totals_after_each_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = LiveTotals(spark, str(tmp_path / "job"))
    reviews_stream = spark.readStream.schema(schemas.REVIEWS_SCHEMA).parquet(
        str(input_dir)
    )
    query = job.start(reviews_stream, processingTime="100 milliseconds")
    published_totals = []
    try:
        for review in make_reviews(("U", "B", 1), ("U", None, 1), ("U", "A", 1)):
            frame(spark, [review], schemas.REVIEWS_SCHEMA).coalesce(1).write.mode(
                "append"
            ).parquet(str(input_dir))
            query.processAllAvailable()
            published_totals.append(job.result().first())
    finally:
        query.stop()
    assert published_totals == [(1, 1, 1, 0), (1, 2, 2, 0), (1, 3, 3, 2)]

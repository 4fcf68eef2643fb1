"""Versioned outputs: each write adds an immutable version instead of overwriting in place.

Each version is written to its own directory and is committed by creating an empty marker file
with the same name under ``_committed``. Readers therefore never see partial writes, and a job can
read the output it is replacing. No renames or deletes are needed, which object stores cannot do
atomically. Markers are paginated so the latest can be found without a full listing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfrank.sources.folders import Location

SNAPSHOT = "snapshot"
_NO_BATCH = "none"
_MARKERS_PER_PAGE = 100


@dataclass(frozen=True)
class Version:
    """A committed version. ``batch`` is the ID of the streaming micro-batch that wrote it, if any."""

    number: int
    kind: str
    batch: int | None
    path: str


class Versions:
    """The commit log for one output directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        self._markers = self._folder / "_committed"

    def newest_first(self) -> Iterator[Version]:
        for page in reversed(self._markers.names()):
            yield from map(self._parsed, reversed((self._markers / page).names()))

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    @contextmanager
    def new(self, kind: str = SNAPSHOT, batch: int | None = None) -> Iterator[str]:
        """Yield an unused path, and commit it as the next version if the block succeeds."""
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        batch_label = _NO_BATCH if batch is None else batch
        version_name = f"{number:010d}-{kind}-{batch_label}-{uuid.uuid4().hex[:12]}"
        yield (self._folder / version_name).path
        (self._markers / f"{number // _MARKERS_PER_PAGE:08d}" / version_name).create()

    def _parsed(self, version_name: str) -> Version:
        number, kind, batch_label, _ = version_name.split("-")
        batch = None if batch_label == _NO_BATCH else int(batch_label)
        return Version(int(number), kind, batch, (self._folder / version_name).path)

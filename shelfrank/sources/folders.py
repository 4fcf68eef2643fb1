"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path to a file or directory, which need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolved()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._resolved()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        file_system, path = self._resolved()
        stream = file_system.create(path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self) -> str:
        file_system, path = self._resolved()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
        finally:
            stream.close()

    def make_folder(self) -> None:
        file_system, path = self._resolved()
        file_system.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        (file_system, source_path), (_, target_path) = (
            self._resolved(),
            target._resolved(),
        )
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(
            source_path, target_path
        ):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def unused(self, prefix: str) -> Location:
        """Return a unique path inside this directory."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def staged_in(self, staging_dir: Location) -> Iterator[str]:
        """Yield a temporary path in ``staging_dir``, then move it to this location if the block succeeds."""
        temp_location = staging_dir.unused("draft")
        yield temp_location.path
        temp_location.move_to(self)

    def _resolved(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(str(self.path))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

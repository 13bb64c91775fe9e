"""Path operations and atomic writes on Hadoop-compatible file systems."""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made_here = False

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @functools.cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @functools.cached_property
    def _fs(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def create(self, write_fn: Callable[[str], None]) -> None:
        """Create this path with ``write_fn``, without staging. It must be private to the caller."""
        if self.exists():
            raise FileExistsError(self.path)
        write_fn(self.path)
        self._made_here = True

    def publish(self, write_fn: Callable[[str], None]) -> bool:
        """Write atomically by calling ``write_fn`` on a sibling staging path and renaming it.

        Returns False without calling ``write_fn`` if this path already exists. Nothing is ever
        overwritten, and an interrupted write leaves only a hidden path that Spark readers ignore.
        """
        if self.exists():
            return False
        parent = self._path.getParent().toString() or "."
        staging = Location(self.spark, f"{parent}/_staging-{uuid.uuid4().hex}")
        write_fn(staging.path)
        if self.exists() or not self._fs.rename(staging._path, self._path):
            raise OSError(
                f"could not publish {self.path}; is a second job writing there?"
            )
        self._made_here = True
        return True

    def discard(self) -> None:
        """Delete this path if this instance created it. Pre-existing data is left untouched."""
        if self._made_here:
            self._fs.delete(self._path, True)
            self._made_here = False

    def publish_bytes(self, content: bytes) -> bool:
        """Atomically write a small file unless it already exists."""

        def write_content(path: str) -> None:
            stream = self._fs.create(Location(self.spark, path)._path, False)
            try:
                stream.write(content)
            finally:
                stream.close()

        return self.publish(write_content)

    def publish_json(self, value: Any) -> bool:
        """Atomically write a small JSON file unless it already exists."""
        return self.publish_bytes(json.dumps(value).encode())

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes())

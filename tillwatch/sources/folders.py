"""A minimal wrapper around the Hadoop FileSystem API for any Hadoop-compatible storage."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified location, including the scheme, as in Spark's file paths."""
        return self._fs.makeQualified(self._to_path(self.location)).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def create(self, name: str = "") -> None:
        """Create this directory, or a subdirectory if ``name`` is given."""
        self._fs.mkdirs(self._entry(name))

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        self._fs.deleteOnExit(self._entry(name))
        return self.path(name)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of the paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._entry(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The target must not already exist."""
        target = self._entry(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._entry(name), target):
            raise OSError(f"cannot move {self.path(name)} to {self.path(new_name)}")

    def touch_in_order(self, pattern: str) -> None:
        """Touch numbered files so that their modification times increase in numeric order."""
        for name in sorted(self.names(pattern), key=len):
            time.sleep(0.001)
            self._fs.setTimes(self._entry(name), time.time_ns() // 1_000_000, -1)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def committing(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden subdirectory to write to, and rename it to ``name`` on success."""
        # Spark's file sources skip directories whose name starts with a dot.
        pending = f".pending/{uuid.uuid4().hex}"
        yield Folder(self._spark, self.path(pending))
        self.move(pending, name)

    def _entry(self, name: str):
        return self._to_path(self.path(name))

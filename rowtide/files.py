"""Directory utilities for Hadoop-compatible file systems: JSON metadata files and atomic publishing."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration.

    Publishing relies on atomic renames, as Spark's streaming checkpoints do, and assumes a single
    writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> HadoopDirectory:
        return HadoopDirectory(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def partitions(self, column: str) -> list[str]:
        """Return the partition values from the `column=value` subdirectories."""
        if not self.exists():
            return []
        prefix = f"{column}="
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def numbers(self, column: str) -> list[int]:
        """Return the partition values of `column` as integers, in ascending order."""
        return sorted(map(int, self.partitions(column)))

    def read_note(self, name: str) -> dict | None:
        """Read a JSON metadata file, or return None if it doesn't exist."""
        if not self.holds(name):
            return None
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, metadata: dict) -> None:
        """Write a new JSON metadata file."""
        self.write_file(name, json.dumps(metadata).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Write a new small file atomically, so readers never see partial content."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(temp_path, self._entry(name))

    def read_mark(self, name: str) -> int | None:
        """Return the marker value last set by `move_mark`, or None if it is unset."""
        return max(self.numbers(name), default=None)

    def move_mark(self, name: str, value: int) -> None:
        """Set a marker's value. It is encoded in an empty subdirectory's name, so an update is one atomic rename."""
        current_value = self.read_mark(name)
        if current_value is None:
            self._fs.mkdirs(self._entry(f"{name}={value}"))
        elif current_value != value:
            self._rename(
                self._entry(f"{name}={current_value}"), self._entry(f"{name}={value}")
            )

    def publish_as(self, target: HadoopDirectory) -> None:
        """Rename this directory to `target`, which must not already exist."""
        self._rename(self._path, target._path)

    def move(self, name: str, target: HadoopDirectory, new_name: str) -> None:
        """Move a file or subdirectory into `target` as `new_name`, which must not already exist."""
        self._rename(self._entry(name), target._entry(new_name))

    @contextmanager
    def temporary(self) -> Iterator[HadoopDirectory]:
        """Yield a hidden temporary subdirectory. Any unpublished contents are deleted when the context exits."""
        temp_dir = self._new_subfolder()
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_dir._path, True)

    def temporary_until_exit(self) -> HadoopDirectory:
        """Create a hidden temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._new_subfolder()
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    def _new_subfolder(self) -> HadoopDirectory:
        subdir = self / f"_work-{uuid.uuid4().hex}"
        self._fs.mkdirs(subdir._path)
        return subdir

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")

    def _rename(self, source, target) -> None:
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        if not self._fs.rename(source, target):
            raise OSError(
                f"could not rename {source.toString()} to {target.toString()}"
            )

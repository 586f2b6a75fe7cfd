"""File system operations that Spark's readers and writers do not provide."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DRAFT_SUFFIX = ".draft"


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size_of(self, path: str) -> int:
        """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._fs.listStatus(self._path(directory))
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def files_under(self, directory: str) -> Iterator[tuple[str, str, int]]:
        """Recursively yield the URI, name and modification time (ms) of each file, including empty files.

        Like Spark's readers, this skips hidden paths and files that are still being copied.
        """
        for status in self._fs.listStatus(self._path(directory)):
            path = status.getPath().toString()
            name = path.rpartition("/")[2]
            if (
                name.startswith(".")
                or name.endswith("._COPYING_")
                or name.startswith("_")
                and "=" not in name
            ):
                continue
            if status.isDirectory():
                yield from self.files_under(path)
            else:
                yield self._path(
                    path
                ).toUri().toString(), name, status.getModificationTime()

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def touch(self, path: str) -> None:
        """Update a file's modification time so it is later than that of any previously touched file."""
        time.sleep(0.002)
        self._fs.setTimes(self._path(path), time.time_ns() // 1_000_000, -1)

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_if_present(self, source: str, target: str) -> None:
        """Move a path idempotently: do nothing if ``source`` is missing or ``target`` already exists."""
        if self.exists(source) and not self.exists(target):
            self.make_folder(target.rpartition("/")[0])
            self.move(source, target)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str = "") -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}{DRAFT_SUFFIX}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory under ``parent`` that is deleted on success and kept on failure."""
        temp_dir = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        yield temp_dir
        self._fs.delete(self._path(temp_dir), True)

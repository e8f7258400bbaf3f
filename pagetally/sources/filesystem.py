"""File operations used by jobs, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's path, size in bytes, and modification time in epoch milliseconds."""

    path: str
    size: int
    modified_ms: int


class WorkFolder(NamedTuple):
    """A temporary directory created by this run. This module cannot delete anything else."""

    name: str
    path: str
    discard: Callable[[], object]


def escape_glob(path: str) -> str:
    """Escape characters that Spark readers would interpret as glob wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark readers skip a file or directory with this name."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under `path`, or 0 if it is missing."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def modified_ms(self, path: str) -> int | None:
        """Return the modification time in epoch milliseconds, or None if `path` is missing.

        For a directory, this is when its entries last changed.
        """
        if not self.exists(path):
            return None
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the directory is missing."""
        return self.descendants(directory, 1)

    def descendants(self, directory: str, depth: int) -> list[str]:
        """Return the sorted relative paths of non-hidden entries exactly `depth` levels down."""
        statuses = self._fs.globStatus(
            self._path(escape_glob(directory) + "/[^_.]*" * depth)
        )
        paths = (status.getPath().toString() for status in statuses or ())
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def file(self, path: str) -> FileInfo:
        """Return metadata for the file at `path`, which must not be a directory."""
        with self._must_exist(path):
            status = self._fs.getFileStatus(self._path(path))
        if status.isDirectory():
            raise FileNotFoundError(f"not a file: {path}")
        return FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )

    def files(
        self, path: str, hidden_paths: set[str] | None = None
    ) -> Iterator[FileInfo]:
        """Recursively yield metadata for all non-hidden files at or under `path`.

        Skipped hidden files and directories are added to `hidden_paths`, if given.
        """
        with self._must_exist(path):
            statuses = self._fs.listStatus(self._path(path))
        for status in statuses:
            child_path = status.getPath().toString()
            if is_hidden(child_path.rpartition("/")[2]):
                if hidden_paths is not None:
                    hidden_paths.add(child_path)
            elif status.isDirectory():
                yield from self.files(child_path, hidden_paths)
            else:
                yield FileInfo(
                    child_path, status.getLen(), status.getModificationTime()
                )

    def work_folder(self, parent_dir: str) -> "WorkFolder":
        """Create a randomly named temporary directory under `parent_dir`."""
        name = uuid.uuid4().hex
        path = f"{parent_dir}/{name}"
        self.make_folder(path)
        return WorkFolder(
            name, path, discard=lambda: self._fs.delete(self._path(path), True)
        )

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def _must_exist(self, path: str) -> Iterator[None]:
        try:
            yield
        except Py4JJavaError:
            if not self.exists(path):
                raise FileNotFoundError(path) from None
            raise

"""File and directory operations for any storage backend configured in Spark."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Spark readers ignore files whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for a path: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def measure(self, directory: str) -> list[int]:
        """Return ``[file_count, total_bytes]`` for all files under a directory."""
        summary = self._fs.getContentSummary(self._path(directory))
        return [summary.getFileCount(), summary.getLength()]

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to ``directory``."""
        statuses = self._fs.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return [
            "/".join(parts[-1 - pattern.count("/") :])
            for parts in self._split(statuses)
        ]

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        with closing(self._fs.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def partitions(self, directory: str, column: str) -> dict[str, str]:
        """Map partition values to ``column=value`` paths; empty if the directory is missing."""
        path = self._path(directory)
        children = (
            self._split(self._fs.listStatus(path)) if self._fs.exists(path) else []
        )
        names = (parts[-1] for parts in children if parts[-1].startswith(f"{column}="))
        return {_parse_partition_value(name): f"{directory}/{name}" for name in names}

    def data_files(self, directory: str) -> list[str]:
        """Return the sorted paths in a directory, excluding hidden files that Spark ignores."""
        names = (
            parts[-1]
            for parts in self._split(self._fs.listStatus(self._path(directory)))
        )
        return [
            f"{directory}/{name}"
            for name in names
            if not name.startswith(HIDDEN_PREFIXES)
        ]

    def partition_files(self, directory: str, column: str) -> dict[str, list[str]]:
        """Map each partition value to its data files, using a single glob listing."""
        pattern = self._path(f"{escape_glob(directory)}/{column}=*/[!_.]*")
        files = defaultdict(list)
        for *_, parent, name in self._split(self._fs.globStatus(pattern)):
            files[_parse_partition_value(parent)].append(f"{directory}/{parent}/{name}")
        return dict(files)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def staging_folder(self, parent: str, prefix: str = "_staging") -> Iterator[str]:
        """Yield a new staging directory, hidden by default, and delete it on context exit."""
        directory = self._new_folder(parent, prefix)
        try:
            yield directory
        finally:
            self._fs.delete(self._path(directory), True)

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary directory that is deleted when the Spark application exits."""
        directory = self._new_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(directory))
        return directory

    def _split(self, statuses) -> list[list[str]]:
        """Return the sorted paths of a listing, each split into its components.

        Paths are fetched as one string, ``{file:/a,file:/b}``, to avoid three JVM calls per path.
        """
        listing = self._as_text(self._paths_of(statuses))[1:-1]
        scheme = listing.partition(":")[0]
        return sorted(
            path.split("/") for path in f",{listing}".split(f",{scheme}:/")[1:]
        )

    def _new_folder(self, parent: str, prefix: str) -> str:
        directory = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(directory)
        return directory


def _parse_partition_value(dir_name: str) -> str:
    return unquote(dir_name.partition("=")[2])

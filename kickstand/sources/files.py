"""File system utilities for operations the DataFrame API lacks, on any Hadoop-compatible storage."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from contextlib import closing
from os import PathLike

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

Location = str | PathLike[str]


def join(base_dir: Location, *segments: str) -> str:
    """Join path segments onto a directory. Unlike ``pathlib``, this preserves the ``//`` in a URI."""
    if not str(base_dir):
        raise ValueError("The name of a folder must not be empty")
    return "/".join([str(base_dir).rstrip("/"), *segments])


def validate_path_segment(segment: str) -> str:
    """Validate and return a single path segment, rejecting anything that allows path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", segment):
        raise ValueError(f"{segment!r} may hold only letters, digits, '_', '.' and '-'")
    return segment


class FileSystem:
    """Wrapper around the Hadoop file system for a given location."""

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(str(location)).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def glob(self, pattern: str) -> set[str]:
        """Return the paths that match a Hadoop glob pattern."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or ()
        return {status.getPath().toString() for status in statuses}

    def touch(self, path: str) -> None:
        """Create an empty file and its parent directories if it does not exist."""
        self._hadoop.createNewFile(self._path(path))

    def describe(self, pattern: str) -> list[tuple[str, int, int]]:
        """Return the path, size and modification time of each match for a glob pattern."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or ()
        return sorted(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in statuses
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def write_lines(self, path: str, lines: Iterable[str]) -> None:
        with closing(self._hadoop.create(self._path(path))) as stream:
            for line in lines:
                stream.write(f"{line}\n".encode())


class AtomicStateFile:
    """A small dictionary persisted as JSON with crash-safe writes.

    Writes alternate between two versioned files, so an interrupted write leaves the previous state intact.
    """

    def __init__(self, fs: FileSystem, path: str) -> None:
        self._storage = fs
        self._paths = [f"{path}.{slot}.json" for slot in (0, 1)]

    def read(self) -> dict:
        return self._newest()[1]

    def write(self, state: dict) -> None:
        version = self._newest()[0] + 1
        self._storage.write_lines(
            self._paths[version % 2], [json.dumps([version, state])]
        )

    def _newest(self) -> list:
        return max(map(self._numbered, self._paths), key=lambda entry: entry[0])

    def _numbered(self, path: str) -> list:
        """Return a file's ``[version, state]``, or ``[0, {}]`` if it is missing or partially written."""
        try:
            if self._storage.exists(path):
                return json.loads(self._storage.read_text(path))
        except json.JSONDecodeError:
            pass
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() not in (
                "ChecksumException",
                "EOFException",
            ):
                raise
        return [0, {}]

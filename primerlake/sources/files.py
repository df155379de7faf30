"""Hadoop file system operations that the DataFrame API does not provide.

This module never reads table data or deletes files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from primerlake.errors import LakeError


def group_by_base_path(folders: Iterable[str]) -> dict[str, list[str]]:
    """Group `column=value` partition paths by base path, as Spark allows only one per read."""
    groups: dict[str, list[str]] = {}
    for folder in folders:
        groups.setdefault(re.sub(r"(/[^/=]+=[^/]*)+$", "", folder), []).append(folder)
    return groups


class FileSystemClient:
    """Handles listings and marker files on local paths, hdfs://, gs://, s3a:// and similar."""

    def __init__(self, spark: SparkSession):
        self._java_class = partial(getattr, spark._jvm)
        self._to_path = self._java_class("org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._to_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return `path` as a fully qualified URI, so that all readers resolve it the same way."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under `folder` that match the glob `pattern`."""
        matches = self._matches(folder, pattern)
        if not matches:
            return []
        # Concatenate paths in the JVM, because each Py4J call costs more than listing a file.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\0")
        )

    def data_bytes(self, path: str) -> int:
        """Return the size in bytes of a file or directory, excluding markers and checksums."""
        fs, hadoop_path = self._locate(path)
        hidden_paths = [status.getPath() for status in self._matches(path, "[_.]*")]
        sizes = [
            fs.getContentSummary(entry).getLength()
            for entry in [hadoop_path, *hidden_paths]
        ]
        return sizes[0] - sum(sizes[1:])

    def touch(self, path: str) -> None:
        """Create an empty marker file and any missing parent directories."""
        fs, hadoop_path = self._locate(path)
        fs.createNewFile(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. `target` must not already exist."""
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(self._to_path(source), hadoop_path):
            raise LakeError(f"Could not move {source} to {target}.")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically by renaming a temporary file."""
        fs, temp_path = self._locate(f"{path}.draft")
        with closing(fs.create(temp_path)) as stream:
            stream.write(bytearray(text.encode()))
        self.move(f"{path}.draft", path)

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        try:
            with closing(fs.open(hadoop_path)) as stream:
                return self._java_class("org.apache.commons.io.IOUtils").toString(
                    stream, "UTF-8"
                )
        except Py4JJavaError:
            if fs.exists(hadoop_path):
                raise
            return None

    def _matches(self, folder: str, pattern: str):
        escaped_folder = re.sub(r"([\[\]{}*?\\])", r"\\\1", folder)
        fs, hadoop_path = self._locate(f"{escaped_folder}/{pattern}")
        return fs.globStatus(hadoop_path) or []

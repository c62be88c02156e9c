"""Folder listings, renames and small control files, on any file system that Spark supports.

This module handles metadata only. Row data is always read and written by Spark tasks.
"""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def literal_path(path: str) -> str:
    """Escape ``path`` so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def total_size(spark: SparkSession, *paths: str) -> int:
    """Return the total size in bytes of the given files and folders. Raise if any is missing."""
    return sum(FileSystem(spark, path).size(path) for path in paths)


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._location = self._path(location)
        self._fs = self._location.getFileSystem(self._settings)

    @property
    def is_mounted(self) -> bool:
        """Whether tasks access the files through the operating system, as on a shared mount."""
        return self._fs.getUri().getScheme() == "file"

    @property
    def can_concatenate(self) -> bool:
        return self._fs.hasPathCapability(self._location, "fs.capability.paths.concat")

    def qualified(self, path: str) -> str:
        """Return the absolute form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def mounted_path(self, path: str) -> str:
        """Return the absolute form of ``path``, without its scheme."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        if not self.exists(path):
            raise FileNotFoundError(path)
        return self._fs.getContentSummary(self._path(path)).getLength()

    def find(self, folder: str, pattern: str) -> list[FileInfo]:
        """Return the entries under ``folder`` that match a glob pattern, sorted by path."""
        statuses = (
            self._fs.globStatus(self._path(f"{literal_path(folder)}/{pattern}")) or []
        )
        return sorted(
            FileInfo(status.getPath().toString(), status.getLen())
            for status in statuses
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Atomically rename a file or folder. Raise if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def replace(self, source: str, target: str) -> None:
        """Atomically rename a file, overwriting the target if it exists."""
        if self.is_mounted:
            os.replace(self.mounted_path(source), self.mounted_path(target))
            return
        rename_option = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._settings
        )
        context.rename(self._path(source), self._path(target), options)

    def concatenate(self, target: str, parts: list[str]) -> None:
        """Move the contents of ``parts`` into a new file, which must be in the same folder."""
        sources = self._gateway.new_array(self._path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._path(part)
        self.write_text(target, "")
        self._fs.concat(self._path(target), sources)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create or replace a text file."""
        temp_path = f"{path.rpartition('/')[0]}/_{uuid4().hex}"
        self.write_text(temp_path, text)
        self.replace(temp_path, path)

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write ``content`` to a new file. Raise if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Yield a new folder whose path starts with ``prefix``, and delete it on context exit."""
        folder = f"{prefix}{uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def application_folder(self, prefix: str) -> str:
        """Create a folder whose path starts with ``prefix``; it is deleted when Spark exits."""
        folder = f"{prefix}{uuid4().hex}"
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def release(self, folder: str) -> None:
        """Delete one of this run's application folders early. Raise for any other path."""
        if not self._fs.cancelDeleteOnExit(self._path(folder)):
            raise ValueError(
                f"{folder} is not a folder that this application made for itself"
            )
        self._fs.delete(self._path(folder), True)

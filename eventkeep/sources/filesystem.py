"""Metadata operations on Hadoop-compatible file systems: HDFS, object stores and mounts."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Matches Spark's hidden-file rule, which exempts partition directories like ``_column=value``.
_HIDDEN = re.compile(r"\..*|_[^=]*")


class FileInfo:
    """File metadata from a Hadoop ``FileStatus``. Properties are fetched from the JVM on access."""

    def __init__(self, status):
        self._status = status

    @property
    def size(self) -> int:
        return self._status.getLen()

    @property
    def modified(self) -> float:
        """Modification time in epoch seconds, according to the file system's clock."""
        return self._status.getModificationTime() / 1000


class SharedPath:
    """A path on a Hadoop file system. Intended for commit records and reports, not bulk data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return self._at(self._path_class(self._path, name))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> SharedPath:
        return self._at(self._fs.makeQualified(self._path).getParent())

    def uri_parts(self) -> tuple[str, str, str]:
        """Return (scheme, authority, absolute path), qualified against the default file system."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def info(self) -> FileInfo:
        return FileInfo(self._fs.getFileStatus(self._path))

    def files_below(self) -> dict[str, FileInfo]:
        """Return the non-hidden files of one Spark write, keyed and sorted by relative path."""
        files = {}
        for status in self._fs.listStatus(self._path):
            entry = status.getPath()
            name = entry.getName()
            if "=" in name:
                files |= {
                    f"{name}/{x}": file
                    for x, file in self._at(entry).files_below().items()
                }
            elif not _HIDDEN.fullmatch(name):
                files[name] = FileInfo(status)
        return dict(sorted(files.items()))

    def names(self) -> list[str]:
        """Return the sorted names of this directory's non-hidden entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not _HIDDEN.fullmatch(name))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self / f"{prefix}{uuid.uuid4().hex}"
        folder.make_folder()
        self._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[SharedPath]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        folder = self.make_temporary_folder(prefix)
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)
            self._fs.cancelDeleteOnExit(folder._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory. Raise ``FileExistsError`` rather than overwrite."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def _at(self, hadoop_path) -> SharedPath:
        clone = copy.copy(self)
        clone._path = hadoop_path
        return clone


class RunFolder:
    """A randomly named subdirectory that isolates the files written by the current run."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = parent / self.name

    def remove_file(self, name: str) -> None:
        """Delete a file and prune its empty parent directories, up to and including this one."""
        filesystem = self.path._fs
        entry = (self.path / name)._path
        filesystem.delete(entry, False)
        for _ in name.split("/"):
            entry = entry.getParent()
            if filesystem.exists(entry) and not filesystem.listStatus(entry):
                filesystem.delete(entry, False)

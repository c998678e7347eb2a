"""Distributed listing, reading and writing of raw files on storage shared by all executors.

Spark's ``binaryFile`` source skips empty files and names that start with a dot or an underscore,
and Spark has no sink that writes one named file per row. The tasks use Arrow's file systems
instead, which support mounted directories, HDFS and the common object stores.
"""

import os
import posixpath
import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventkeep.sources.filesystem import SharedPath
from eventkeep.sources.scratch import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_BYTES_PER_BATCH = 32 * 1024**2
_ENTRIES_PER_BATCH = 10_000
_ARROW_SCHEMES = {"s3a": "s3"}


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the relative ``path`` of every file under ``folder``.

    The traversal is breadth-first, with each level's directories distributed across executors.
    """
    list_entries = partial(_list_entries, _arrow_uri(spark, folder))
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    files_by_level = []
    while True:
        entries = checkpoint(
            folders.mapInArrow(list_entries, "path string, is_folder boolean")
        )
        files_by_level.append(entries.where(~F.col("is_folder")).select("path"))
        subfolders = entries.where("is_folder").select("path")
        if subfolders.isEmpty():
            return reduce(DataFrame.union, files_by_level)
        folders = _repartition_across_cores(subfolders)


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Read each row's ``path``, relative to ``folder``, into a new binary ``content`` column."""
    schema = StructType(list(files.schema)).add("content", "binary")
    read_contents = partial(_read_contents, _arrow_uri(files.sparkSession, folder))
    return _repartition_across_cores(files).mapInArrow(read_contents, schema)


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its ``path`` under ``folder`` and return the file count.

    Task retries are idempotent. A path that escapes ``folder`` raises an error.
    """
    SharedPath(files.sparkSession, folder).make_folder()
    write_contents = partial(_write_contents, _arrow_uri(files.sparkSession, folder))
    file_counts = files.select("path", "content").mapInArrow(
        write_contents, "files bigint"
    )
    return file_counts.agg(F.zeroifnull(F.sum("files"))).first()[0]


def _repartition_across_cores(paths: DataFrame) -> DataFrame:
    """Repartition across all cores. Size-based partitioning would put every path in one task."""
    return paths.repartition(paths.sparkSession.sparkContext.defaultParallelism, "path")


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    scheme, authority, path = SharedPath(spark, folder).uri_parts()
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"


def _list_entries(uri: str, batches: Batches) -> Batches:
    filesystem, root = fs.FileSystem.from_uri(uri)
    entries = (
        (posixpath.join(folder, name), is_folder)
        for batch in batches
        for folder in batch["path"].to_pylist()
        for name, is_folder in _list_directory(filesystem, _safe_join(root, folder))
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], ["path", "is_folder"]
        )


def _list_directory(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    """Yield (name, is_folder) pairs. Use ``os.scandir`` locally, as Arrow cannot list lazily."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (
                (x.name, x.is_dir()) for x in entries if x.is_dir() or x.is_file()
            )
    else:
        for entry in filesystem.get_file_info(fs.FileSelector(folder)):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                yield entry.base_name, not entry.is_file


def _read_contents(uri: str, batches: Batches) -> Batches:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, path in enumerate(batch["path"].to_pylist(), start=1):
            with filesystem.open_input_stream(
                _safe_join(root, path), compression=None
            ) as source:
                contents.append(source.readall())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or files_read == batch.num_rows:
                batch_slice = batch.slice(files_read - len(contents), len(contents))
                yield batch_slice.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _write_contents(uri: str, batches: Batches) -> Batches:
    filesystem, root = fs.FileSystem.from_uri(uri)
    last_folder = None
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            target = _safe_join(root, path)
            if posixpath.dirname(target) != last_folder:
                last_folder = posixpath.dirname(target)
                filesystem.create_dir(last_folder)
            with filesystem.open_output_stream(target, compression=None) as sink:
                sink.write(content.as_buffer())
        yield pa.record_batch({"files": [batch.num_rows]})


def _safe_join(root: str, path: str) -> str:
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"{path!r} lies outside {root}")
    return posixpath.join(root, path)

"""Parquet tables with atomic commits.

Plain Parquet has no delete or update, and an interrupted overwrite loses rows. Here Spark writes
every change to a new directory, and a commit record then lists the files added to and removed
from the table::

    <table>/data/_write=<id>/[<partition>=<value>/]part-*.parquet
    <table>/commits/<version>.json

Changes are therefore atomic and rewrite only the affected files, and a DataFrame remains a snapshot
of the version it was read from. A table supports one writer at a time. It never deletes files
written by another run; see ``Table.retired_files``.
"""

from __future__ import annotations

import math
import posixpath
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventkeep.session import settings_in_force
from eventkeep.sources.commits import (
    CommitLog,
    ConcurrentWriteError,
    DataFile,
    Layout,
    Step,
)
from eventkeep.sources.filesystem import RunFolder, SharedPath

Transform = Callable[[DataFrame], DataFrame]

TARGET_FILE_BYTES = 128 * 1024**2
COMPACTION_THRESHOLD = 16
# How long a reader or an in-progress write may use files that the table does not reference.
GRACE_PERIOD = timedelta(hours=24)

_WRITE_COLUMN, _FILE_COLUMN = "_write", "_file"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The commit record marks a write as complete, so no _SUCCESS file is needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class ReusedLabelError(ValueError):
    """A batch reused the label of an earlier batch that contained different rows."""


def build_idempotent_step(df: DataFrame, label: str | None = None) -> Step:
    """Build a step from the row count and an order-independent checksum of ``df``.

    Identical batches are committed only once. A ``label`` distinguishes identical batches, and
    makes a table reject different rows under that label, e.g. an inbox that grew after loading.
    """
    row = F.struct("*")
    # xxhash64 skips nulls, so hash their column positions too.
    null_positions = [
        F.when(row[name].isNull(), i) for i, name in enumerate(df.columns)
    ]
    checksum = F.sum(F.xxhash64(row, *null_positions).cast("decimal(38, 0)"))
    digest = "{} rows, checksum {}".format(*df.agg(F.count("*"), checksum).first())
    return Step(f"delivery {label or digest}", digest=digest)


class Table:
    """A Parquet table at ``path``, created on first write.

    Every write is partitioned by the ``partition_by`` column, co-locates rows with equal
    ``cluster_by`` values in few files, and sorts each file by ``sort_by``. The first write fixes
    this layout, so an existing table can be opened by its path alone. An append compacts the small
    files of a partition once they span more than ``compact_after`` writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        compact_after: int | None = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.path = path
        root = SharedPath(spark, path)
        self._data = root / "data"
        self._log = CommitLog(
            root / "commits", Layout(partition_by, sort_by, cluster_by)
        )
        self._compact_after = compact_after
        # Files written by this instance, and the removal time of those it has since replaced.
        self._own_files: dict[str, RunFolder] = {}
        self._retired_at: dict[str, float] = {}

    def exists(self) -> bool:
        return self._log.head().number > 0

    def last_step(self, name: str) -> Step | None:
        """Return the latest committed step with this name, if any."""
        return self._log.head().steps.get(name)

    def has_taken(self, step: Step) -> bool:
        """Return whether ``step``, or a later step with the same name, has been committed."""
        last = self.last_step(step.name)
        if last and last.digest != step.digest:
            raise ReusedLabelError(
                f"{self.path} took '{step.name}' with {last.digest}, and now it has {step.digest}; "
                "deliver only the new rows, under a label of their own"
            )
        return last is not None and (last.number, last.part) >= (step.number, step.part)

    def files(self) -> list[str]:
        """Return the data files in the current version, oldest first."""
        return list(self._log.head().files)

    def sizes(self) -> dict[str, int]:
        """Return each file's size in bytes, as recorded at write time."""
        return {path: file.size for path, file in self._log.head().files.items()}

    def partitions(self) -> dict[str, str]:
        """Map each file to its partition value as a string, excluding the null partition."""
        if not self._log.head().layout.partition_by:
            raise ValueError(f"{self.path} was not created as a partitioned table")
        values = {file: _parse_partition_value(file) for file in self.files()}
        return {
            file: value for file, value in values.items() if value != _NULL_PARTITION
        }

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the current version, or only the given ``files``."""
        return self._scan(files)

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        requested = set(map(str, values))
        return self.read(
            [file for file, value in self.partitions().items() if value in requested]
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return self.read() if self.exists() else self.spark.createDataFrame([], schema)

    def append(
        self, df: DataFrame, step: Step | None = None, fold: Transform | None = None
    ) -> Table:
        """Append ``df`` unless ``step`` is already committed. New columns are null in older rows.

        If this leaves too many small files, compact them, applying ``fold`` to their rows if given.
        """
        self.replace(df, files=(), step=step)
        compaction_groups = [
            files
            for files in self._small_files(TARGET_FILE_BYTES)
            if len({posixpath.dirname(file) for file in files})
            > (self._compact_after or math.inf)
        ]
        if compaction_groups and fold:
            input_files = [file for files in compaction_groups for file in files]
            self.replace(fold(self.read(input_files)), input_files)
        elif compaction_groups:
            self._merge(compaction_groups, TARGET_FILE_BYTES)
        return self

    def replace(
        self,
        df: DataFrame,
        files: Collection[str] | None = None,
        step: Step | None = None,
    ) -> Table:
        """Replace ``files`` with ``df``, overwriting the whole table by default."""
        if step is None or not self.has_taken(step):
            layout = self._log.head().layout
            replaced = set(self.files() if files is None else files)
            if shuffle_keys := [
                *filter(None, [layout.partition_by]),
                *layout.cluster_by,
            ]:
                # Unlike repartition, rebalance splits a skewed key across several tasks.
                df = df.hint("rebalance", *shuffle_keys)
            self._commit(df.schema, self._write(df), replaced, step)
        return self

    def rewrite(self, transform: Transform, affected: Transform | None = None) -> Table:
        """Replace the stored rows with the result of applying ``transform`` to them.

        ``affected`` selects the rows that the transform updates or deletes. If given, only files
        containing such rows are passed to ``transform`` and rewritten.
        """
        files = self.files() if affected is None else self.files_holding(affected)
        return self.replace(transform(self.read(files)), files) if files else self

    def files_holding(
        self, row_filter: Transform, among: Sequence[str] | None = None
    ) -> list[str]:
        """Return the files with rows matching ``row_filter``, limited to ``among`` if given."""
        files = self.files() if among is None else among
        # Safe to collect: one row per file, so bounded by the file count in the commit log.
        paths_df = (
            row_filter(self._scan(files, located=True)).select(_FILE_COLUMN).distinct()
        )
        matched_files = {_relative_data_path(uri) for (uri,) in paths_df.collect()}
        return [file for file in files if file in matched_files]

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> Table:
        """Compact only files below half the target size, until each partition has at most one."""
        has_row_limit = (
            int(self.spark.conf.get("spark.sql.files.maxRecordsPerFile")) > 0
        )
        task_bytes = target_bytes
        while mergeable := [
            files for files in self._small_files(target_bytes) if len(files) > 1
        ]:
            previous_file_count = len(self.files())
            self._merge(mergeable, task_bytes)
            if has_row_limit and len(self.files()) >= previous_file_count:
                # maxRecordsPerFile caps the rows per file, so another pass would not help either.
                break
            # Spark sizes tasks by shuffle bytes, which shrink when written as Parquet. Files still
            # below half the target have room for twice as much data.
            task_bytes *= 2
        return self

    def retired_files(self, grace_period: timedelta = GRACE_PERIOD) -> list[str]:
        """Return paths that are safe to delete: replaced files and orphans from failed writes.

        Excludes files removed from the table within ``grace_period``, and any write modified in
        that period, since it may still be in progress.
        """
        cutoff = time.time() - grace_period.total_seconds()
        writes = {
            write: (self._data / write).files_below() for write in self._data.names()
        }
        in_use = {*self.files(), *self._log.removed_after(cutoff)}
        return [
            f"{self._data}/{write}/{name}"
            for write, files in writes.items()
            if all(file.modified <= cutoff for file in files.values())
            for name in files
            if f"{write}/{name}" not in in_use
        ]

    def free_own_files(self, grace_period: timedelta = GRACE_PERIOD) -> None:
        """Delete files that this instance wrote and then replaced at least ``grace_period`` ago.

        Runs after every commit so that a long-running stream does not accumulate obsolete files.
        """
        cutoff = time.time() - grace_period.total_seconds()
        for file in [
            file
            for file, retired_at in self._retired_at.items()
            if retired_at <= cutoff
        ]:
            self._own_files.pop(file).remove_file(file.partition("/")[2])
            del self._retired_at[file]

    def _scan(self, files: Collection[str] | None, located: bool = False) -> DataFrame:
        head = self._log.head()
        if head.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = StructType.fromJson(head.schema)
        # Spark puts partition columns last, regardless of their position in the schema.
        columns = [f"`{name}`" for name in schema.names]
        columns += [f"_metadata.file_path AS {_FILE_COLUMN}"] if located else []
        base_path = str(self._data)
        paths = _collapse_paths(head.files if files is None else files, head.files)
        reader = self.spark.read.option("basePath", base_path)
        reader = reader.schema(schema.add(_WRITE_COLUMN, "string"))
        return reader.parquet(*(f"{base_path}/{path}" for path in paths)).selectExpr(
            columns
        )

    def _small_files(self, target_bytes: int) -> list[list[str]]:
        """Return the files below half the target size, grouped by partition."""
        by_partition = defaultdict(list)
        for file, size in self.sizes().items():
            if 2 * size < target_bytes:
                by_partition[_parse_partition_value(file)].append(file)
        return list(by_partition.values())

    def _merge(self, file_groups: list[list[str]], task_bytes: int) -> None:
        """Compact each partition's files, targeting about ``task_bytes`` per write task."""
        input_files = {file for files in file_groups for file in files}
        # Without a key, Spark would use round-robin partitioning and break the clustering.
        shuffle_key = self._log.head().layout.partition_by or _WRITE_COLUMN
        df = self.read(input_files).withColumn(_WRITE_COLUMN, F.lit(""))
        df = df.hint("rebalance", 2 * len(file_groups), shuffle_key).drop(_WRITE_COLUMN)
        sizing_conf = {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
            # AQE cannot split one map task's output for a partition, so keep input splits small.
            "spark.sql.files.maxPartitionBytes": str(task_bytes // 2),
        }
        with settings_in_force(self.spark, sizing_conf):
            output_files = self._write(df)
        self._commit(df.schema, output_files, input_files, None)

    def _write(self, df: DataFrame) -> dict[str, DataFile]:
        layout = self._log.head().layout
        partition_cols = [layout.partition_by] if layout.partition_by else []
        if layout.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *layout.sort_by)
        folder = RunFolder(self._data, f"{_WRITE_COLUMN}=")
        df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_cols).parquet(
            str(folder.path)
        )
        listing = folder.path.files_below()
        output_files = {f"{folder.name}/{name}": file for name, file in listing.items()}
        self._own_files |= dict.fromkeys(output_files, folder)
        file_counts = Counter(map(posixpath.dirname, output_files))
        return {
            path: DataFile(file.size, file_counts[posixpath.dirname(path)])
            for path, file in output_files.items()
        }

    def _commit(
        self,
        schema: StructType,
        added: dict[str, DataFile],
        replaced: set[str],
        step: Step | None,
    ) -> None:
        head = self._log.head()
        if not replaced.issubset(head.files):
            raise ConcurrentWriteError(f"{self.path} was rewritten by another job")
        schema = schema.toNullable()
        if len(replaced) < len(head.files):
            schema = _merge_schemas(StructType.fromJson(head.schema), schema)
        self._log.commit(head, schema.jsonValue(), added, sorted(replaced), step)
        self._retired_at |= dict.fromkeys(
            replaced & self._own_files.keys(), time.time()
        )
        self.free_own_files()


class SummaryTable:
    """A table of partial aggregates that ``merge`` combines into one row per key.

    The cost of adding a batch depends on the batch size, not the table size. ``merge`` must be
    associative and commutative, and must accept its own output.
    """

    def __init__(self, partials: Table, merge: Transform):
        self.partials = partials
        self._merge = merge

    def add(self, summaries: DataFrame, step: Step | None = None) -> SummaryTable:
        """Merge ``summaries`` into the table unless ``step`` is already committed."""
        self.partials.append(summaries, step, fold=self._merge)
        return self

    def read(self) -> DataFrame:
        """Return one merged row per key."""
        return self._merge(self.partials.read())

    def compact(self) -> SummaryTable:
        """Replace the partial aggregates with one merged row per key to speed up reads."""
        self.partials.rewrite(self._merge)
        return self


def _parse_partition_value(file: str) -> str:
    """Return the partition value in a file path, or an empty string if unpartitioned."""
    return unquote(posixpath.dirname(file).partition("/")[2].partition("=")[2])


def _relative_data_path(uri: str) -> str:
    return "".join(unquote(uri).rpartition(f"/{_WRITE_COLUMN}=")[1:]).removeprefix("/")


def _collapse_paths(files: Collection[str], manifest: dict[str, DataFile]) -> list[str]:
    """Use a directory's path when all its files are requested, so it takes one listing call."""
    counts = Counter(map(posixpath.dirname, files))

    def collapse_path(file: str) -> str:
        folder = posixpath.dirname(file)
        return (
            folder
            if file in manifest and manifest[file].in_folder == counts[folder]
            else file
        )

    return list(dict.fromkeys(map(collapse_path, files)))


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """The stored columns followed by the new ones. A column cannot change its type."""
    dtypes = {column.name: column.dataType for column in stored}
    for column in incoming:
        if dtypes.get(column.name, column.dataType) != column.dataType:
            raise TypeError(
                f"column {column.name} is stored as {dtypes[column.name].simpleString()}, "
                f"not {column.dataType.simpleString()}"
            )
    return StructType(
        [*stored, *(column for column in incoming if column.name not in dtypes)]
    )

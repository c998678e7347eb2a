"""Intermediate results, kept under ``spark.checkpoint.dir`` so that they outlive any executor."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from eventkeep.session import is_local_master, settings_in_force
from eventkeep.sources.filesystem import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WRITE_SETTINGS = {
    # Upstream shuffle files are no longer needed once the result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers buffer several Arrow batches off-heap and do not release that memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

Materializer = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory shared by all executors that is deleted when the application exits."""
    return str(
        SharedPath(spark, _get_checkpoint_dir(spark)).make_temporary_folder(
            "eventkeep-"
        )
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that all downstream steps see the same data."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, giving the optimizer accurate size statistics.

    Iterative jobs need this: ``checkpoint`` inherits a size estimate, which each self-join squares.
    """
    return _written(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for large intermediate results. Its tables are deleted on exit."""
    with SharedPath(spark, _get_checkpoint_dir(spark)).temporary_folder(
        "eventkeep-"
    ) as folder:
        table_ids = count()
        yield lambda rows: _written(rows, f"{folder}/{next(table_ids)}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` across multiple writes. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _written(rows: DataFrame, path: str) -> DataFrame:
    with settings_in_force(rows.sparkSession, _WRITE_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_master(sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventkeep-"))
    return sc.getCheckpointDir()

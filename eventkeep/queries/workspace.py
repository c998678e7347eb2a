"""Shared query helpers: input readers, the run timestamp and a scratch workspace for tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventkeep.schemas import Dataset
from eventkeep.sources.datasets import read_parquet, stream_parquet
from eventkeep.sources.scratch import create_scratch_folder
from eventkeep.sources.tables import Table
from eventkeep.streaming.runner import BatchLimit, StreamRunner

# As-of timestamp for the queries. The underlying jobs take it as a parameter.
RUN_TIME = datetime(2024, 8, 1, 3)


def dataset_path(data_dir: str, dataset: Dataset) -> str:
    return f"{data_dir}/{dataset.name}.parquet"


def read(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a full dataset with its declared schema."""
    return read_parquet(spark, dataset_path(data_dir, dataset), dataset)


def stream_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Stream a full dataset with its declared schema."""
    return stream_parquet(spark, dataset_path(data_dir, dataset), dataset)


class Workspace:
    """A new scratch directory on shared storage for everything one query run writes."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_folder(spark)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def table(self, name: str) -> Table:
        return Table(self._spark, self.path(name))

    def runner(self, limit: BatchLimit | None = None) -> StreamRunner:
        """Return a runner that drains a stream. All runs in a workspace share a checkpoint."""
        return StreamRunner(self.path("progress"), limit=limit)

"""Batch and streaming file readers that apply a dataset's declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventkeep.schemas import Dataset
from eventkeep.sources.filesystem import SharedPath

# Cap the micro-batch size so that a restart reprocesses one batch rather than the whole backlog.
DEFAULT_BYTES_PER_BATCH = 256 * 1024**3


def read_parquet(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a Parquet file or directory with the declared schema, skipping schema inference."""
    return spark.read.schema(dataset.schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, dataset: Dataset, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or the files that arrive in a directory, oldest first."""
    # By default, Spark ignores late-arriving files over a week older than the newest file.
    reader = spark.readStream.schema(dataset.schema).option("maxFileAge", "36500d")
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", DEFAULT_BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = SharedPath(spark, path)
    if source.is_file():
        # The file source requires a directory or a glob, so use a glob matching only this file.
        path = f"{source.parent}/{{{source.name}}}"
    return reader.parquet(path)


def conform_to_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the dataset's columns from any connector's DataFrame and cast them to its types."""
    schema = StructType.fromDDL(dataset.schema)
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])

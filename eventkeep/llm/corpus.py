"""Corpus dataset readers, and joins against small tables that avoid shuffling document text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.operators.joins import broadcast_if_small

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality"],
    "embeddings": ["vec_id", "embedding"],
    "pages": ["page_id", "url", "html"],
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the expected columns of ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(COLUMNS[name])


def filter_to_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the ``docs`` whose ``doc_id`` is in the materialized ``ids_df``."""
    return _filter_by_id(docs, ids_df, "left_semi")


def exclude_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the ``docs`` whose ``doc_id`` is null or not in the materialized ``ids_df``."""
    return _filter_by_id(docs, ids_df, "left_anti")


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _filter_by_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    join_key = make_unique_column_name(docs, "listed_id")
    ids_df = broadcast_if_small(ids_df.select(F.col("doc_id").alias(join_key)))
    return docs.join(ids_df, F.col("doc_id") == F.col(join_key), how)

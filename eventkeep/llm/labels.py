"""Size-limited samples of labelled documents for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labels(labels_df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to ``max_rows`` pseudo-random ``doc_id`` values with their boolean label, ``good``.

    Rows in ``labels_df`` are ignored unless they have a ``doc_id`` and a ``quality`` of 0 or 1.
    Multiple labels for a document are resolved by majority vote, and tied documents are dropped.
    """
    votes_df = (
        labels_df.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("approval"))
        .where(F.col("approval") != 0.5)
    )
    sample_df = votes_df.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        max_rows
    )
    return sample_df.select("doc_id", (F.col("approval") > 0.5).alias("good"))


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``good`` for the documents chosen by ``sample_labels``.

    The label sample is capped at ``max_rows``, so it can be broadcast.
    """
    sample_df = F.broadcast(sample_labels(labels_df, max_rows, seed))
    return docs_df.select("doc_id", "text").join(sample_df, "doc_id")


def compute_positive_rate(labels_df: DataFrame) -> float:
    """Return the fraction of valid labels that are positive, or 1 if there are no valid labels."""
    positive_rate = (
        labels_df.where(F.col("quality").isin(0, 1)).agg(F.avg("quality")).first()[0]
    )
    return 1.0 if positive_rate is None else positive_rate

"""Turn raw documents into packed training sequences in five stages.

Each stage takes the Spark session, the previous stage's output, and the dataset directory.
All stages except the last preserve the input columns. See each stage's operator for how it
handles nulls, empty text and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.llm.corpus import read_dataset
from eventkeep.llm.jaccard import drop_near_duplicates
from eventkeep.llm.mixing import apply_mixture, plan_mixture
from eventkeep.llm.packing import pack_tokens
from eventkeep.llm.passages import remove_repeated_passages
from eventkeep.llm.quality import filter_by_quality, fit_quality_model
from eventkeep.llm.tokens import Tokenizer
from eventkeep.session import build_session
from eventkeep.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, training the classifier on ``sf_dir`` labels."""
    training_dfs = (
        read_dataset(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(docs, fit_quality_model(*training_dfs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, and drop documents that become empty."""
    other_columns = F.struct("*").dropFields("text").alias("before")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", other_columns))
    is_changed = F.col("removed_words") > 0
    output_cols = {name: F.col("before")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in output_cols:
        output_cols["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            output_cols["n_chars"]
        )
    filtered_df = deduped_df.where(~is_changed | (F.col("text") != ""))
    return filtered_df.select(
        [column.alias(name) for name, column in output_cols.items()]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and upsample small ones. Upsampled copies share the same id."""
    return apply_mixture(docs, plan_mixture(docs, Tokenizer(spark).count("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences. Copies of a document never share a sequence."""
    return pack_tokens(docs, Tokenizer(spark))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "datasets", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the pieces of the sequences, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.datasets).write.parquet(arguments.output)

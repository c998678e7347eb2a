import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventkeep.llm import queries
from eventkeep.llm.corpus import read_dataset
from eventkeep.llm.importance import BUCKET_BITS, gumbel_top_k, resample
from eventkeep.llm.labels import compute_positive_rate
from tests.llm.corpora import (
    ODD_TEXTS,
    documents,
    junk,
    paragraph,
    with_clashing_columns,
)
from tests.support import collect_column, collect_rows


def ngrams(*texts: str) -> Counter:
    tokenized = [text.split() for text in texts]
    return Counter(
        ngram for words in tokenized for ngram in [*words, *zip(words, words[1:])]
    )


def test_log_weights_match_unhashed_log_likelihood_ratio(spark):
    raw = ["a b a", "b c", "c c c d", ""]
    target = ["a b", "a a"]
    raw_counts = ngrams(*raw)
    target_counts = ngrams(*target)
    n_buckets = 1 << BUCKET_BITS

    def log_ratio(ngram) -> float:
        p_raw = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        p_target = (target_counts[ngram] + n_buckets * p_raw) / (
            target_counts.total() + n_buckets
        )
        return math.log(p_target / p_raw)

    resampled = resample(
        documents(spark, raw), documents(spark, target), 0.5, passage_words=None
    )
    expected = [sum(map(log_ratio, ngrams(text).elements())) for text in raw]
    assert [row.log_weight for row in sorted(resampled.collect())] == pytest.approx(
        expected
    )


def test_resample_prefers_unseen_documents_similar_to_target(spark):
    raw = [(paragraph if n < 100 else junk)(n, 20 + 7 * (n % 100)) for n in range(200)]
    target = [paragraph(seed, 300) for seed in range(1000, 1300)]
    resampled = resample(documents(spark, raw), documents(spark, target), 0.5)
    assert collect_column(resampled.where("kept"), "doc_id") == list(range(100))


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(
    spark, many_partitions
):
    log_weight = F.log(1 + 2 * (F.col("id") % 2))
    df = spark.range(40_000).select(
        F.col("id").alias("doc_id"), log_weight.alias("log_weight")
    )
    sampled_ids = collect_column(gumbel_top_k(df, 2000).where("kept"), "doc_id")
    assert (
        len(sampled_ids) == 2000
        and 0.71 < sum(n % 2 for n in sampled_ids) / 2000 < 0.78
    )
    assert (
        collect_column(gumbel_top_k(df.repartition(5), 2000).where("kept"), "doc_id")
        == sampled_ids
    )


def test_ranks_all_edge_case_and_duplicate_rows_with_empty_target(spark):
    docs = with_clashing_columns(documents(spark, ODD_TEXTS))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    rows = collect_rows(
        resample(docs, docs.limit(0), 1 / 3), "rank", "kept", "log_weight"
    )
    assert [row[:2] for row in rows] == [
        (n + 1, n < len(ODD_TEXTS)) for n in range(docs.count())
    ]
    assert all(abs(log_weight) < 1e-9 for *_, log_weight in rows)
    assert resample(docs.limit(0), docs, 0.5).isEmpty()


def test_query_samples_at_positive_rate_and_favors_high_quality_documents(
    spark, sample_dir
):
    labels = read_dataset(spark, sample_dir, "labels")
    result = queries.resampled_documents(spark, sample_dir)
    assert result.where("kept").count() == round(
        compute_positive_rate(labels) * result.count()
    )
    accuracy = F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
    assert result.join(labels, "doc_id").agg(accuracy).first()[0] > 0.95

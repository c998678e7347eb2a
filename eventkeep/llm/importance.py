"""Importance resampling: select documents from a raw corpus that resemble a target corpus.

Both corpora are modelled as bags of hashed unigrams and bigrams. A document's importance weight is
the ratio of its likelihoods under the target and raw models. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to their weights
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.text import RaggedArray, iter_batch_slices, to_utf8_bytes, hash_words
from eventkeep.operators.ordering import number_rows
from eventkeep.sources.scratch import materialize

BUCKET_BITS = 14


def count_ngram_buckets(docs_df: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task emits one partial count per bucket."""
    partials_df = docs_df.select(to_utf8_bytes("text")).mapInArrow(
        _count_partition_buckets, "bucket bigint, n bigint"
    )
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for bucket, total in partials_df.groupBy("bucket").sum("n").collect():
        counts[bucket] = total
    return counts


def compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, prior: float = 1.0
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    The target is smoothed towards the raw distribution with an average of ``prior`` pseudocounts
    per bucket, so an empty target favours no bucket.
    """
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = target_counts + prior * len(raw_counts) * raw_probs
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def log_weight(
    text: Column | str, log_ratios: np.ndarray, passage_words: int | None = 256
) -> Column:
    """Return the log importance weight of a text, or 0 if it is null or has no words.

    Log weights scale with text length, which would otherwise dominate sampling. Weights of longer
    texts are therefore normalised to ``passage_words`` words. Pass None for the unnormalised sum.
    """

    @F.arrow_udf("double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        weights = np.zeros(len(texts))
        for batch_slice in iter_batch_slices(texts):
            unigrams, bigrams = _extract_features(texts[batch_slice])
            weights[batch_slice] = sum(
                x.sums(log_ratios[x.values], np.float64) for x in (unigrams, bigrams)
            )
            if passage_words:
                weights[batch_slice] /= np.maximum(unigrams.sizes / passage_words, 1)
        return pa.array(weights)

    return compute_log_weights(to_utf8_bytes(text))


def gumbel_top_k(weights_df: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Sample ``k`` of the (``doc_id``, ``log_weight``) rows without replacement.

    Returns every row with its noisy ``sample_key``, 1-based ``rank`` and ``kept`` flag. The noise
    is a hash of the seed and id, so task retries are deterministic. Ties go to the smaller id.
    Ranking uses a range-partitioned sort, so ``k`` can be any fraction of the corpus size.
    """
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit("gumbel"), F.lit(seed), "doc_id"), 12
    )
    noise = -F.log(-F.log((random_bits + 0.5) / 2.0**52))
    sample_key = (F.col("log_weight") + noise).alias("sample_key")
    keyed_df = weights_df.select("doc_id", "log_weight", sample_key)
    ranked_df = number_rows(keyed_df, [F.desc("sample_key"), F.asc("doc_id")], "rank")
    return ranked_df.withColumn("kept", F.col("rank") <= k)


def resample(
    raw_df: DataFrame,
    target_df: DataFrame,
    fraction: float,
    passage_words: int | None = 256,
    seed: int = 0,
) -> DataFrame:
    """Sample a ``fraction`` of ``raw_df``, favouring documents that resemble ``target_df``.

    Returns one row per raw row, with only the columns produced by ``gumbel_top_k``. Both models are
    fitted on their full corpus. Duplicate rows are counted separately and get consecutive ranks.
    Texts without words have log weight 0, and an empty target results in uniform sampling.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must be between 0 and 1")
    log_ratios = compute_log_ratios(
        count_ngram_buckets(target_df), count_ngram_buckets(raw_df)
    )
    weight_col = log_weight("text", log_ratios, passage_words).alias("log_weight")
    weights_df = materialize(raw_df.select("doc_id", weight_col))
    return gumbel_top_k(weights_df, round(fraction * weights_df.count()), seed)


def _extract_features(texts: pa.Array) -> list[RaggedArray]:
    tokens = hash_words(texts)
    return [tokens.ngrams(n).buckets(BUCKET_BITS) for n in (1, 2)]


def _count_partition_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for batch_slice in iter_batch_slices(batch[0]):
            for ngram_buckets in _extract_features(batch[0][batch_slice]):
                counts += np.bincount(ngram_buckets.values, minlength=len(counts))
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

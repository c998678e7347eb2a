"""Quality filtering: apply fixed thresholds to text statistics and a calibrated classifier score.

The classifier is a logistic regression on the relative frequencies of hashed word and character
n-grams. Tasks fit it on partitions of a bounded sample and the weights are averaged. Each partition
is cross-validated, and its out-of-fold margins calibrate the probability (Platt scaling).
Scoring is one pass over Arrow batches, without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.llm.labels import sample_labelled_texts
from eventkeep.llm.text import (
    GOLDEN_RATIO_64,
    RaggedArray,
    to_code_points,
    window_coverage_mask,
    is_space,
    iter_batch_slices,
    to_byte_arrays,
    to_utf8_bytes,
    hash_words,
)
from eventkeep.sources.scratch import working_tables

FEATURE_BITS = 18
SYMBOLS = b"#*$%&|<>"

_ASSESSMENT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, probability double, grade string
"""
_ROWS_PER_PARTITION = 1000
_FOLDS = 4
_EPOCHS = 12
# Weight of a row's loss relative to the L2 penalty. It is large because frequencies are small.
_LOSS_WEIGHT = 300.0
# Value of the constant intercept feature, roughly the norm of a text's frequency vector.
_INTERCEPT_SCALING = 0.2


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds for quality filtering."""

    min_words: int = 10
    # Maximum percentage of words covered by n-gram windows that occur more than once in the text.
    max_repeat_percent: int = 20
    repeat_window: int = 5
    # Minimum probability of good quality for a text to be kept, and to be graded "high".
    keep_from: float = 0.5
    high_from: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression with one weight per feature bucket and an intercept, already calibrated."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, feature_groups: list[RaggedArray]) -> np.ndarray:
        margins = sum(
            group.sums(self.weights[group.values], np.float64)
            / np.maximum(group.sizes, 1)
            for group in feature_groups
        )
        return _sigmoid(margins + self.intercept)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, seed: int = 0
) -> QualityModel:
    """Fit the classifier on the full texts of at most ``max_rows`` labelled documents.

    Duplicate rows count once. Without usable labels the model predicts 0.5 for every text. With
    labels of a single class, it predicts approximately the smoothed class prior.
    """
    examples = sample_labelled_texts(docs, labels, max_rows, seed).withColumn(
        "text", to_utf8_bytes("text")
    )
    with working_tables(docs.sparkSession) as checkpoint:
        examples = checkpoint(examples.distinct())
        n_partitions = math.ceil(examples.count() / _ROWS_PER_PARTITION)
        if n_partitions == 0:
            return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0)
        partition_fits = (
            examples.groupBy(
                F.pmod(F.hash("doc_id"), F.lit(n_partitions)).alias("part")
            )
            .applyInArrow(
                _fit_partition,
                "weights binary, margins array<double>, good array<boolean>",
            )
            .collect()
        )
    partition_fits.sort(key=lambda fit: fit.margins)
    weights = np.mean(
        [np.frombuffer(fit.weights, np.float32) for fit in partition_fits], axis=0
    )
    slope, offset = _calibrate(
        np.concatenate([fit.margins for fit in partition_fits]),
        np.concatenate([fit.good for fit in partition_fits]),
    )
    return QualityModel(
        slope * weights[:-1], slope * _INTERCEPT_SCALING * float(weights[-1]) + offset
    )


def assess_quality(
    text: Column | str, model: QualityModel, rules: QualityRules = QualityRules()
) -> Column:
    """Return a struct column with a text's quality metrics and filtering decision.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` are counts over the whole text.
    ``base_failed`` flags text that is too short or too repetitive. ``kept`` requires that to be
    false and the ``probability`` of good quality to meet its threshold. ``grade`` is ``rejected``,
    ``fair`` or ``high``. A null text is treated as empty, so it has no words and is rejected.
    """
    broadcast_weights = SparkSession.active().sparkContext.broadcast(model.weights)
    intercept = model.intercept

    @F.arrow_udf(_ASSESSMENT_SCHEMA)
    def assess(texts: pa.Array) -> pa.Array:
        executor_model = QualityModel(broadcast_weights.value, intercept)
        return pa.concat_arrays(
            [
                _assess_batch(texts[row_slice], executor_model, rules)
                for row_slice in iter_batch_slices(texts)
            ]
        )

    return assess(to_utf8_bytes(text))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows whose ``text`` passes, unchanged. Duplicates are all kept or all dropped."""
    return docs.where(assess_quality("text", model, rules)["kept"])


def _assess_batch(
    texts: pa.Array, model: QualityModel, rules: QualityRules
) -> pa.StructArray:
    tokens = hash_words(texts)
    text_bytes = to_byte_arrays(texts)
    is_char_start = text_bytes.values & 0xC0 != 0x80
    n_repeat_words = tokens.sums(_in_repeated_window(tokens, rules.repeat_window))
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * tokens.sizes
    base_failed = (tokens.sizes < rules.min_words) | too_repetitive
    probability = model.probabilities(_extract_features(texts, tokens))
    passes_filter = ~base_failed & (probability >= rules.keep_from)
    fields = {
        "n_words": tokens.sizes,
        "word_chars": text_bytes.sums(is_char_start & ~is_space(text_bytes.values)),
        "n_symbols": text_bytes.sums(
            np.logical_or.reduce([text_bytes.values == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts.to_pylist()), np.int64
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": passes_filter,
        "probability": probability,
        "grade": np.select(
            [~passes_filter, probability < rules.high_from],
            ["rejected", "fair"],
            "high",
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _in_repeated_window(tokens: RaggedArray, width: int) -> np.ndarray:
    """Return a mask of the words covered by a ``width``-word window that repeats in the same text."""
    windows = tokens.ngrams(width)
    text_index = windows.owners()
    keys = windows.values + text_index.view(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    window_starts = (
        np.flatnonzero(is_repeated)
        + (tokens.bounds - windows.bounds)[text_index[is_repeated]]
    )
    return window_coverage_mask(window_starts, width, len(tokens.values))


def _extract_features(texts: pa.Array, tokens: RaggedArray) -> list[RaggedArray]:
    """Return hash buckets per feature group: word unigrams and bigrams, character 3- and 4-grams."""
    # Replace any word that repeats the previous word with the same sentinel token.
    repeats_previous = np.diff(tokens.values, prepend=np.uint64(0)) == 0
    repeats_previous[tokens.bounds[:-1][tokens.sizes > 0]] = False
    masked_tokens = RaggedArray(
        np.where(repeats_previous, GOLDEN_RATIO_64, tokens.values), tokens.bounds
    )
    code_points = to_code_points(texts)
    feature_groups = [
        masked_tokens.ngrams(1),
        masked_tokens.ngrams(2),
        code_points.ngrams(3),
        code_points.ngrams(4),
    ]
    return [group.buckets(FEATURE_BITS) for group in feature_groups]


def _build_sparse_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct buckets and their frequencies. The last bucket is the intercept."""
    rows = []
    for row_slice in iter_batch_slices(texts):
        for feature_groups in zip(
            *_extract_features(texts[row_slice], hash_words(texts[row_slice]))
        ):
            ngram_weights = [
                np.full(len(group), 1 / max(len(group), 1)) for group in feature_groups
            ]
            buckets, inverse_indices = np.unique(
                np.concatenate([*feature_groups, [1 << FEATURE_BITS]]),
                return_inverse=True,
            )
            frequencies = np.bincount(
                inverse_indices, np.concatenate([*ngram_weights, [_INTERCEPT_SCALING]])
            )
            rows.append((buckets.astype(np.int32), frequencies.astype(np.float32)))
    return rows


def _fit_partition(examples: pa.Table) -> pa.Table:
    """Fit one model per fold simultaneously by dual coordinate ascent, which needs no step size."""
    examples = examples.sort_by([("good", "ascending"), ("doc_id", "ascending")])
    rows = _build_sparse_features(examples["text"].combine_chunks())
    labels = examples["good"].to_numpy()
    fold_ids = np.arange(len(rows)) % _FOLDS
    train_mask = fold_ids[:, None] != np.arange(_FOLDS)
    weights = np.zeros(((1 << FEATURE_BITS) + 1, _FOLDS), np.float32)
    duals = np.zeros((len(rows), _FOLDS))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(rows)):
            buckets, frequencies = rows[row]
            active_weights = weights.take(buckets, axis=0)
            error = labels[row] - _sigmoid(frequencies @ active_weights)
            curvature = 1 + _LOSS_WEIGHT * (frequencies @ frequencies) / 4
            step = train_mask[row] * (error - duals[row]) / curvature
            duals[row] += step
            weights[buckets] = active_weights + np.outer(
                frequencies, _LOSS_WEIGHT * step
            )
    held_out_margins = [
        float(x @ weights[buckets, fold]) for (buckets, x), fold in zip(rows, fold_ids)
    ]
    mean_weights = weights.mean(axis=1).tobytes()
    return pa.table(
        {
            "weights": [mean_weights],
            "margins": [held_out_margins],
            "good": [labels.tolist()],
        }
    )


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that map held-out margins to log odds, using damped Newton steps."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    # Smoothed targets keep the slope finite when the classes are perfectly separable.
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(200):
        predicted = _sigmoid(design @ coefficients)
        hessian = (design.T * predicted * (1 - predicted)) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - predicted))
        coefficients += step / max(1, np.abs(design @ step).max())
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)

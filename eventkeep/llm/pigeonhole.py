"""Candidate generation for an exact Jaccard join, using partition-based pigeonhole filtering.

Sets are grouped into power-of-two size bands, and each band hashes all tokens into a fixed number
of segments. The larger set of a pair probes for the smaller one, in its own band. If the two differ
in at most H tokens, probing any H + 1 *units* finds the match. A segment provides two units:

1. the sets with an identical subset in this segment;
2. the sets whose subset has one token more or fewer, found through one-deletion neighbourhoods.

A set has more units than it needs and skips those with the longest inverted lists, so that
boilerplate is rarely probed (Deng et al., "An Efficient Partition Based Method for Exact Set
Similarity Joins", 2015).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkeep.llm.text import GOLDEN_RATIO_64, RaggedArray, split_by_size, mix64
from eventkeep.operators.joins import lookup

# A posting represents a whole subset or a one-deletion variant. `units` is the number of probe units
# its segment provides, 0 outside the set's own band. `spare` is how many units the set can skip.
_POSTINGS_SCHEMA = """
    signature bigint, whole boolean, set_id bigint, size int, segment int, units tinyint, spare int
"""
_MIN_SEGMENTS = 16
_TOKENS_PER_SLICE = 1 << 16


def build_shared_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index the non-empty sets (``set_id``, ``tokens``) and keep the postings that match another.

    ``n_whole`` and ``n_shortened`` count the whole-subset and one-deletion postings per signature.
    """
    postings = sets.select("set_id", "tokens").mapInArrow(
        partial(_index_sets, threshold), _POSTINGS_SCHEMA
    )
    is_whole = F.col("whole")
    signature_counts = (
        postings.groupBy("signature")
        .agg(
            F.count_if(is_whole).alias("n_whole"),
            F.count_if(~is_whole).alias("n_shortened"),
        )
        .where((F.col("n_whole") > 0) & (F.col("n_whole") + F.col("n_shortened") > 1))
    )
    return lookup(postings, signature_counts, ["signature"], "inner")


def allocate_probes(postings: DataFrame) -> DataFrame:
    """Select the cheapest inverted lists (``signature``, ``whole``) covering each set's matches.

    Only matches up to the set's own ``size`` are considered. A set whose units have zero cost gets
    no rows. ``centrality`` is the average number of other sets that share the set's subsets.
    """
    is_whole, level = F.col("whole"), F.col("level")
    exact_lookup = _lookup_struct(1, True, F.col("n_whole") - 1)
    insertion_lookup = _lookup_struct(2, False, F.col("n_shortened"))
    deletion_lookup = _lookup_struct(2, True, F.col("n_whole"))
    lookups = F.when(is_whole, F.array(exact_lookup, insertion_lookup)).otherwise(
        F.array(deletion_lookup)
    )
    candidate_probes = (
        postings.where(F.col("units") > 0)
        .repartition("set_id")
        .select(
            "set_id",
            "size",
            "segment",
            "units",
            "spare",
            "signature",
            F.inline(lookups),
        )
        .where(level <= F.col("units"))
    )

    def sum_list_lengths(target_level: int, *partition_cols: str) -> Column:
        length = F.when(level == target_level, F.col("length")).otherwise(0)
        return F.sum(length).over(Window.partitionBy(*partition_cols))

    # The second unit requires the first, so its cost is at least that of the first.
    first_cost = sum_list_lengths(1, "set_id", "segment")
    second_cost = sum_list_lengths(2, "set_id", "segment")
    cost_desc_window = Window.partitionBy("set_id").orderBy(
        F.desc("cost"), "segment", F.desc("level")
    )
    return (
        candidate_probes.withColumn(
            "cost",
            F.when(level == 1, first_cost).otherwise(
                F.greatest(first_cost, second_cost)
            ),
        )
        .withColumn("centrality", sum_list_lengths(1, "set_id") / F.col("size"))
        .withColumn("unit_rank", F.dense_rank().over(cost_desc_window))
        .where((F.col("unit_rank") > F.col("spare")) & (F.col("length") > 0))
        .select("set_id", "size", "centrality", "signature", "whole")
    )


def _lookup_struct(level: int, is_whole: bool, length: Column) -> Column:
    fields = {"level": F.lit(level), "whole": F.lit(is_whole), "length": length}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _index_sets(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each set in its own size band, and in the next band if that could contain a match."""
    for batch in batches:
        for row_slice in split_by_size(
            batch["tokens"].value_lengths().to_numpy(), _TOKENS_PER_SLICE
        ):
            ids = batch["set_id"][row_slice].to_numpy()
            sets = RaggedArray.from_arrow(batch["tokens"][row_slice])
            band = _get_size_band(sets.sizes)
            yield _build_postings_batch(ids, sets, band, threshold, seeking=True)
            needs_next_band = (
                _get_size_band(
                    sets.sizes * threshold.denominator // threshold.numerator
                )
                > band
            )
            if needs_next_band.any():
                next_band_sets = RaggedArray.from_arrow(
                    batch["tokens"][row_slice].filter(needs_next_band)
                )
                next_band = band[needs_next_band] + 1
                yield _build_postings_batch(
                    ids[needs_next_band],
                    next_band_sets,
                    next_band,
                    threshold,
                    seeking=False,
                )


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers [2^(b - 1), 2^b)."""
    return np.frexp(sizes)[1].astype(np.int64)


def _build_postings_batch(
    ids: np.ndarray,
    sets: RaggedArray,
    band: np.ndarray,
    threshold: Fraction,
    seeking: bool,
) -> pa.RecordBatch:
    n_segments = np.maximum(np.ceil(2.0**band * float(1 - threshold)), _MIN_SEGMENTS)
    token_set_index = sets.owners()
    segment_keys = token_set_index << 32 | (
        sets.values % n_segments.astype(np.uint64)[token_set_index]
    ).view(np.int64)
    order = np.argsort(segment_keys)
    segment_keys = segment_keys[order]
    tokens = sets.values[order]
    subset_starts = np.flatnonzero(np.diff(segment_keys, prepend=-1))
    lengths = np.diff(subset_starts, append=len(segment_keys))
    set_index = segment_keys[subset_starts] >> 32
    segment = segment_keys[subset_starts] & 0xFFFFFFFF

    # A subset's signature is the sum of its tokens, so deleting a token is a subtraction.
    band_salt = mix64(band.view(np.uint64) * GOLDEN_RATIO_64)
    signatures = np.add.reduceat(tokens, subset_starts) + band_salt[set_index]
    # Empty subsets are too common to index, so a single-token subset provides only the first unit.
    deletable = np.repeat(lengths > 1, lengths)
    parent_subset = np.repeat(np.arange(len(subset_starts)), lengths)[deletable]
    units = np.minimum(lengths, 2)

    max_distance_ratio = 2 * (1 - threshold) / (1 + threshold)
    required_units = (
        sets.sizes * max_distance_ratio.numerator // max_distance_ratio.denominator + 1
    )
    spare_units = np.bincount(set_index, units).astype(np.int64) - required_units
    # A set whose tokens hash to too few segments falls back to probing its entire band.
    needs_fallback = spare_units < 0
    units = units * (seeking & ~needs_fallback[set_index])

    all_set_indices = np.arange(len(sets))
    posting_set_index = np.concatenate(
        [set_index, all_set_indices, set_index[parent_subset]]
    )
    return pa.record_batch(
        {
            "signature": _concat(
                np.int64,
                signatures,
                band_salt,
                signatures[parent_subset] - tokens[deletable],
            ),
            "whole": np.arange(len(posting_set_index)) < len(set_index) + len(sets),
            "set_id": ids[posting_set_index],
            "size": sets.sizes[posting_set_index].astype(np.int32),
            "segment": _concat(
                np.int32, segment, np.full(len(sets), -1), segment[parent_subset]
            ),
            "units": _concat(
                np.int8, units, seeking & needs_fallback, units[parent_subset]
            ),
            "spare": np.maximum(spare_units, 0)[posting_set_index].astype(np.int32),
        }
    )


def _concat(dtype: type, *arrays: np.ndarray) -> np.ndarray:
    return np.concatenate(arrays).astype(dtype)

"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, using the smallest document id as the representative.
2. Prune sets that have too many unique shingles to reach the threshold with any other set.
3. Index the remaining sets with ``pigeonhole`` and choose the posting lists each must probe.
4. Group query sets that probe the same lists by their *anchor*, the most central of them. Fetch
   candidates once per group and verify them in tiles of bounded size.

When only connected components are needed, each set is first verified against its anchor. Sets that
match it are already connected and need no pairwise comparison, which avoids quadratic cost on large
clusters of near-duplicates.

A set holds the 64-bit hashes of a text's distinct shingles, after ASCII lowercasing. A text shorter
than the shingle size forms a single shingle. Null texts and texts without words never match.
Rows with a null id are ignored. Rows that share an id are treated as one document; if their texts
differ, the one that sorts last is used for the near-duplicate search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.corpus import filter_to_ids, exclude_ids
from eventkeep.llm.pigeonhole import allocate_probes, build_shared_postings
from eventkeep.llm.text import (
    RaggedArray,
    mix64,
    iter_batch_slices,
    to_utf8_bytes,
    hash_words,
)
from eventkeep.operators.graph import connected_components
from eventkeep.operators.joins import lookup
from eventkeep.sources.scratch import Materializer, materialize, working_tables

# Approximate shingles per tile side. Small sets get a minimum weight to bound the sets per tile.
_TILE_TOKENS = 1 << 16
_MIN_SET_WEIGHT = 256
# Query sets in the same cell share their candidates.
_CELL_KEY = ["anchor", "attached"]
_LINKS_SCHEMA = "a bigint, b bigint, intersection_size bigint, union_size bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and Jaccard threshold for linking two documents as near-duplicates."""

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if not 0.5 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be from 0.5 to 1, and a shingle at least one word"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def links(self, intersection_size, union_size):
        """Check the Jaccard threshold using integer arithmetic. Accepts arrays or columns."""
        return (
            intersection_size * self.fraction.denominator
            >= union_size * self.fraction.numerator
        )


@dataclass(frozen=True)
class SimilarityJoin:
    # doc_id, n_shingles, set_id (the smallest doc_id with the same non-empty shingle set)
    members: DataFrame
    # a, b, intersection_size, union_size: one row per matching pair of set ids, with a < b
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other documents it matches."""
        doc_counts_df = self.members.groupBy("set_id").agg(F.count("*").alias("n"))
        symmetric_links_df = self.links.select("a", "b").union(
            self.links.select("b", "a")
        )
        neighbour_counts_df = lookup(
            symmetric_links_df.toDF("linked_id", "set_id"), doc_counts_df, ["set_id"]
        )
        counts_by_set = doc_counts_df.union(
            neighbour_counts_df.select("linked_id", "n")
        ).groupBy("set_id")
        link_counts_df = lookup(
            self.members,
            counts_by_set.agg((F.sum("n") - 1).alias("n_links")),
            ["set_id"],
        )
        return link_counts_df.select("doc_id", "n_links")


def similarity_join(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoin:
    """Return all matching pairs of distinct shingle sets and the document-to-set mapping."""
    return _run_similarity_join(docs_df, config, every_link=True)


def find_near_duplicate_groups(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` for each document.

    ``component_id`` is the smallest id in the document's connected component, including its own.
    ``set_id`` is the smallest id with an identical shingle set.
    """
    join_result = _run_similarity_join(docs_df, config, every_link=False)
    components_df = connected_components(join_result.links).toDF("set_id", "component")
    return lookup(join_result.members, components_df, ["set_id"]).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "set_id").alias("component_id"),
        "set_id",
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows with each near-duplicate group's smallest id or a null id, unchanged."""
    groups_df = find_near_duplicate_groups(docs_df, config)
    duplicate_ids_df = groups_df.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return exclude_ids(docs_df, materialize(duplicate_ids_df))


def _run_similarity_join(
    docs_df: DataFrame, config: SimilarityConfig, every_link: bool
) -> SimilarityJoin:
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    texts_df = texts_df.where(F.col("doc_id").isNotNull())
    with working_tables(docs_df.sparkSession) as materialize_temp:
        members_df = materialize(_assign_set_ids(texts_df, config, materialize_temp))
        eligible_df = filter_to_ids(
            texts_df, materialize_temp(_prefilter_set_ids(texts_df, members_df, config))
        )
        sets_df = materialize_temp(
            eligible_df.groupBy(F.col("doc_id").alias("set_id"))
            .agg(F.max("text").alias("text"))
            .select(
                "set_id", _summarize_shingles(config, share=1)["tokens"].alias("tokens")
            )
        ).where(F.size("tokens") > 0)
        postings_df = materialize_temp(build_shared_postings(sets_df, config.fraction))
        probes_df = materialize_temp(allocate_probes(postings_df))
        queries_df = _assign_anchors(probes_df).withColumn("attached", F.lit(False))
        queries_df = materialize_temp(
            queries_df if every_link else _mark_attached(queries_df, sets_df, config)
        )
        candidates_df = materialize_temp(
            _generate_candidates(probes_df, postings_df, queries_df, config)
        )
        links_df = _verify_candidates(
            queries_df, candidates_df, sets_df, config, every_link
        )
        if not every_link:
            anchor_links_df = queries_df.where("attached").select("anchor", "set_id")
            links_df = links_df.select("a", "b").union(anchor_links_df)
        return SimilarityJoin(members_df.drop("fingerprint"), materialize(links_df))


def _assign_set_ids(
    texts_df: DataFrame, config: SimilarityConfig, materialize_temp: Materializer
) -> DataFrame:
    """Return each document with its shingle set's size, fingerprint and representative id."""
    set_key = ["n_shingles", "fingerprint", "checksum"]
    summaries_df = texts_df.select(
        "doc_id", _summarize_shingles(config, share=0).alias("set")
    )
    summaries_df = materialize_temp(
        summaries_df.select("doc_id", "set.*").drop("tokens").distinct()
    )
    non_empty_df = summaries_df.where(F.col("n_shingles") > 0)
    representatives_df = non_empty_df.groupBy(*set_key).agg(
        F.min("doc_id").alias("first_id")
    )
    return lookup(summaries_df, representatives_df, set_key).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first_id", "doc_id").alias("set_id"),
        "fingerprint",
    )


def _prefilter_set_ids(
    texts_df: DataFrame, members_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ids of sets that could reach the similarity threshold.

    A shingle unique to one set cannot be in any intersection. Counting unique shingles in a fixed
    part of the hash range gives a lower bound that prunes most sets with no false negatives.
    """
    sampled_df = texts_df.select(
        _summarize_shingles(config, share=2 * (1 - config.threshold)).alias("set")
    )
    unique_counts_df = (
        sampled_df.select(
            "set.fingerprint", F.explode_outer("set.tokens").alias("token")
        )
        .groupBy("token")
        .agg(
            F.min("fingerprint").alias("fingerprint"),
            F.max("fingerprint").alias("last"),
        )
        .where(F.col("fingerprint") == F.col("last"))
        .groupBy("fingerprint")
        .agg(F.count("token").alias("n_own"))
    )
    size = F.col("n_shingles")
    sets_df = members_df.where((F.col("doc_id") == F.col("set_id")) & (size > 0))
    can_match = config.links(size - F.zeroifnull("n_own"), size)
    return (
        sets_df.join(unique_counts_df, "fingerprint", "left")
        .where(can_match)
        .select("doc_id")
    )


def _assign_anchors(probes_df: DataFrame) -> DataFrame:
    """Assign each query set an anchor: the most central set that probes one of its signatures."""
    rank_key = F.struct("centrality", "set_id")
    signature_anchors_df = probes_df.groupBy("signature").agg(
        F.max(rank_key).alias("leader")
    )
    return (
        lookup(
            probes_df.select("set_id", "size", "signature"),
            signature_anchors_df,
            ["signature"],
            "inner",
        )
        .groupBy("set_id", "size")
        .agg(F.max("leader")["set_id"].alias("anchor"))
    )


def _mark_attached(
    queries_df: DataFrame, sets_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Flag query sets as ``attached`` if they match their anchor or are their own anchor."""
    is_anchor = F.col("set_id") == F.col("anchor")
    pairs_df = queries_df.where(~is_anchor).join(sets_df, "set_id")
    pairs_df = pairs_df.join(
        sets_df.toDF("anchor", "anchor_tokens"), "anchor"
    ).withColumn(
        "common", F.size(F.array_intersect("tokens", "anchor_tokens")).cast("bigint")
    )
    union_size = F.col("size") - F.col("common") + F.size("anchor_tokens")
    verified_df = pairs_df.withColumn(
        "attached", config.links(F.col("common"), union_size)
    )
    anchors_df = queries_df.where(is_anchor).withColumn("attached", F.lit(True))
    return anchors_df.union(verified_df.select(*anchors_df.columns))


def _generate_candidates(
    probes_df: DataFrame,
    postings_df: DataFrame,
    queries_df: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return size-filtered candidates from each cell's posting lists, excluding already connected sets."""
    cell_probes_df = (
        probes_df.join(queries_df.select("set_id", *_CELL_KEY), "set_id")
        .groupBy(*_CELL_KEY, "signature", "whole")
        .agg(
            F.min("size").cast("bigint").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )
    size = F.col("size").cast("bigint")
    candidates_df = (
        postings_df.select("signature", "whole", "set_id", "size")
        .join(cell_probes_df, ["signature", "whole"])
        .where((size <= F.col("largest")) & config.links(size, F.col("smallest")))
        .where(~(F.col("attached") & (F.col("set_id") == F.col("anchor"))))
        .select(*queries_df.columns)
        .distinct()
    )
    connected_df = queries_df.where("attached").select(
        "set_id", *_CELL_KEY, F.lit(True).alias("connected")
    )
    flagged_df = candidates_df.join(connected_df, ["set_id", *_CELL_KEY], "left")
    return flagged_df.where(F.col("connected").isNull()).select(*queries_df.columns)


def _verify_candidates(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    sets_df: DataFrame,
    config: SimilarityConfig,
    every_link: bool,
) -> DataFrame:
    """Split each cell's queries and candidates into blocks, and verify each block pair as one tile."""
    is_query = F.col("seeks")
    combined_df = queries_df.withColumn("seeks", F.lit(True))
    combined_df = combined_df.unionByName(
        candidates_df.withColumn("seeks", F.lit(False))
    )

    def count_blocks(side_filter: Column) -> Column:
        weight = F.least(
            F.greatest("size", F.lit(_MIN_SET_WEIGHT)), F.lit(_TILE_TOKENS)
        )
        return F.ceil(F.sum(F.when(side_filter, weight)) / _TILE_TOKENS)

    grids_df = combined_df.groupBy(*_CELL_KEY).agg(
        count_blocks(is_query).alias("rows"), count_blocks(~is_query).alias("cols")
    )
    block_id = F.pmod(
        F.xxhash64("set_id"), F.when(is_query, F.col("rows")).otherwise(F.col("cols"))
    )
    opposite_block_ids = F.sequence(
        F.lit(0), F.when(is_query, F.col("cols")).otherwise(F.col("rows")) - 1
    )
    tiled_df = (
        lookup(combined_df, grids_df.where(F.col("cols") > 0), _CELL_KEY, "inner")
        .join(sets_df, "set_id")
        .withColumn("across", F.explode(opposite_block_ids))
        .select(
            *_CELL_KEY,
            F.when(is_query, block_id).otherwise(F.col("across")).alias("row"),
            F.when(is_query, F.col("across")).otherwise(block_id).alias("col"),
            "seeks",
            "set_id",
            "tokens",
        )
    )
    # Most tiles are tiny and a few are full; range partitioning handles this skew better than hashing.
    tile_key = [*_CELL_KEY, "row", "col"]
    tiles = tiled_df.repartitionByRange(*tile_key).groupBy(*tile_key)
    return tiles.applyInArrow(
        lambda tile: _verify_tile(tile, config, every_link), _LINKS_SCHEMA
    )


def _verify_tile(
    tile: pa.Table, config: SimilarityConfig, every_link: bool
) -> pa.Table:
    """Return a tile's matching pairs: all if ``every_link``, otherwise enough to preserve connectivity."""
    queries = tile.filter(tile["seeks"])
    candidates = tile.filter(pc.invert(tile["seeks"]))
    link_batches = [np.empty((4, 0), np.int64)]
    if len(queries) and len(candidates):
        query_sets = RaggedArray.from_arrow(queries["tokens"].combine_chunks())
        candidate_sets = RaggedArray.from_arrow(candidates["tokens"].combine_chunks())
        candidate_ids = candidates["set_id"].to_numpy()
        candidate_sizes = candidate_sets.sizes
        component_ids = np.arange(len(candidate_ids))
        overlaps = _iter_intersection_sizes(query_sets, candidate_sets)
        for query_id, query_size, intersection_sizes in zip(
            queries["set_id"].to_numpy(), query_sets.sizes, overlaps
        ):
            union_sizes = query_size + candidate_sizes - intersection_sizes
            is_smaller = (candidate_sizes < query_size) | (
                (candidate_sizes == query_size) & (candidate_ids < query_id)
            )
            matches = np.flatnonzero(
                is_smaller & config.links(intersection_sizes, union_sizes)
            )
            if len(matches) and not every_link:
                matched_components, first_indices = np.unique(
                    component_ids[matches], return_index=True
                )
                component_ids[np.isin(component_ids, matched_components)] = (
                    matched_components[0]
                )
                matches = matches[first_indices]
            endpoints = np.minimum(candidate_ids[matches], query_id), np.maximum(
                candidate_ids[matches], query_id
            )
            link_batches.append(
                np.stack(
                    [*endpoints, intersection_sizes[matches], union_sizes[matches]]
                )
            )
    return pa.table(
        list(np.hstack(link_batches)),
        names=["a", "b", "intersection_size", "union_size"],
    )


def _iter_intersection_sizes(
    query_sets: RaggedArray, candidate_sets: RaggedArray
) -> Iterator[np.ndarray]:
    """For each query set, yield the sizes of its intersections with all candidate sets."""
    vocab, token_ids = np.unique(query_sets.values, return_inverse=True)
    positions = np.searchsorted(vocab, candidate_sets.values) % len(vocab)
    encoded_candidates = RaggedArray(positions, candidate_sets.bounds).where(
        vocab[positions] == candidate_sets.values
    )
    in_query = np.zeros(len(vocab), bool)
    for query_token_ids in RaggedArray(token_ids, query_sets.bounds):
        in_query[query_token_ids] = True
        yield encoded_candidates.sums(in_query[encoded_candidates.values])
        in_query[query_token_ids] = False


def _summarize_shingles(config: SimilarityConfig, share: float) -> Column:
    """Return the size, 128-bit digest and sampled hashes of the shingle set of ``text``.

    The sample contains the hashes that fall in the lowest ``share`` of the hash range.
    """
    hash_cutoff = np.uint64(min(share, 1) * 2**32)

    @F.arrow_udf(
        "n_shingles bigint, fingerprint bigint, checksum bigint, tokens array<bigint>"
    )
    def summarize_batch(texts: pa.Array) -> pa.Array:
        chunks = []
        for batch_slice in iter_batch_slices(texts):
            sets = _build_shingle_sets(texts[batch_slice], config.shingle_words)
            fields = {
                "n_shingles": sets.sizes,
                "fingerprint": sets.sums(sets.values.view(np.int64)),
                "checksum": sets.sums(mix64(sets.values).view(np.int64)),
                "tokens": sets.where(
                    sets.values >> np.uint64(32) < hash_cutoff
                ).to_arrow(),
            }
            chunks.append(pa.record_batch(fields).to_struct_array())
        return pa.concat_arrays(chunks)

    return summarize_batch("text")


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    tokens = hash_words(texts, fold_case=True)
    shingles = tokens.ngrams(shingle_words).scrambled()
    short_mask = (tokens.sizes > 0) & (tokens.sizes < shingle_words)
    short_text_hashes = [
        xxhash.xxh3_64_intdigest(words)
        for words, is_short in zip(tokens, short_mask)
        if is_short
    ]
    values = np.insert(
        shingles.values,
        shingles.bounds[:-1][short_mask],
        np.array(short_text_hashes, np.uint64),
    )
    shingles = RaggedArray.of_sizes(values, shingles.sizes + short_mask)
    for doc_shingles in shingles:
        doc_shingles.sort()
    is_first_occurrence = np.diff(shingles.values, prepend=np.uint64(0)) != 0
    is_first_occurrence[shingles.bounds[:-1][shingles.sizes > 0]] = True
    return shingles.where(is_first_occurrence)

"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Each vector is encoded as a 64-bit code with a learned rotation (Gong and Lazebnik, "Iterative
Quantization", 2011). The index is hash-partitioned into shards of bounded size. Each task processes
one shard and one block of queries, and builds a lookup table per code substring. Two codes within a
Hamming radius are close in at least one substring, so probing nearby keys retrieves every such code
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). The candidates are
then reranked by exact inner product.

Rows with a null id are dropped, as are vectors that are null, empty or all zeros, or that contain a
null or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, and
columns other than ``vec_id`` and ``embedding`` are ignored.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkeep.sources.scratch import materialize

CODE_BITS = 64

_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, hamming int"
_ROTATION_STEPS = 30
# Base radius increment when retrying queries that returned too few neighbours.
_WIDENING = 6


@dataclass(frozen=True)
class Encoder:
    """Maps vectors onto the unit sphere and quantizes them to binary codes.

    On the sphere, the nearest neighbour has the largest inner product. Indexed vectors are divided
    by the maximum norm and get an extra component that brings them to unit length. Queries are
    normalised, so their extra component is zero.
    """

    dimension: int
    longest: float
    mean: np.ndarray
    projection: np.ndarray

    def index_codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(_lift_to_unit_sphere(vectors / self.longest))

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(
            _lift_to_unit_sphere(
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            )
        )

    def _codes(self, points: np.ndarray) -> np.ndarray:
        return np.packbits((points - self.mean) @ self.projection > 0).view(np.uint64)


@dataclass(frozen=True)
class VectorIndex:
    # Columns: vec_id, vector, code
    rows: DataFrame
    size: int
    encoder: Encoder
    # Upper bound on the average number of vectors per shard and per query block.
    block_rows: int


class HammingIndex:
    """Multi-index with one lookup table per code substring of about log2(len(codes)) bits."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        n_substrings = int(np.clip(round(CODE_BITS / math.log2(len(codes) + 2)), 4, 16))
        self._tables = []
        for low, high in pairwise(
            np.linspace(0, CODE_BITS, n_substrings + 1, dtype=int).tolist()
        ):
            n_keys = 1 << high - low
            keys = (codes >> np.uint64(low)).view(np.int64) & n_keys - 1
            rows = np.argsort(keys)
            offsets = np.searchsorted(keys[rows], np.arange(n_keys + 1))
            xor_masks = np.argsort(np.bitwise_count(np.arange(n_keys)), kind="stable")
            n_masks = np.searchsorted(
                np.bitwise_count(xor_masks), np.arange(CODE_BITS + 2)
            )
            self._tables.append((low, n_keys, rows, offsets, xor_masks, n_masks))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance ``radius`` of ``code``."""
        if radius >= CODE_BITS:
            return np.arange(len(self._codes))
        is_candidate = np.zeros(len(self._codes), bool)
        # A code missed by every probe differs in at least radius + 1 bits, summed over the tables.
        bits_per_table, remainder = divmod(radius + 1, len(self._tables))
        for table_index, (low, n_keys, rows, offsets, xor_masks, n_masks) in enumerate(
            self._tables
        ):
            exclusive_radius = bits_per_table + (table_index < remainder)
            keys = xor_masks[: n_masks[exclusive_radius]] ^ (
                int(code) >> low & n_keys - 1
            )
            ends = offsets[keys + 1]
            sizes = ends - offsets[keys]
            is_candidate[
                rows[np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())]
            ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[np.bitwise_count(self._codes[candidates] ^ code) <= radius]


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``vector`` for valid rows, deduplicated by id."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    by_id = embeddings.where(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return by_id.agg(F.max(vector).alias("vector"))


def build_index(
    embeddings: DataFrame,
    fit_rows: int = 10_000,
    block_values: int = 1 << 20,
    seed: int = 0,
) -> VectorIndex:
    """Fit the rotation on at most ``fit_rows`` vectors, then encode every vector.

    ``block_values`` is the number of vector components per shard, which bounds task memory.
    """
    vectors = materialize(get_valid_vectors(embeddings))
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    size, dimension, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
    ).first()
    dimension, max_norm = dimension or 1, max_norm or 1.0
    sample = _to_matrix(
        _sample_vectors(vectors, fit_rows, seed).toArrow()["vector"], dimension
    )
    encoder = Encoder(
        dimension,
        max_norm,
        *_fit_rotation(_lift_to_unit_sphere(sample / max_norm), seed),
    )

    @F.arrow_udf("bigint")
    def encode(batch: pa.Array) -> pa.Array:
        return pa.array(
            encoder.index_codes(_to_matrix(batch, dimension)).view(np.int64)
        )

    encoded = vectors.withColumn("code", encode("vector"))
    return VectorIndex(encoded, size, encoder, max(block_values // dimension, 1))


def calibrate_radius(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    max_queries: int = 256,
) -> int:
    """Return the smallest Hamming radius that achieves ``recall`` relative to brute-force search.

    Calibration compares a sample of at most ``max_queries`` queries with every indexed vector.
    """
    sample = materialize(
        _sample_vectors(get_valid_vectors(queries), max_queries, seed=1)
    )
    distances = [row.hamming for row in _search(index, sample, k, CODE_BITS).collect()]
    return (
        int(np.quantile(distances, recall, method="higher")) if distances else CODE_BITS
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, radius: int
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours within Hamming ``radius``, excluding its own id.

    Returns ``query_id``, a one-based ``rank``, ``vec_id``, the exact inner product ``score`` and
    the ``hamming`` distance. Ties go to the smaller id. Queries with too few results are retried
    with a larger radius, so each gets ``k`` rows unless the index has fewer. A radius of 64 is a
    brute-force search.
    """
    pending = materialize(get_valid_vectors(queries))
    completed_results = []
    while True:
        results = materialize(_search(index, pending, k, radius))
        completed_ids = results.where(F.col("rank") == min(k, index.size)).select(
            "query_id"
        )
        pending = pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        if radius >= CODE_BITS or (pending := materialize(pending)).isEmpty():
            return reduce(DataFrame.union, completed_results, results)
        completed_results.append(results.join(completed_ids, "query_id", "left_semi"))
        radius = (
            CODE_BITS
            if index.size <= k
            else radius + _WIDENING * len(completed_results)
        )


def _search(index: VectorIndex, queries: DataFrame, k: int, radius: int) -> DataFrame:
    n_shards = max(math.ceil(index.size / index.block_rows), 1)
    n_blocks = max(math.ceil(queries.count() / index.block_rows), 1)

    def assign_bucket(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def explode_buckets(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    shards = index.rows.withColumn("shard", assign_bucket(n_shards)).withColumn(
        "block", explode_buckets(n_blocks)
    )
    blocks = queries.withColumn("shard", explode_buckets(n_shards)).withColumn(
        "block", assign_bucket(n_blocks)
    )
    encoder = index.encoder
    candidates = (
        shards.groupBy("shard", "block")
        .cogroup(blocks.groupBy("shard", "block"))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, encoder, k, radius),
            _SEARCH_RESULT_SCHEMA,
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "hamming"
    )
    return ranked.where(F.col("rank") <= k)


def _search_shard(
    shard: pa.Table, block: pa.Table, encoder: Encoder, k: int, radius: int
) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    codes = shard["code"].to_numpy().view(np.uint64)
    vectors = _to_matrix(shard["vector"], encoder.dimension)
    hamming_index = HammingIndex(codes)
    queries = _to_matrix(block["vector"], encoder.dimension)
    query_ids = block["vec_id"].to_numpy()
    results = [(ids[:0], ids[:0], np.empty(0), np.empty(0, np.int32))]
    for query_id, query, code in zip(query_ids, queries, encoder.query_codes(queries)):
        rows = hamming_index.within(code, radius)
        rows = rows[ids[rows] != query_id]
        # Matmul rounding can depend on row position. Sum per row so equal vectors get equal scores.
        scores = (vectors[rows] * query).sum(axis=1)
        if len(rows) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((ids[rows], -scores))[:k]
        distances = np.bitwise_count(codes[rows[top_k]] ^ code).astype(np.int32)
        results.append(
            (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k], distances)
        )
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, names=["query_id", "vec_id", "score", "hamming"])


def _fit_rotation(points: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and the PCA projection, rotated to minimise binary quantization error."""
    mean = points.sum(axis=0) / max(len(points), 1)
    centred = points - mean
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
    projected = centred @ axes
    cross_covariance = np.random.default_rng(seed).standard_normal(
        (axes.shape[1], CODE_BITS)
    )
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
        rotation = u @ vt
        cross_covariance = projected.T @ np.sign(projected @ rotation)
    return mean, axes @ rotation


def _lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
    )


def _sample_vectors(vectors: DataFrame, max_rows: int, seed: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(max_rows)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert Arrow vectors to matrix rows, zero-padded or truncated to ``dimension`` components.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]

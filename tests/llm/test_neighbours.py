import math

import numpy as np
import pytest

from eventkeep.llm import neighbours, queries
from eventkeep.llm.corpus import read_dataset
from eventkeep.llm.neighbours import CODE_BITS, HammingIndex
from tests.llm.corpora import with_clashing_columns
from tests.support import collect_rows

EMBEDDINGS = "vec_id bigint, embedding array<double>"


def make_embeddings_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS)


def compute_recall(result, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k, asserting that each query has ``k`` sorted rows with exact scores."""
    rows = collect_rows(result, "query_id", "rank", "vec_id", "score")
    assert [row[:2] for row in rows] == [
        (x, rank + 1) for x in query_ids for rank in range(k)
    ]
    hits = 0
    for i, query_id in enumerate(query_ids):
        _, _, ids, scores = zip(*rows[i * k : (i + 1) * k])
        dot_products = vectors @ vectors[query_id]
        dot_products[query_id] = -math.inf
        assert scores == pytest.approx(dot_products[list(ids)], rel=1e-12)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(set(ids) & set(np.argsort(-dot_products)[:k]))
    return hits / len(rows)


@pytest.mark.parametrize("size", [0, 1, 300, 20_000])
def test_hamming_radius_search_is_exact(size):
    rng = np.random.default_rng(size)
    query = np.uint64(0xF0F0_1234_ABCD_8001)
    flipped_bits = rng.random((size, CODE_BITS)) < rng.random((size, 1))
    index = HammingIndex(np.packbits(flipped_bits).view(np.uint64) ^ query)
    for radius in range(CODE_BITS + 1):
        expected = np.flatnonzero(flipped_bits.sum(axis=1) <= radius)
        assert np.array_equal(index.within(query, radius), expected)


def test_recall_on_sample_data(spark, sample_dir):
    ids, vectors = zip(*collect_rows(read_dataset(spark, sample_dir, "embeddings")))
    result = queries.nearest_embeddings(spark, sample_dir)
    assert compute_recall(result, np.array(vectors), range(0, len(ids), 20), 20) >= 0.9


def test_recall_across_shards_with_varying_norms_and_unseen_queries(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((40, 96))
    vectors = centroids[rng.integers(0, 40, 3000)] + 0.5 * rng.standard_normal(
        (3000, 96)
    )
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    embeddings = make_embeddings_df(spark, vectors)
    index = neighbours.build_index(embeddings, fit_rows=1000, block_values=96 * 400)
    query_embeddings = embeddings.where("vec_id % 5 = 0")
    radius = neighbours.calibrate_radius(index, query_embeddings, 10, max_queries=60)
    result = neighbours.find_nearest_neighbours(index, query_embeddings, 10, radius)
    assert radius < 24 and compute_recall(result, vectors, range(0, 3000, 5), 10) >= 0.9


def test_expands_radius_when_too_few_candidates(spark):
    vectors = np.random.default_rng(1).standard_normal((60, 8))
    embeddings = make_embeddings_df(spark, vectors)
    result = neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), embeddings, 5, 0
    )
    assert compute_recall(result, vectors, range(60), 5) > 0.5


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (9, [1.0, 2.0]),
        (9, [1.0, 2.0]),
        (8, [3.0]),
        (7, [1.0, 1.0]),
        (None, [5.0, 5.0]),
    ]
    df = spark.createDataFrame([*enumerate(invalid_vectors), *rows], EMBEDDINGS)
    embeddings = with_clashing_columns(df)
    result = neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), embeddings, 20, 3
    )
    assert collect_rows(result, "query_id", "rank", "vec_id", "score") == [
        (7, 1, 8, 3.0),
        (7, 2, 9, 3.0),
        (8, 1, 7, 3.0),
        (8, 2, 9, 3.0),
        (9, 1, 7, 3.0),
        (9, 2, 8, 3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    embeddings = spark.createDataFrame(rows, EMBEDDINGS)
    index = neighbours.build_index(embeddings)
    radius = neighbours.calibrate_radius(index, embeddings, 20)
    assert neighbours.find_nearest_neighbours(index, embeddings, 20, radius).isEmpty()

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from eventkeep.llm import jaccard, queries, queries_sql
from eventkeep.llm.jaccard import SimilarityConfig
from eventkeep.llm.pigeonhole import allocate_probes, build_shared_postings
from tests.llm.corpora import (
    ODD_TEXTS,
    assert_columns_match_sql,
    documents,
    edited,
    paragraph,
    generate_words,
    with_clashing_columns,
)
from tests.support import collect_column, collect_rows

SETS = "set_id bigint, tokens array<bigint>"


def generate_near_duplicates() -> list[str | None]:
    """Generate near-duplicates of many sizes around the threshold, a large cluster and a long chain."""
    rng, texts = random.Random(0), []
    for size in [
        *range(1, 24),
        35,
        36,
        37,
        67,
        68,
        69,
        80,
        131,
        132,
        133,
        170,
        260,
        520,
    ]:
        words = generate_words(size, size)
        for _ in range(4):
            prefix = words[: rng.randint(size * 3 // 4, size)]
            texts.append(
                edited(prefix, rng.sample(range(size), rng.randint(0, size // 40)))
            )
    texts += [
        edited(generate_words(0, 150), rng.sample(range(150), n % 7))
        for n in range(120)
    ]
    texts += [
        " ".join(generate_words(999, 900)[start : start + 100])
        for start in range(0, 800, 10)
    ]
    texts += [f"{paragraph(998, 40)} {paragraph(2000 + n, n)}" for n in range(40)]
    rng.shuffle(texts)
    return [*ODD_TEXTS, *texts]


TEXTS = generate_near_duplicates()


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: list[frozenset], threshold: float = 0.75
) -> list[tuple[int, int, int, int]]:
    pairs = []
    min_similarity = Fraction(str(threshold))
    for (a, first), (b, second) in combinations(enumerate(sets), 2):
        overlap = len(first & second)
        if overlap and overlap >= min_similarity * (
            union := len(first) + len(second) - overlap
        ):
            pairs.append((a, b, overlap, union))
    return pairs


def label_connected_components(sets: list[frozenset]) -> list[int]:
    labels = list(range(len(sets)))
    for a, b, *_ in brute_force_similar_pairs(sets):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(2, 0.5), SimilarityConfig(3, 0.9)],
)
def test_similarity_join_finds_and_counts_all_pairs(spark, similarity):
    sets = [shingles(text, similarity.shingle_words) for text in TEXTS]
    pairs = brute_force_similar_pairs(sets, similarity.threshold)
    joined = jaccard.similarity_join(documents(spark, TEXTS), similarity)
    is_first = [sets.index(shingle_set) == i for i, shingle_set in enumerate(sets)]
    assert collect_rows(joined.links) == [
        x for x in pairs if is_first[x[0]] and is_first[x[1]]
    ]
    counts = Counter(doc_id for pair in pairs for doc_id in pair[:2])
    assert collect_rows(joined.link_counts()) == [
        (n, counts[n]) for n in range(len(sets))
    ]


def test_groups_match_brute_force_with_many_tiles(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(jaccard, "_TILE_TOKENS", 4096)
    sets = [shingles(text) for text in TEXTS]
    groups = jaccard.find_near_duplicate_groups(documents(spark, TEXTS))
    expected = zip(range(len(sets)), map(len, sets), label_connected_components(sets))
    assert collect_rows(groups, "doc_id", "n_shingles", "component_id") == list(
        expected
    )


def test_sample_groups_match_sql(spark, sample_dir):
    groups = queries.similar_document_groups(spark, sample_dir)
    assert_columns_match_sql(groups, queries_sql.SIMILAR_DOCUMENT_GROUPS, sample_dir)


def test_deduplication_preserves_rows_with_min_id_per_group(spark):
    docs = with_clashing_columns(documents(spark, ODD_TEXTS))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    expected_ids = {
        None,
        *label_connected_components([shingles(text) for text in ODD_TEXTS]),
    }
    deduped = jaccard.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_rows(deduped) == [
        row for row in collect_rows(docs) if row[0] in expected_ids
    ]


def test_id_with_conflicting_texts_does_not_affect_other_ids(spark):
    rows = [
        (0, "\tsome words"),
        (0, " "),
        (1, paragraph(0, 90)),
        (2, edited(generate_words(0, 90), {9})),
    ]
    groups = jaccard.find_near_duplicate_groups(
        spark.createDataFrame(rows, ["doc_id", "text"])
    )
    assert set(collect_rows(groups, "doc_id", "component_id")) == {
        (0, 0),
        (1, 1),
        (2, 1),
    }


def test_empty_corpus_has_no_groups(spark):
    assert jaccard.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sets_sharing_only_boilerplate_generate_no_probes(spark):
    rng = random.Random(1)
    boilerplate, *unique_tokens = (
        [rng.getrandbits(63) for _ in range(70)] for _ in range(50)
    )
    rows = [
        (set_id, boilerplate + tokens) for set_id, tokens in enumerate(unique_tokens)
    ]
    postings = build_shared_postings(spark.createDataFrame(rows, SETS), Fraction(3, 4))
    assert not postings.isEmpty() and allocate_probes(postings).isEmpty()


def test_finds_candidate_when_all_tokens_fall_in_one_segment(spark):
    skewed_tokens = [i << 40 for i in range(1, 13)]
    sets = spark.createDataFrame([(1, skewed_tokens), (2, skewed_tokens[:9])], SETS)
    postings = build_shared_postings(sets, Fraction(3, 4))
    probes = allocate_probes(postings).where("set_id = 1").select("signature", "whole")
    assert 2 in collect_column(postings.join(probes, probes.columns), "set_id")

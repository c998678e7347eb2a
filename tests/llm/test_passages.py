import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventkeep.llm import queries
from eventkeep.llm.compact_windows import (
    CompactWindows,
    build_compact_windows,
    find_true_runs,
)
from eventkeep.llm.corpus import read_dataset
from eventkeep.llm.passage_matching import (
    PassageMatchConfig,
    select_minimal_probes,
    verify_document,
)
from eventkeep.llm.passages import remove_repeated_passages
from eventkeep.llm.text import RaggedArray
from eventkeep.operators import joins
from eventkeep.sources import scratch
from tests.llm.corpora import (
    ODD_TEXTS,
    documents,
    edited,
    paragraph,
    generate_words,
    with_clashing_columns,
)
from tests.support import collect_column, get_physical_plan, collect_rows

TOKEN_LISTS = st.lists(st.lists(st.integers(0, 9), max_size=40), min_size=1, max_size=4)


def find_verbatim_repeats(
    texts: list[str | None], ngram_size: int = 50
) -> list[set[int]]:
    """Return, for each text, the word positions covered by an n-gram seen in an earlier text."""
    first_doc_by_ngram, repeats = {}, []
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        repeats.append(set())
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    hash(tuple(words[start : start + ngram_size])), doc_id
                )
                < doc_id
            ):
                repeats[-1].update(range(start, start + ngram_size))
    return repeats


def assert_passages_deduplicated(texts: list[str | None], result_df) -> None:
    """Assert that all verbatim repeats are removed and text outside removed spans is preserved.

    Only texts that share at least 20 consecutive words with an earlier text may be modified.
    """
    rows = result_df.orderBy("doc_id").collect()
    cases = zip(
        texts,
        find_verbatim_repeats(texts),
        find_verbatim_repeats(texts, 20),
        rows,
        strict=True,
    )
    for text, repeats, overlap, row in cases:
        removed = {pos for span in row.passages for pos in range(span.start, span.end)}
        assert repeats <= removed and row.removed_words == len(removed)
        assert all(
            span.end - span.start >= 50 and span.source_id < row.doc_id
            for span in row.passages
        )
        if removed:
            remaining_words = [
                word
                for pos, word in enumerate(text.encode().split())
                if pos not in removed
            ]
            assert overlap and row.text.encode().split() == remaining_words
        else:
            assert row.text == text


@pytest.fixture
def steps(monkeypatch):
    """Record the physical plan, columns and row count of each materialized intermediate table."""
    original_write = scratch._written
    recorded_steps = []

    def write_and_record(df, path):
        materialized_df = original_write(df, path)
        recorded_steps.append(
            (get_physical_plan(df), materialized_df.columns, materialized_df.count())
        )
        return materialized_df

    monkeypatch.setattr(scratch, "_written", write_and_record)
    return recorded_steps


@given(TOKEN_LISTS, st.integers(1, 8))
def test_each_min_length_passage_maps_to_one_window_with_its_min_hash(texts, width):
    flat_tokens = np.array([token for text in texts for token in text], np.uint64)
    tokens = RaggedArray.of_sizes(flat_tokens, np.array([len(text) for text in texts]))
    hashes = list(RaggedArray(build_compact_windows(tokens, 3, 1)[1], tokens.bounds))
    doc_indices, min_hashes, windows = build_compact_windows(tokens, 3, width)
    windows = CompactWindows.unpack(windows.pack(3))
    actual = [
        (doc_index, start, min_hash)
        for doc_index, min_hash, first, last in zip(
            doc_indices, min_hashes, windows.first, windows.last
        )
        for start in range(first, last + 1)
    ]
    assert actual == [
        (doc_index, start, doc_hashes[start : start + width].min())
        for doc_index, doc_hashes in enumerate(hashes)
        for start in range(len(doc_hashes) - width + 1)
    ]


def test_passage_removal_matches_hand_computed_results(spark):
    passage = generate_words(0, 120)
    texts = [
        " ".join(passage),
        f"before {' '.join(passage[:49])} after",
        f"before {' '.join(passage[10:60])} after",
        f"first line\n{' '.join(passage).encode().upper().decode()}\nlast line ",
        f"{edited(passage[:90], {45})} end",
        "  ".join(passage),
        f"{paragraph(1, 60)} {paragraph(1, 60)}",
        edited(passage, range(0, 120, 9)),
    ]
    result_df = remove_repeated_passages(documents(spark, texts))
    assert (
        get_physical_plan(result_df.where("text != ''")).count("ArrowEvalPython") == 1
    )
    assert collect_rows(result_df, "doc_id", "text", "removed_words") == [
        (0, texts[0], 0),
        (1, texts[1], 0),
        (2, "before after", 50),
        (3, "first line\nlast line ", 120),
        (4, "end", 90),
        (5, "", 120),
        (6, texts[6], 0),
        (7, texts[7], 0),
    ]


def test_finds_exact_duplicate_when_earlier_texts_share_all_its_min_hashes(spark):
    passage = generate_words(0, 70)
    shingles = [passage[start : start + 5] for start in range(66)]
    # A text that repeats one shingle has very few distinct hashes competing to be the min-hash.
    decoys = [
        " ".join([*shingle, f"x{n}"] * 12) for shingle in shingles for n in range(3)
    ]
    texts = [*decoys, " ".join(passage), f"new {' '.join(passage)}"]
    result_df = remove_repeated_passages(documents(spark, texts))
    assert collect_rows(result_df.where("removed_words > 0"), "doc_id", "text") == [
        (len(texts) - 1, "new")
    ]


def test_finds_near_duplicate_when_earlier_texts_share_all_its_min_hashes(spark):
    passage = generate_words(0, 70)
    decoys = [" ".join([*passage[start : start + 5], "x"] * 12) for start in range(66)]
    texts = [*decoys, " ".join(passage), f"new {edited(passage, {35})}"]
    modified_df = remove_repeated_passages(documents(spark, texts)).where(
        "removed_words > 0"
    )
    assert collect_rows(modified_df, "doc_id", "text") == [(len(texts) - 1, "new")]
    assert modified_df.first().passages[0].source_id == len(decoys)


def test_checks_candidate_sources_until_one_matches(spark, as_if_large):
    passage = generate_words(0, 90)
    parts = [passage[start : start + 34] for start in (0, 28, 56)] * 70
    fragments = [" ".join([*part, *[f"x{n}"] * 20]) for n, part in enumerate(parts)]
    low_similarity_copy = edited(passage, range(4, 90, 12))
    texts = [
        low_similarity_copy,
        *fragments,
        " ".join(passage),
        f"new {edited(passage, {45})}",
    ]
    modified_df = remove_repeated_passages(documents(spark, texts)).where(
        "removed_words > 0"
    )
    assert collect_rows(modified_df, "doc_id", "text") == [(len(texts) - 1, "new")]


def test_small_file_size_does_not_trigger_auto_broadcast(spark, steps, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT", -1)
    passage = generate_words(0, 70)
    decoys = [" ".join([*passage[start : start + 5], "x"] * 12) for start in range(66)]
    texts = [*decoys, " ".join(passage), f"new {edited(passage, {35})}"]
    result_df = remove_repeated_passages(documents(spark, texts))
    plans = [get_physical_plan(result_df), *(plan for plan, _, _ in steps)]
    assert sum("BroadcastExchange" in plan for plan in plans) == 0
    assert collect_rows(result_df.where("removed_words > 0"), "doc_id", "text") == [
        (len(texts) - 1, "new")
    ]


def test_plan_computes_windows_once_and_never_groups_by_hash(spark, steps):
    remove_repeated_passages(documents(spark, [paragraph(0, 90)] * 2))
    plan_lines = [line for plan, _, _ in steps for line in plan.splitlines()]
    assert (
        sum(
            all(x in line for x in ("MapInArrow", "text#", "window"))
            for line in plan_lines
        )
        == 1
    )
    assert not any(
        "keys=[min_hash" in line or "keys=[key#" in line for line in plan_lines
    )


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 6)), max_size=20),
    st.integers(1, 4),
)
def test_agreeing_returns_start_ranges_covered_by_enough_windows(extents, min_votes):
    first, offset = np.array(extents, np.int64).reshape(-1, 2).T
    counts = np.array(
        [np.sum((first <= pos) & (pos <= first + offset)) for pos in range(40)]
    )
    start_ranges = CompactWindows(first + offset, first, first + offset).agreeing(
        min_votes
    )
    assert start_ranges.tolist() == find_true_runs(counts >= min_votes).tolist()


def test_repetitive_texts_avoid_all_pairs_comparison(spark, steps):
    # Synthetic spam: any two texts match at 40 of 46 positions but share few distinct shingles.
    texts = [f"{'buy ' * 40}a{n} {'now ' * 40}b{n} {'cheap ' * 40}" for n in range(300)]
    result_df = remove_repeated_passages(documents(spark, texts))
    assert result_df.where("removed_words > 0").isEmpty()
    n_comparisons = sum(
        n_rows for _, columns, n_rows in steps if {"source_id", "pages"} <= set(columns)
    )
    assert 0 < n_comparisons < 20 * len(texts)


def test_every_source_that_removes_more_words_contains_a_probe_key():
    config = PassageMatchConfig(min_words=16, shingle_words=2)
    rng = random.Random(0)
    n_removals = 0
    hashes = [rng.getrandbits(62) for _ in range(30)]
    for _ in range(400):
        repeats = [rng.choice([1, 1, 1, 2, 9]) for _ in range(40)]
        doc_hashes = np.repeat(rng.choices(hashes, k=40), repeats)[:40].astype(
            np.uint64
        )
        removed_span = {"start": 0, "end": rng.randrange(40)}
        doc_spans = [{"start": 0, "shingles": doc_hashes.tobytes()}]
        probes = select_minimal_probes(
            np.arange(40),
            doc_hashes.astype(int) % 7 + 1,
            doc_spans,
            [removed_span],
            config,
        )
        probe_keys = {key for _, key, _, _ in probes}
        exclusions = [list(probe_keys), *(rng.sample(hashes, k=8) for _ in range(5))]
        for source_hashes in (
            doc_hashes[~np.isin(doc_hashes, excluded)] for excluded in exclusions
        ):
            pages = [{"page": 0, "shingles": source_hashes.tobytes()}]
            candidate = {"source_id": 0, "start": 0, "end": 40, "pages": pages}
            if any(
                end > removed_span["end"]
                for _, end, _ in verify_document(doc_hashes, [candidate], config)[0]
            ):
                n_removals += 1
                assert probe_keys & set(source_hashes.tolist())
    assert n_removals > 400


def test_recall_is_high_for_near_duplicates_without_a_verbatim_match(spark):
    originals = [generate_words(seed, 300) for seed in range(200)]
    # Two edits leave 106 of 116 shingles intact: a similarity of 0.84, with no 50-word exact match.
    quotes = [f"start {edited(words[100:220], {39, 80})} end" for words in originals]
    result_df = remove_repeated_passages(
        documents(spark, [*map(" ".join, originals), *quotes])
    )
    assert result_df.where("doc_id < 200 AND removed_words > 0").isEmpty()
    assert result_df.where("text = 'start end'").count() >= 194


def test_removes_passages_when_their_combined_similarity_is_below_threshold(spark):
    words = generate_words(0, 630)
    # Each edit lies in a 50-word span with no other edit, but the overall similarity is only 0.72.
    texts = [" ".join(words), edited(words, range(30, 630, 30))]
    assert (
        max(
            collect_column(
                remove_repeated_passages(documents(spark, texts)), "removed_words"
            )
        )
        > 500
    )


def test_deduplicates_overlapping_and_high_frequency_passages(spark, as_if_large):
    rng = random.Random(0)
    word_pool = generate_words(0, 600)

    def make_segment(seed: int) -> list[str]:
        start = rng.choice([0, rng.randrange(550)])
        return [
            *word_pool[start : start + rng.randint(10, 90)],
            *generate_words(seed, rng.randrange(30)),
        ]

    texts = [
        " ".join(word for n in range(3) for word in make_segment(9 * d + n + 1))
        for d in range(300)
    ]
    assert_passages_deduplicated(
        texts, remove_repeated_passages(documents(spark, texts))
    )


def test_passage_removal_is_independent_of_arrow_batch_boundaries(spark, configure):
    passage = generate_words(0, 70)
    decoys = [" ".join([*passage[start : start + 5], "x"] * 12) for start in range(66)]
    texts = [
        *decoys,
        " ".join(passage),
        f"new {edited(passage, {35})}",
        " ".join(passage),
    ]
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    modified_df = remove_repeated_passages(documents(spark, texts)).where(
        "removed_words > 0"
    )
    assert collect_rows(modified_df, "doc_id", "text") == [
        (len(texts) - 2, "new"),
        (len(texts) - 1, ""),
    ]


def test_deduplicates_passages_in_sample_corpus(spark, sample_dir):
    docs = collect_rows(read_dataset(spark, sample_dir, "documents"), "doc_id", "text")
    result_df = queries.documents_without_repeats(spark, sample_dir)
    assert_passages_deduplicated([text for _, text in docs], result_df)


def test_preserves_other_columns_for_edge_case_and_duplicate_rows(spark):
    texts = [*ODD_TEXTS, "la " * 70]
    docs_df = with_clashing_columns(documents(spark, texts))
    null_id_df = docs_df.withColumn("doc_id", F.lit(None))
    result_df = remove_repeated_passages(docs_df.union(docs_df).union(null_id_df))
    assert result_df.columns == docs_df.columns and result_df.count() == 3 * len(texts)
    assert_passages_deduplicated(
        texts, result_df.where("doc_id IS NOT NULL").distinct()
    )
    assert collect_rows(
        result_df.where("doc_id IS NULL"), "text", "cut"
    ) == collect_rows(docs_df, "text", "cut")


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_or_null_only_corpus(spark, texts):
    assert remove_repeated_passages(documents(spark, texts)).count() == len(texts)

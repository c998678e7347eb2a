import os
import random
from collections import Counter, defaultdict

import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventkeep.llm import queries
from eventkeep.llm.packing import (
    PackingConstraints,
    pack_best_fit,
    fill_sequences,
    pack,
    pack_texts,
)
from eventkeep.llm.tokens import Tokenizer
from tests.llm.corpora import (
    ODD_TEXTS,
    documents,
    with_clashing_columns,
    write_documents,
)
from tests.support import collect_rows

PIECES = st.lists(
    st.tuples(st.integers(1, 12), st.integers(0, 2), st.none() | st.integers(0, 5))
)


def brute_force_best_fit(
    chunks: list[tuple], constraints: PackingConstraints
) -> list[int]:
    """Return each chunk's token offset in its bin. Ties go to the least recently used bin."""
    bins, offsets = [], []
    for size, source, cluster in chunks:
        candidates = [
            bin_
            for bin_ in bins
            if sum(chunk[0] for chunk in bin_) + size <= constraints.capacity
            and sum(chunk[1] == source for chunk in bin_) != constraints.max_per_source
            and (cluster is None or all(chunk[2] != cluster for chunk in bin_))
        ]
        best = max(
            candidates, key=lambda bin_: sum(chunk[0] for chunk in bin_), default=[]
        )
        offsets.append(sum(chunk[0] for chunk in best))
        bins = [bin_ for bin_ in bins if bin_ is not best] + [
            [*best, (size, source, cluster)]
        ]
    return offsets


def assert_valid_packing(layout, constraints: PackingConstraints) -> None:
    sequences = defaultdict(list)
    for chunk in layout.orderBy("sequence_offset").collect():
        sequence = sequences[chunk.sequence_id]
        assert chunk.sequence_offset == sum(previous.n_tokens for previous in sequence)
        assert chunk.sequence_offset + chunk.n_tokens <= constraints.capacity
        assert chunk.cluster is None or chunk.cluster not in {
            other.cluster for other in sequence
        }
        assert (
            sum(other.source == chunk.source for other in sequence)
            < constraints.max_per_source
        )
        sequence.append(chunk)


@given(PIECES, st.sampled_from([None, 1, 2, 3]))
def test_best_fit_assigns_each_chunk_to_fullest_compatible_bin(chunks, max_per_source):
    constraints = PackingConstraints(capacity=12, max_per_source=max_per_source)
    placements = pack_best_fit(
        *([chunk[i] for chunk in chunks] for i in range(3)), constraints
    )
    assert [offset for _, offset in placements] == brute_force_best_fit(
        chunks, constraints
    )


def test_sample_packing_meets_constraints_with_high_utilization(spark, sample_dir):
    layout = queries.packed_sequences(spark, sample_dir)
    assert_valid_packing(layout, PackingConstraints())
    n_tokens, n_sequences = layout.agg(
        F.sum("n_tokens"), F.count_distinct("sequence_id")
    ).first()
    assert n_tokens / (n_sequences * 2048) > 0.98


def test_edge_case_and_duplicate_documents_round_trip_through_packing(spark):
    texts = [*ODD_TEXTS, "plain <|endoftext|> text", "a" + "\n" * 1_100_000]
    df = with_clashing_columns(documents(spark, texts))
    docs = df.union(df)
    tokenizer = Tokenizer(spark)
    constraints = PackingConstraints(4096, group_size=10)
    layout = pack_texts(docs, tokenizer, constraints)
    assert_valid_packing(layout, constraints)

    sequences = dict(
        collect_rows(fill_sequences(layout, docs, tokenizer), "sequence_id", "tokens")
    )
    reconstructed = defaultdict(list)
    for chunk in layout.orderBy("first_token").collect():
        tokens = sequences[chunk.sequence_id][chunk.sequence_offset :][: chunk.n_tokens]
        reconstructed[chunk.doc_id, chunk.item] += tokens
    decoder = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    assert Counter(doc_id for doc_id, _ in reconstructed) == dict.fromkeys(
        range(len(texts)), 2
    )
    for (doc_id, _), (*tokens, last_token) in reconstructed.items():
        assert last_token == tokenizer.end_of_text and last_token not in tokens
        assert decoder.decode(tokens) == (texts[doc_id] or "")


def test_texts_can_be_reconstructed_from_packed_chunks_alone(spark, tmp_path):
    texts = [None, "", "twice", "twice", "a long text " * 2000]
    chunks = queries.packed_sequences(spark, write_documents(tmp_path, texts)).collect()
    reconstructed = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.first_token):
        assert len(chunk.tokens) == chunk.n_tokens
        reconstructed[chunk.doc_id] += chunk.tokens
    decoder = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    for doc_id, text in enumerate(texts):
        *tokens, last_token = reconstructed[doc_id]
        assert (
            decoder.decode(tokens) == (text or "")
            and last_token == Tokenizer(spark).end_of_text
        )


def test_utilization_stays_high_with_skewed_sources(spark):
    rng = random.Random(0)
    texts = ["x" * (1 + int(rng.lognormvariate(6, 1))) for _ in range(1500)]
    sources = [f"source {n % 20}" if n % 3 else None for n in range(len(texts))]
    layout = pack(documents(spark, texts, sources), F.col("n_chars"), F.lit(None))
    assert_valid_packing(layout, PackingConstraints())
    n_tokens, n_sequences = layout.agg(
        F.sum("n_tokens"), F.count_distinct("sequence_id")
    ).first()
    assert n_tokens == sum(map(len, texts)) and n_tokens / (n_sequences * 2048) > 0.98


def test_large_duplicate_cluster_is_distributed_evenly_across_groups(spark):
    docs = documents(spark, ["x" * 5] * 300 + ["x" * (1 + n % 9) for n in range(600)])
    constraints = PackingConstraints(capacity=16, group_size=90)
    layout = pack(docs, F.col("n_chars"), F.greatest("doc_id", F.lit(299)), constraints)
    assert_valid_packing(layout, constraints)
    duplicate_counts = (
        layout.where("doc_id < 300").groupBy(F.shiftright("sequence_id", 32)).count()
    )
    assert collect_rows(duplicate_counts) == [(group, 30) for group in range(10)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_null_or_zero_length_documents_produce_no_chunks(spark, texts):
    assert pack(documents(spark, texts), F.length("text"), F.lit(None)).isEmpty()

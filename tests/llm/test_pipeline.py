from collections import Counter

import pytest

import corpus_pipeline
from eventkeep.llm.corpus import read_dataset
from eventkeep.llm.tokens import Tokenizer
from eventkeep.sources.scratch import materialize
from tests.llm.corpora import (
    edited,
    junk,
    paragraph,
    generate_words,
    with_clashing_columns,
    write_documents,
)
from tests.support import collect_column, collect_rows

CLEAN = [paragraph(seed, 150) for seed in range(60)]
JUNK = [junk(seed, 100) for seed in range(100, 130)]
EMPTY = [None, "", "too short"]
COPIES = [CLEAN[0], edited(generate_words(1, 150), {75})]
QUOTE = f"{paragraph(200, 100)}\n{paragraph(2, 60)}"
COLLAGE = f"{CLEAN[3]} {CLEAN[4]}"
TEXTS = [*CLEAN, *JUNK, *EMPTY, *COPIES, QUOTE, COLLAGE]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    data_dir = write_documents(
        tmp_path, TEXTS, quality=[1] * 40 + [None] * 20 + [0] * 20
    )
    docs_df = with_clashing_columns(read_dataset(spark, data_dir, "documents"))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, data_dir))
        )
    filtered_df, deduped_df, trimmed_df, mixed_df, packed_df = results
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])

    assert Counter(collect_column(filtered_df, "text")) == Counter(
        [*CLEAN, *COPIES, QUOTE, COLLAGE]
    )
    assert collect_column(deduped_df, "doc_id") == [
        *range(60),
        TEXTS.index(QUOTE),
        TEXTS.index(COLLAGE),
    ]
    expected_texts = sorted([*CLEAN, paragraph(200, 100)])
    assert collect_rows(trimmed_df, "text", "n_chars") == [
        (text, len(text)) for text in expected_texts
    ]

    before, after = (
        Counter(collect_column(df, "source")) for df in (trimmed_df, mixed_df)
    )
    assert (
        after["a"] < before["a"]
        and after["b"] > before["b"]
        and after[None] > before[None]
    )
    assert set(collect_rows(mixed_df)) <= set(collect_rows(trimmed_df))
    assert collect_column(packed_df, "doc_id") == collect_column(mixed_df, "doc_id")
    assert (
        packed_df.select("sequence_id", "doc_id").distinct().count()
        == packed_df.count()
    )

    tokenizer = Tokenizer(spark)
    encoded = mixed_df.select("doc_id", tokenizer.ids("text")).collect()
    expected_tokens = sorted(
        (doc_id, [*ids, tokenizer.end_of_text]) for doc_id, ids in encoded
    )
    assert (
        sorted(map(tuple, packed_df.select("doc_id", "tokens").collect()))
        == expected_tokens
    )


@pytest.mark.parametrize("texts", [[], [*EMPTY, CLEAN[0]]], ids=["empty", "one"])
def test_pipeline_handles_zero_or_one_valid_document(spark, tmp_path, texts):
    packed_df = corpus_pipeline.run(spark, write_documents(tmp_path, texts))
    assert collect_column(packed_df, "doc_id") == list(range(len(EMPTY), len(texts)))

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventkeep.llm import queries, queries_sql
from eventkeep.llm.corpus import read_dataset
from eventkeep.llm.labels import sample_labels
from eventkeep.llm.quality import assess_quality, filter_by_quality, fit_quality_model
from tests.llm.corpora import (
    ODD_TEXTS,
    assert_columns_match_sql,
    documents,
    paragraph,
    with_clashing_columns,
    write_documents,
)
from tests.support import collect_column, get_physical_plan, collect_rows

LABELS = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def neutral_model(spark):
    return fit_quality_model(documents(spark, []), spark.createDataFrame([], LABELS))


def test_quality_counts_match_sql_on_sample_corpus(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert_columns_match_sql(quality_df, queries_sql.QUALITY_COUNTS, sample_dir)
    assert get_physical_plan(quality_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(quality_df)


def test_quality_counts_match_sql_on_edge_case_texts(spark, tmp_path):
    data_dir = write_documents(tmp_path, ODD_TEXTS, quality=[1, None, 0, 7])
    quality_df = queries.quality_verdicts(spark, data_dir)
    assert_columns_match_sql(quality_df, queries_sql.QUALITY_COUNTS, data_dir)
    assert quality_df.where(
        "base_failed AND kept OR NOT probability BETWEEN 0 AND 1"
    ).isEmpty()


def test_held_out_documents_get_accurate_and_calibrated_probabilities(
    spark, sample_dir
):
    docs_df, labels_df = (
        read_dataset(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    model = fit_quality_model(docs_df, labels_df.where(~is_held_out))
    held_out_df = docs_df.join(labels_df.where(is_held_out), "doc_id")
    probability = assess_quality("text", model)["probability"]
    y_true, y_prob = np.array(
        collect_rows(held_out_df.select("quality", probability))
    ).T
    assert np.mean((y_prob >= 0.5) == y_true) >= 0.97
    assert np.mean((y_prob - y_true) ** 2) < 0.02
    assert abs(y_prob.mean() - y_true.mean()) < 0.03


def test_filter_enforces_min_word_count_and_max_repetition_ratio(spark, neutral_model):
    repeat_template = f"{paragraph(1, 5)} {{}} {paragraph(1, 5)}"
    texts = [
        paragraph(2, 9),
        paragraph(2, 10),
        *(repeat_template.format(paragraph(3, n)) for n in (39, 40)),
    ]
    assert collect_column(
        filter_by_quality(documents(spark, texts), neutral_model), "doc_id"
    ) == [1, 3]


def test_filter_preserves_duplicate_rows_and_all_columns(spark, neutral_model):
    docs_df = with_clashing_columns(documents(spark, [None, "", paragraph(1, 20)]))
    filtered_df = filter_by_quality(docs_df.union(docs_df), neutral_model)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_rows(filtered_df) == collect_rows(docs_df)[2:] * 2
    )
    assert filter_by_quality(docs_df.limit(0), neutral_model).isEmpty()


@pytest.mark.parametrize("quality", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, quality):
    docs_df = documents(spark, [paragraph(seed, 30) for seed in range(12)])
    model = fit_quality_model(
        docs_df, spark.createDataFrame([(n, quality) for n in range(8)], LABELS)
    )
    assert filter_by_quality(docs_df, model).count() == 12 * quality


def test_sample_labels_respects_limit_and_uses_majority_vote(spark):
    rows = [(1, 1), (1, 1), (1, 0), (2, 1), (2, 0), (3, None), (None, 1), (4, 0)]
    labels_df = spark.createDataFrame(rows, LABELS)
    assert collect_rows(sample_labels(labels_df, 10)) == [(1, True), (4, False)]
    assert sample_labels(labels_df, 1).count() == 1

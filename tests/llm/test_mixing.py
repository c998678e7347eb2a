from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventkeep.llm.mixing import MixingGoal, apply_mixture, plan_mixture, solve_exponent
from tests.llm.corpora import ODD_TEXTS, documents, with_clashing_columns
from tests.support import collect_rows

SIZES = np.array([1.0, 30.0, 900.0])
COUNTS = np.array([3.0, 2.0, 1.0])
LENGTH_COLUMN = "n_chars"


def entropy_share_and_epochs(exponent: float) -> tuple[float, float]:
    sizes = np.repeat(SIZES, COUNTS.astype(int))
    weights = sizes**exponent / (sizes**exponent).sum()
    return (
        -(weights @ np.log(weights)) / np.log(len(sizes)),
        max(weights / sizes) * sizes.sum(),
    )


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["big"] * 900 + ["small"] * 70 + [None] * 30
    return documents(spark, ["x" * (1 + n % 40) for n in range(1000)], sources)


def test_exponent_matches_target_entropy():
    exponent = solve_exponent(
        SIZES, COUNTS, MixingGoal(entropy_share=0.8, max_epochs=None)
    )
    assert entropy_share_and_epochs(exponent)[0] == pytest.approx(0.8)


@pytest.mark.parametrize("entropy_share", [None, 0.8])
def test_max_epochs_takes_precedence_over_target_entropy(entropy_share):
    exponent = solve_exponent(SIZES, COUNTS, MixingGoal(entropy_share, max_epochs=4))
    assert entropy_share_and_epochs(exponent)[1] == pytest.approx(4)


def test_balanced_corpus_is_not_reweighted_and_infeasible_budget_raises():
    assert (
        solve_exponent(np.array([10.0, 11.0]), np.array([1.0, 1.0]), MixingGoal()) == 1
    )
    with pytest.raises(ValueError, match="within max_epochs"):
        MixingGoal(max_epochs=2, budget_ratio=3)


def test_samples_each_source_in_blocks_up_to_token_budget(skewed, as_if_large):
    mixture = plan_mixture(
        skewed, LENGTH_COLUMN, MixingGoal(0.9, max_epochs=3.5), block_tokens=100
    )
    streams = defaultdict(list)
    for draw in mixture.draws.orderBy("token_offset").collect():
        streams[draw.source].append(draw)
    ids_by_source = dict(
        skewed.groupBy("source").agg(F.collect_list("doc_id")).collect()
    )
    sources = mixture.sources.collect()
    assert sum(source.weight for source in sources) == pytest.approx(1)
    for source in sources:
        stream = streams[source.source]
        end_offsets = np.cumsum([draw.n_tokens for draw in stream])
        assert [draw.token_offset for draw in stream] == [0, *end_offsets[:-1]]
        assert abs(end_offsets[-1] - source.budget) <= 20
        draw_counts = Counter(draw.doc_id for draw in stream)
        assert (
            np.ptp([draw_counts[doc_id] for doc_id in ids_by_source[source.source]])
            <= 1
        )
    assert {draw.epoch for draw in streams["big"]} == {0}
    first, second = (
        [x.doc_id for x in streams[None] if x.epoch == epoch] for epoch in (0, 1)
    )
    assert first != second and sorted(first) == sorted(second)
    assert max(draw.epoch for draw in streams[None]) == 3


def test_sampling_depends_on_seed_but_not_partitioning(skewed):
    draws = collect_rows(plan_mixture(skewed, LENGTH_COLUMN).draws)
    assert (
        collect_rows(plan_mixture(skewed.repartition(7), LENGTH_COLUMN).draws) == draws
    )
    assert collect_rows(plan_mixture(skewed, LENGTH_COLUMN, seed=1).draws) != draws


def test_exponent_of_one_preserves_edge_case_and_duplicate_rows(spark):
    docs = with_clashing_columns(documents(spark, ODD_TEXTS))
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    mixed = apply_mixture(
        docs, plan_mixture(docs, LENGTH_COLUMN, MixingGoal(entropy_share=0))
    )
    assert mixed.columns == docs.columns and collect_rows(mixed) == collect_rows(docs)


def test_apply_mixture_returns_one_row_per_draw(skewed):
    mixture = plan_mixture(skewed, LENGTH_COLUMN)
    assert collect_rows(apply_mixture(skewed, mixture), "doc_id") == collect_rows(
        mixture.draws, "doc_id"
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_tokens_produces_no_draws(spark, texts):
    assert plan_mixture(documents(spark, texts), LENGTH_COLUMN).draws.isEmpty()

"""Temperature sampling: flatten the sources' token shares and sample documents at the new weights.

A source's weight is proportional to its token share raised to an exponent between 0 (uniform) and 1
(the original distribution). Its token budget is that weight times the total tokens to sample. Each
source's documents are hashed into blocks, every epoch reads the blocks in a new permutation, and
sampling stops when the budget is reached. Only ids and counts are shuffled, and no task holds more
than one block of a source.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkeep.llm.corpus import make_unique_column_name
from eventkeep.operators.joins import broadcast_if_small, lookup
from eventkeep.operators.ordering import Scan, scan_in_order
from eventkeep.sources.scratch import materialize

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixingGoal:
    """Entropy target and epoch limit for the exponent. The limit takes precedence on conflict."""

    # Minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    # None flattens the weights as far as max_epochs allows.
    entropy_share: float | None = 0.95
    # Maximum number of passes over a source. None means no limit.
    max_epochs: float | None = 4.0
    # Total tokens to sample, as a multiple of the corpus token count.
    budget_ratio: float = 1.0

    def __post_init__(self):
        if self.budget_ratio <= 0:
            raise ValueError("budget_ratio must be positive")
        if self.max_epochs is not None and self.max_epochs < self.budget_ratio:
            raise ValueError("the budget cannot be drawn within max_epochs")


@dataclass(frozen=True)
class Mixture:
    exponent: float
    # Columns: source, source_tokens, weight, budget
    sources: DataFrame
    # Columns: doc_id, source, n_tokens, epoch, block, token_offset, position
    draws: DataFrame


def solve_exponent(sizes: np.ndarray, counts: np.ndarray, goal: MixingGoal) -> float:
    """Return the exponent closest to 1 that satisfies ``goal``.

    ``counts[i]`` is the number of sources with ``sizes[i]`` tokens.
    """
    if len(sizes) < 2:
        return 1.0
    shares = sizes / (sizes @ counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ counts)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
        )
        return entropy >= goal.entropy_share * np.log(counts.sum())

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            compute_weights(exponent) / shares
        ).max() * goal.budget_ratio <= goal.max_epochs

    target_exponent = (
        0.0 if goal.entropy_share is None else _bisect(meets_entropy_target, 0.0, 1.0)
    )
    min_exponent = (
        0.0 if goal.max_epochs is None else _bisect(is_within_epoch_limit, 1.0, 0.0)
    )
    return max(target_exponent, min_exponent)


def plan_mixture(
    docs: DataFrame,
    n_tokens: Column | str,
    goal: MixingGoal = MixingGoal(),
    block_tokens: int = 1 << 18,
    seed: int = 0,
) -> Mixture:
    """Build a sampling schedule for documents (``doc_id``, ``source``) of length ``n_tokens``.

    ``draws`` has one row for each time a document is sampled. ``token_offset`` is its start offset
    in the source's token stream, and sorting by ``position`` (0 to 1) interleaves the sources by
    weight. Documents are never split, so each source meets its budget to within half a document. No
    document is repeated until every document in its source has been sampled.

    A null source is treated as a regular source. Rows with the same id and source are sampled
    together and their token counts are summed. A null length counts as 0, and sources with no
    tokens are excluded.
    """
    lengths = docs.select("doc_id", "source", F.zeroifnull(n_tokens).alias("n_tokens"))
    lengths = materialize(
        lengths.groupBy("doc_id", "source").agg(_sum_as_bigint("n_tokens", "n_tokens"))
    )
    sources = lengths.groupBy("source").agg(_sum_as_bigint("n_tokens", "source_tokens"))
    sources = materialize(sources.where(F.col("source_tokens") > 0))

    # Safe to collect for any number of sources: T tokens give fewer than sqrt(2 T) distinct totals.
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = solve_exponent(sizes, counts, goal)
    weight = F.pow("source_tokens", F.lit(exponent)) / float(sizes**exponent @ counts)
    budget = F.round(weight * float(goal.budget_ratio * sizes @ counts)).cast("bigint")
    sources = sources.withColumns({"weight": weight, "budget": budget})
    return Mixture(
        exponent, sources, _sample_documents(lengths, sources, block_tokens, seed)
    )


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row of ``docs`` once for each time it is sampled, preserving all columns."""
    temp_col = make_unique_column_name(docs, "drawn")
    sample_counts = materialize(mixture.draws.groupBy("doc_id", "source").count())
    sample_counts = broadcast_if_small(
        sample_counts.select(F.struct("*").alias(temp_col))
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col(temp_col)[key]) for key in ("doc_id", "source")
    ]
    copies = F.explode(F.sequence(F.lit(1), F.col(temp_col)["count"]))
    return (
        docs.join(sample_counts, join_conditions)
        .withColumn(temp_col, copies)
        .drop(temp_col)
    )


def _sample_documents(
    lengths: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    def hash_with_seed(salt: str, *columns: str) -> Column:
        return F.xxhash64(F.lit(salt), F.lit(seed), *columns)

    sources_with_budget = broadcast_if_small(sources.where(F.col("budget") > 0))
    n_blocks = F.ceil(F.col("source_tokens") / block_tokens)
    docs_with_block = lookup(
        lengths, sources_with_budget, ["source"], "inner"
    ).withColumn("block", F.pmod(hash_with_seed("block", "doc_id"), n_blocks))
    last_epoch = F.expr("(budget - 1) div source_tokens").cast("int")
    block_schedule = (
        docs_with_block.groupBy("source", "block", "source_tokens", "budget")
        .agg(_sum_as_bigint("n_tokens", "block_tokens"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("turn", hash_with_seed("turn", "source", "epoch", "block"))
    )
    block_schedule = scan_in_order(
        materialize(block_schedule),
        ["source"],
        ["epoch", "turn", "block"],
        block_offset=_exclusive_prefix_sum("block_tokens"),
    )
    blocks_in_budget = block_schedule.where(F.col("block_offset") <= F.col("budget"))

    block_window = Window.partitionBy("source", "block").orderBy(
        hash_with_seed("place", "doc_id"), "doc_id"
    )
    midpoint = F.col("token_offset") + F.col("n_tokens") / 2
    return (
        docs_with_block.withColumn(
            "offset_in_block", _exclusive_prefix_sum("n_tokens").within(block_window)
        )
        .transform(
            _join_visits,
            blocks_in_budget.select("source", "block", "epoch", "block_offset"),
        )
        .withColumn("token_offset", F.col("block_offset") + F.col("offset_in_block"))
        .where(midpoint <= F.col("budget"))
        .withColumn("position", midpoint / F.col("budget"))
        .select(
            "doc_id", "source", "n_tokens", "epoch", "block", "token_offset", "position"
        )
    )


def _join_visits(placed: DataFrame, visits: DataFrame) -> DataFrame:
    visits = visits.withColumnsRenamed(
        {"source": "visit_source", "block": "visit_block"}
    )
    same_source = F.col("source").eqNullSafe(F.col("visit_source"))
    return placed.join(visits, same_source & (F.col("block") == F.col("visit_block")))


def _exclusive_prefix_sum(column: str) -> Scan:
    def sum_preceding(values: Column | str, window) -> Column:
        return F.zeroifnull(
            F.sum(values).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    return Scan(
        within=lambda window: sum_preceding(column, window),
        summary=lambda position: F.sum(column),
        across=sum_preceding,
        combine=lambda local_sum, slice_offset: local_sum + F.zeroifnull(slice_offset),
    )


def _sum_as_bigint(column: str, alias: str) -> Column:
    return F.sum(column).cast("bigint").alias(alias)


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Binary search for the value closest to ``target`` that satisfies ``predicate``.

    The predicate must be monotonic and true at ``feasible``.
    """
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible

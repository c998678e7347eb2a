"""Predict the probability that a user active on a given day returns within a week.

The model is a logistic regression on a few discretized features of the user's history. This lets
any number of examples be aggregated into a small table of counts, so training scans the events once
rather than once per iteration.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkeep.functions.times import truncate_to_day
from eventkeep.operators.retention import with_returned_flag
from eventkeep.sources.scratch import cached
from eventkeep.sources.tables import Table

FEATURES = ("first_day", "pause", "tenure", "past_week", "past_month", "busyness")

# Just enough to keep the coefficients finite when a feature is constant or separates the classes.
_REGULARISATION = 1e-4


def build_return_examples(events: DataFrame, max_bucket: int = 7) -> DataFrame:
    """Build point-in-time features and a ``returned`` label for each user and active day.

    Day intervals and event counts are bucketed on a log2 scale, capped at ``max_bucket``.
    """
    by_user = Window.partitionBy("user_id").orderBy("event_date")
    by_day_number = Window.partitionBy("user_id").orderBy(F.unix_date("event_date"))
    gap_days = F.datediff("event_date", F.lag("event_date").over(by_user))
    features = {
        "first_day": gap_days.isNull().cast("double"),
        "pause": _log2_bucket(F.zeroifnull(gap_days), max_bucket),
        "tenure": _log2_bucket(
            F.datediff("event_date", F.min("event_date").over(by_user)), max_bucket
        ),
        "past_week": F.log1p(F.count("*").over(by_day_number.rangeBetween(-7, -1))),
        "past_month": F.log1p(F.count("*").over(by_day_number.rangeBetween(-28, -1))),
        "busyness": _log2_bucket(F.col("count"), max_bucket),
    }
    user_days = events.groupBy(
        "user_id", truncate_to_day("event_time").alias("event_date")
    ).count()
    return with_returned_flag(user_days).withColumns(features).drop("count")


def train_return_model(
    examples: DataFrame, cutoff_date: date, model_table: Table
) -> None:
    """Train on the examples up to ``cutoff_date`` and store the coefficients in ``model_table``.

    Labels use the week after ``cutoff_date``, so score only later days to avoid data leakage.
    """
    # The features have fewer than 250,000 combinations. Sorting their counts in a single partition
    # makes the fit independent of the input partitioning.
    counts = (
        examples.where(F.col("event_date") <= F.lit(cutoff_date))
        .groupBy(*FEATURES)
        .agg(
            F.count("*").alias("cases"),
            F.avg(F.col("returned").cast("int")).alias("label"),
        )
        .repartition(1)
        .sortWithinPartitions(*FEATURES)
        .select(array_to_vector(F.array(*FEATURES)).alias("features"), "label", "cases")
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="cases", regParam=_REGULARISATION
    )
    with cached(counts):
        min_rate, max_rate = counts.agg(F.min("label"), F.max("label")).first()
        if min_rate == max_rate:
            # Use an intercept-only model if there are no examples or the return rate is constant.
            intercept, weights = _logit(0.5 if min_rate is None else min_rate), [
                0.0
            ] * len(FEATURES)
        else:
            model = regression.fit(counts)
            intercept, weights = model.intercept, model.coefficients.toArray().tolist()
    coefficients = {"intercept": intercept, **dict(zip(FEATURES, weights))}
    one_row = examples.sparkSession.range(1, numPartitions=1)
    model_table.replace(
        one_row.select(
            [F.lit(weight).alias(name) for name, weight in coefficients.items()]
        )
    )


def score_returns(examples: DataFrame, model_table: Table) -> DataFrame:
    """Add the return ``probability`` predicted by the stored model to each example."""
    coefficients = model_table.read().first()
    log_odds = sum(
        (F.col(name) * coefficients[name] for name in FEATURES),
        F.lit(coefficients["intercept"]),
    )
    return examples.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def _log2_bucket(count: Column, max_bucket: int) -> Column:
    """Bucket a count on a log2 scale (0, 1-2, 3-6, ...), capped at ``max_bucket``."""
    return F.least(F.floor(F.log2(count + 1.5)), F.lit(max_bucket)).cast("double")


def _logit(rate: float) -> float:
    return math.log((rate + _REGULARISATION) / (1 - rate + _REGULARISATION))

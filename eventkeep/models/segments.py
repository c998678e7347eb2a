"""Segments of users who are alike in how recently and how often they came, and what they spent."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.times import truncate_to_day, start_of_day
from eventkeep.sources.scratch import cached, checkpoint

MEASURES = ("idle_days", "active_days", "total_spent")

_MIN_TASKS = 8


def build_user_profiles(events: DataFrame, today: date) -> DataFrame:
    """Each user's idle days, active days and spend, from their events before ``today``."""
    return (
        events.where(F.col("event_time") < start_of_day(today))
        .groupBy("user_id", truncate_to_day("event_time").alias("event_date"))
        .agg(F.sum("points_spent").alias("spent"))
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(today), F.max("event_date")).alias("idle_days"),
            F.count("*").alias("active_days"),
            F.sum("spent").alias("total_spent"),
        )
    )


def segment_users(
    profiles: DataFrame,
    segments: int = 5,
    good_fit: float = 0.3,
    starts: int = 5,
    users_per_task: int = 500_000,
) -> DataFrame:
    """Add a ``segment`` from 0, found by k-means on the standardised logarithms of the measures.

    k-means can settle in a poor optimum. It is started anew while the segments leave more than the
    share ``good_fit`` of the variance unexplained. After ``starts`` tries the best one is taken,
    even if it misses that share, as it must for users who form no such segments.
    """
    profiles = checkpoint(profiles)
    spread = profiles.agg(
        F.count("*").alias("users"), *map(_mean_and_stddev, MEASURES)
    ).first()
    # A measure in which all users agree tells none of them apart.
    axes = [
        (_log(measure) - spread[measure].mean) / spread[measure].deviation
        for measure in MEASURES
        if spread[measure].deviation
    ]
    if not axes:
        return profiles.withColumn("segment", F.lit(0))

    placed = profiles.withColumn("features", array_to_vector(F.array(*axes)))
    # k-means draws its first centres partition by partition. A layout that depends on the users
    # alone makes it draw the same ones on any cluster.
    tasks = max(_MIN_TASKS, math.ceil(spread.users / users_per_task))
    with cached(
        placed.repartition(tasks, "user_id").sortWithinPartitions("user_id")
    ) as points:
        model = _fit_best_kmeans(
            points, segments, starts, good_cost=good_fit * spread.users * len(axes)
        )
    return model.transform(placed).drop("features")


def _fit_best_kmeans(
    points: DataFrame, segments: int, starts: int, good_cost: float
) -> KMeansModel:
    models = []
    for seed in range(starts):
        models.append(
            KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment").fit(points)
        )
        if models[-1].summary.trainingCost <= good_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def _log(measure: str) -> Column:
    return F.log1p(F.greatest(measure, F.lit(0)))


def _mean_and_stddev(measure: str) -> Column:
    # The last digits of a sum of floats depend on the order in which tasks finish.
    mean = F.round(F.avg(_log(measure)), 9)
    deviation = F.round(F.stddev_pop(_log(measure)), 9)
    return F.struct(mean.alias("mean"), deviation.alias("deviation")).alias(measure)

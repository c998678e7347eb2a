"""Mergeable summaries of user events, and the reports derived from them.

A summary holds additive totals and a set of users. Merged totals do not depend on how the events
were partitioned, so late events and new batches only need to append rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.times import (
    truncate_to_day,
    floor_time,
    truncate_to_month,
    truncate_to_week,
)

ROLLUP_KEYS = ("event_date", "event_type")

# 2^14 registers give a standard error of 0.8% in at most 16 KB. Stored sketches of different
# precision do not merge, so this cannot change for an existing rollup.
_SKETCH_PRECISION = 14
_ADDITIVE_COLUMNS = (
    "total_spent",
    "total_actions",
    "backfilled_actions",
    "partials_merged",
)


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the distinct values of ``column`` into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(column, _SKETCH_PRECISION)


def summarise_events(
    events: DataFrame, extra_keys: Sequence[Column] = (), backfilled: bool = False
) -> DataFrame:
    """Aggregate events into partial summaries, grouped by day, event type and ``extra_keys``."""
    return events.groupBy(
        truncate_to_day("event_time").alias("event_date"), "event_type", *extra_keys
    ).agg(
        distinct_sketch("user_id").alias("user_sketch"),
        F.sum("points_spent").alias("total_spent"),
        F.count("*").alias("total_actions"),
        F.count_if(F.lit(backfilled)).alias("backfilled_actions"),
        F.lit(1).cast("bigint").alias("partials_merged"),
    )


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str] = ROLLUP_KEYS
) -> DataFrame:
    """Merge summaries into one per ``keys``. The result can be merged again."""
    return summaries.groupBy(*keys).agg(
        F.hll_union_agg("user_sketch").alias("user_sketch"),
        *(F.sum(column).alias(column) for column in _ADDITIVE_COLUMNS),
    )


def unique_users() -> Column:
    """Estimate the number of distinct users in a summary."""
    return F.hll_sketch_estimate("user_sketch").alias("unique_users")


def metric_columns() -> list[Column]:
    """Return the metric columns of a merged summary: unique users, points spent and actions."""
    return [unique_users(), F.col("total_spent"), F.col("total_actions")]


def daily_metrics(summaries: DataFrame) -> DataFrame:
    """Compute metrics grouped and sorted by day and event type."""
    return (
        merge_summaries(summaries)
        .select(*ROLLUP_KEYS, *metric_columns())
        .orderBy(*ROLLUP_KEYS)
    )


def period_metrics(summaries: DataFrame) -> DataFrame:
    """Compute weekly and monthly metrics per event type, with overall totals under a null type."""
    periods = {
        "week": truncate_to_week("event_date"),
        "month": truncate_to_month("event_date"),
    }
    keys = ("period", "period_start", "event_type")
    grouping_sets = [
        F.struct(
            *(
                value.alias(key)
                for key, value in zip(keys, (F.lit(period), period_start, event_type))
            )
        )
        for period, period_start in periods.items()
        for event_type in (F.col("event_type"), F.lit(None).cast("string"))
    ]
    exploded = summaries.select(
        F.inline(F.array(*grouping_sets)), "user_sketch", *_ADDITIVE_COLUMNS
    )
    return merge_summaries(exploded, keys).select(*keys, *metric_columns())


def rolling_active_users(
    summaries: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users in the ``window_days`` calendar days ending on each day with events."""
    day_offset = F.col("age")
    exploded = merge_summaries(summaries, ["event_date"]).select(
        "event_date",
        "user_sketch",
        F.explode(F.lit(list(range(max(window_days))))).alias("age"),
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < days, F.col("user_sketch")))
        ).alias(f"users_{days}d")
        for days in window_days
    ]
    return (
        exploded.groupBy(F.date_add("event_date", day_offset).alias("event_date"))
        .agg((F.min(day_offset) == 0).alias("has_events"), *estimates)
        .where("has_events")
        .drop("has_events")
    )


def summarise_events_exactly(
    events: DataFrame, extra_keys: Sequence[Column] = ()
) -> DataFrame:
    """Build partial summaries for exact distinct counts, with one bitmap per block of 64 user ids.

    Dense ids cost one bit each and an isolated id costs one row. A day's users are spread over many
    rows, so no single task holds them all.
    """
    user_block = F.shiftright("user_id", 6).alias("user_block")
    return events.groupBy(
        truncate_to_day("event_time").alias("event_date"),
        "event_type",
        user_block,
        *extra_keys,
    ).agg(
        F.bit_or(F.expr("shiftleft(1L, int(user_id & 63))")).alias("user_mask"),
        F.sum("points_spent").alias("total_spent"),
        F.count("*").alias("total_actions"),
    )


def merge_exact_summaries(summaries: DataFrame) -> DataFrame:
    """Merge exact summaries into one per day, event type and block of user ids."""
    return summaries.groupBy(*ROLLUP_KEYS, "user_block").agg(
        F.bit_or("user_mask").alias("user_mask"),
        F.sum("total_spent").alias("total_spent"),
        F.sum("total_actions").alias("total_actions"),
    )


def exact_daily_metrics(summaries: DataFrame) -> DataFrame:
    """Compute metrics per day and event type from exact summaries."""
    return (
        merge_exact_summaries(summaries)
        .groupBy(*ROLLUP_KEYS)
        .agg(
            F.sum(F.bit_count("user_mask")).alias("unique_users"),
            F.sum("total_spent").alias("total_spent"),
            F.sum("total_actions").alias("total_actions"),
        )
    )


def summarise_logins_hourly(logins: DataFrame) -> DataFrame:
    """Aggregate relayed events into one partial summary per hour and event type."""
    hour_start = floor_time(F.col("event_time"), timedelta(hours=1))
    return logins.groupBy(hour_start.alias("hour_start"), "event_type").agg(
        # Hash usernames first because the sketch ignores empty strings.
        distinct_sketch(F.xxhash64("username")).alias("user_sketch"),
        F.count("*").alias("total_actions"),
    )


def merge_hourly_summaries(summaries: DataFrame) -> DataFrame:
    """Merge hourly summaries into one per hour and event type."""
    return summaries.groupBy("hour_start", "event_type").agg(
        F.hll_union_agg("user_sketch").alias("user_sketch"),
        F.sum("total_actions").alias("total_actions"),
    )

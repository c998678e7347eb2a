"""User retention, cohort and lifecycle metrics.

Events are first deduplicated to one row per user and day. This bounds each user's row count by
the number of calendar days, so windows partitioned by user are safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkeep.functions.numbers import percent
from eventkeep.functions.times import truncate_to_day, truncate_to_week

RETURN_DAYS = 7

# 2^16 entries: exact up to about 60,000 users, then a standard error of 0.4%, in at most 1 MB.
_THETA_PRECISION = 16
# Build each day's sketch in 2^5 shards; otherwise one task would merge 1 MB from every input task.
_SHARD_BITS = 5


def active_user_days(events: DataFrame) -> DataFrame:
    """Return the distinct (``event_date``, ``user_id``) pairs in ``events``."""
    return events.select(
        truncate_to_day("event_time").alias("event_date"), "user_id"
    ).distinct()


def days_to_return() -> Column:
    """Return days until the user's next active day, or null. Expects one row per user and day."""
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    return F.datediff(F.lead("event_date").over(user_window), "event_date")


def with_returned_flag(user_days: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Add ``returned``: whether the user is active again one to ``days`` days later."""
    return user_days.withColumn(
        "returned", F.coalesce(days_to_return() <= days, F.lit(False))
    )


def cohort_counts(user_days: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Count each day's ``cohort_users`` and the ``returned_users`` among them."""
    return (
        with_returned_flag(user_days, days)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("cohort_users"),
            F.count_if("returned").alias("returned_users"),
        )
    )


def retention_percent() -> Column:
    """Return ``returned_users`` as a whole percentage of ``cohort_users``."""
    return percent(F.col("returned_users"), F.col("cohort_users"))


def format_retention_report(counts: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Map cohort counts to the schema of the published report."""
    return counts.select(
        F.col("event_date").alias("total_users_day_0_date"),
        F.col("cohort_users").alias("total_users_day_0"),
        F.col("returned_users").alias(f"returned_in_{days}_days"),
        retention_percent().alias(f"retention_{days}d_percent"),
    )


def daily_retention(events: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Compute retention within ``days`` days for each day's new and existing users, in date order."""
    report = format_retention_report(
        cohort_counts(active_user_days(events), days), days
    )
    return report.orderBy("total_users_day_0_date")


def find_return_visits(user_days: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Pair each active day with every ``return_date`` of that user one to ``days`` days later.

    The range is exploded into ``days`` candidate dates, turning a range join into an equi-join.
    """
    candidate_dates = F.sequence(
        F.date_add("event_date", 1), F.date_add("event_date", days)
    )
    candidates = user_days.withColumn("return_date", F.explode(candidate_dates))
    return_dates = user_days.withColumnRenamed("event_date", "return_date")
    visits = candidates.join(return_dates, ["user_id", "return_date"], "left_semi")
    return visits.select("event_date", "user_id", "return_date")


def cohort_count_deltas(
    existing: DataFrame, incoming: DataFrame, days: int = RETURN_DAYS
) -> DataFrame:
    """Compute the change in cohort counts from adding ``incoming`` user-days to ``existing`` ones.

    The inputs must be disjoint. ``existing`` need only cover the same users, up to ``days`` days
    before and after the incoming dates.
    """
    timeline = existing.select(
        "user_id", "event_date", F.lit(True).alias("known")
    ).union(incoming.select("user_id", "event_date", F.lit(False)))
    lookahead_window = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(1, days)
    )
    already_counted = F.col("known") & (F.count_if("known").over(lookahead_window) > 0)
    return (
        timeline.withColumn(
            "newly_returned",
            (F.count("*").over(lookahead_window) > 0) & ~already_counted,
        )
        .groupBy("event_date")
        .agg(
            F.count_if(~F.col("known")).alias("cohort_users"),
            F.count_if("newly_returned").alias("returned_users"),
        )
    )


def merge_cohort_counts(counts: DataFrame) -> DataFrame:
    """Sum cohort count deltas by day."""
    return counts.groupBy("event_date").agg(
        F.sum("cohort_users").alias("cohort_users"),
        F.sum("returned_users").alias("returned_users"),
    )


def retention_by_type(
    events: DataFrame, horizons: Sequence[int] = (1, 7, 14, 30)
) -> DataFrame:
    """Compute retention by day, event type and horizon. An event of any type counts as a return."""
    activity = events.select(
        "user_id", truncate_to_day("event_time").alias("event_date"), "event_type"
    )
    lookahead_window = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("event_date").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    days_until_next = F.datediff(
        F.min("event_date").over(lookahead_window), "event_date"
    )
    horizon_aggregates = [
        F.struct(
            F.lit(days).alias("horizon_days"),
            F.count("*").alias("cohort_users"),
            F.count_if(F.col("gap") <= days).alias("returned_users"),
        )
        for days in horizons
    ]
    return (
        activity.distinct()
        .withColumn("gap", days_until_next)
        .groupBy("event_date", "event_type")
        .agg(F.array(*horizon_aggregates).alias("horizons"))
        .select("event_date", "event_type", F.inline("horizons"))
        .withColumn("retention_percent", retention_percent())
    )


def weekly_cohorts(events: DataFrame) -> DataFrame:
    """Build the weekly retention triangle, grouping users into cohorts by first active week."""
    user_weeks = events.select(
        "user_id", truncate_to_week("event_time").alias("week")
    ).distinct()
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("active_users"))
        # The whole cohort is active in its first week, so the maximum is the cohort size.
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .select("cohort_week", "week_no", "cohort_users", "active_users")
        .withColumn(
            "retention_percent", percent(F.col("active_users"), F.col("cohort_users"))
        )
    )


def daily_lifecycle(events: DataFrame, idle_days: int = 14) -> DataFrame:
    """Count each day's new, continuing, reactivated and lapsed users.

    A user lapses on the last of ``idle_days`` consecutive days without an event.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_since_previous = F.col("since")
    days_until_next = F.col("until")
    is_lapse = F.col("is_lapse")
    activity_gaps = active_user_days(events).select(
        "event_date",
        F.datediff("event_date", F.lag("event_date").over(user_window)).alias("since"),
        days_to_return().alias("until"),
    )
    # Emit a row for each active day, plus one for the lapse date if the user then lapses.
    lapse_flags = F.when(days_until_next <= idle_days, F.lit([False])).otherwise(
        F.lit([False, True])
    )
    report_date = F.date_add("event_date", F.when(is_lapse, idle_days).otherwise(0))
    return (
        activity_gaps.withColumn("is_lapse", F.explode(lapse_flags))
        .groupBy(report_date.alias("event_date"))
        .agg(
            F.count_if(~is_lapse).alias("active_users"),
            F.count_if(~is_lapse & days_since_previous.isNull()).alias("new_users"),
            F.count_if(~is_lapse & (days_since_previous <= idle_days)).alias(
                "continuing_users"
            ),
            F.count_if(~is_lapse & (days_since_previous > idle_days)).alias(
                "reactivated_users"
            ),
            F.count_if(is_lapse).alias("lapsed_users"),
        )
        .where(F.col("active_users") > 0)
    )


def sketch_daily_users(events: DataFrame) -> DataFrame:
    """Build a theta sketch of each day's users. Unlike HyperLogLog, it supports intersection."""
    shard = F.pmod(F.hash("user_id"), 2**_SHARD_BITS)
    return (
        events.groupBy(truncate_to_day("event_time").alias("event_date"), shard)
        .agg(
            F.theta_sketch_agg("user_id", _THETA_PRECISION - _SHARD_BITS).alias("users")
        )
        .groupBy("event_date")
        .agg(F.theta_union_agg("users", _THETA_PRECISION).alias("users"))
    )


def estimated_retention(sketches: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Estimate daily retention from theta sketches alone. A day may have several sketches."""
    is_cohort_day = F.col("days_later") == 0
    exploded = sketches.withColumn(
        "days_later", F.explode(F.lit(list(range(days + 1))))
    )
    cohort_sketches = (
        exploded.groupBy(F.date_sub("event_date", "days_later").alias("event_date"))
        .agg(
            F.bool_or(is_cohort_day).alias("has_events"),
            F.theta_union_agg(
                F.when(is_cohort_day, F.col("users")), _THETA_PRECISION
            ).alias("cohort"),
            F.theta_union_agg(
                F.when(~is_cohort_day, F.col("users")), _THETA_PRECISION
            ).alias("later"),
        )
        .where("has_events")
    )
    cohort_users = F.theta_sketch_estimate("cohort")
    returned_users = F.theta_sketch_estimate(F.theta_intersection("cohort", "later"))
    return cohort_sketches.select(
        "event_date",
        cohort_users.alias("cohort_users"),
        F.least(returned_users, cohort_users).alias("returned_users"),
    ).withColumn("retention_percent", retention_percent())

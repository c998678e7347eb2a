"""Event log reports: trends, late-arriving data, sessions, funnel conversion and top users."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkeep.functions.numbers import quantiles
from eventkeep.functions.times import truncate_to_day, floor_time, truncate_to_month
from eventkeep.operators.joins import lookup


def compute_daily_totals(events: DataFrame) -> DataFrame:
    """Aggregate action counts and points spent by day and event type."""
    return events.groupBy(
        truncate_to_day("event_time").alias("event_date"), "event_type"
    ).agg(
        F.count("*").alias("total_actions"), F.sum("points_spent").alias("total_spent")
    )


def add_trend_metrics(daily_totals: DataFrame) -> DataFrame:
    """Add the 7-day moving average, week-over-week change and cumulative spend per event type.

    The windows range over calendar days, so a day without events counts as 0.
    """
    type_window = Window.partitionBy("event_type").orderBy(F.unix_date("event_date"))
    actions = F.col("total_actions")
    prior_week = F.zeroifnull(F.sum(actions).over(type_window.rangeBetween(-7, -7)))
    return daily_totals.select(
        "*",
        (F.sum(actions).over(type_window.rangeBetween(-6, 0)) / 7).alias(
            "actions_avg_7d"
        ),
        prior_week.alias("actions_week_before"),
        F.try_divide((actions - prior_week) * 100.0, prior_week).alias(
            "change_percent"
        ),
        F.sum("total_spent").over(type_window).alias("spent_to_date"),
    )


def compute_late_event_impact(
    events: DataFrame, report_delay: timedelta = timedelta(days=1, hours=3)
) -> DataFrame:
    """Measure how much late-arriving events and duplicates from retries add to daily metrics.

    An event is late if it was inserted after its day's first report, which runs ``report_delay``
    after the start of that day.
    """
    report_cutoff = truncate_to_day("event_time").cast("timestamp_ntz") + F.lit(
        report_delay
    )
    distinct_events = events.groupBy(
        "event_type", "user_id", "event_time", "points_spent"
    ).agg(
        F.count("*").alias("actions"),
        F.count_if(F.col("inserted_at") > report_cutoff).alias("late"),
    )
    user_totals = distinct_events.groupBy(
        truncate_to_day("event_time").alias("event_date"), "event_type", "user_id"
    ).agg(
        F.sum("actions").alias("actions"),
        F.sum("late").alias("late"),
        F.sum(F.col("late") * F.col("points_spent")).alias("late_spent"),
        F.sum(F.col("actions") - 1).alias("repeated"),
    )
    return user_totals.groupBy("event_date", "event_type").agg(
        F.sum("actions").alias("total_actions"),
        F.sum("late").alias("late_actions"),
        F.sum("late_spent").alias("late_spent"),
        F.count_if(F.col("late") == F.col("actions")).alias("late_only_users"),
        F.sum("repeated").alias("repeated_actions"),
    )


def find_top_spenders(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top spenders and their share of spend, breaking ties by lowest user id."""
    spenders = (
        events.where(F.col("points_spent") != 0)
        .groupBy(truncate_to_day("event_time").alias("event_date"), "user_id")
        .agg(F.sum("points_spent").alias("total_spent"))
        .where(F.col("total_spent") > 0)
    )
    # Spark applies the limit per task before the shuffle, so no task receives all of a day's users.
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("total_spent"), "user_id"
    )
    top_spenders = spenders.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= top_n
    )
    daily_totals = spenders.groupBy("event_date").agg(
        F.sum("total_spent").alias("day_spent")
    )
    share = F.col("total_spent") / F.col("day_spent")
    return top_spenders.join(daily_totals, "event_date").select(
        "event_date", "place", "user_id", "total_spent", share.alias("share")
    )


def find_heavy_hitters(events: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return exact counts for users with at least ``1 / share_denominator`` of a month's events."""
    user_totals = events.groupBy(
        truncate_to_month("event_time").alias("event_month"), "user_id"
    ).agg(F.count("*").alias("actions"))
    monthly_totals = user_totals.groupBy("event_month").agg(
        F.sum("actions").alias("month_actions")
    )
    # Safe to broadcast: there is only one row per calendar month.
    joined = lookup(user_totals, F.broadcast(monthly_totals), ["event_month"], "inner")
    return joined.where(F.col("actions") * share_denominator >= F.col("month_actions"))


def compute_points_quantiles(events: DataFrame) -> DataFrame:
    """Compute quantiles of points per spending action, by month and event type."""
    return (
        events.where(F.col("points_spent") > 0)
        .groupBy(truncate_to_month("event_time").alias("event_month"), "event_type")
        .agg(
            F.count("*").alias("spends"),
            *quantiles("points_spent"),
            F.max("points_spent").alias("max_points"),
        )
    )


def sessionize(events: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Group each user's events into sessions separated by more than ``gap`` of inactivity.

    Events in the same time bucket of width ``gap`` always share a session, so they are
    pre-aggregated. The window then processes one row per bucket, regardless of event volume.
    """
    buckets = events.groupBy("user_id", floor_time(F.col("event_time"), gap)).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count("*").alias("actions"),
        F.sum("points_spent").alias("total_spent"),
    )
    user_window = Window.partitionBy("user_id").orderBy("first_time")
    idle_time = F.col("first_time") - F.lag("last_time").over(user_window)
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        buckets.withColumn("after_pause", idle_time > F.lit(gap))
        .withColumn("visit", F.count_if("after_pause").over(cumulative_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            F.sum("actions").alias("actions"),
            F.sum("total_spent").alias("total_spent"),
        )
        .drop("visit")
    )


def compute_registration_funnel(
    events: DataFrame, max_delay: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count users who register, then log in, then purchase, by first registration date.

    Each stage must occur strictly after the previous one and within ``max_delay`` of registration.
    """
    registered = (
        _filter_by_event_type(events, "registration")
        .groupBy("user_id")
        .agg(
            F.min("event_time").alias("started_at"),
            F.min("event_time").alias("reached_at"),
        )
    )
    logged_in = _compute_next_funnel_stage(
        registered, _filter_by_event_type(events, "login"), max_delay
    )
    purchasing = _compute_next_funnel_stage(
        logged_in, _filter_by_event_type(events, "purchase"), max_delay
    )

    def label_stage(users: DataFrame, stage: str) -> DataFrame:
        registration_date = truncate_to_day("started_at").alias("registration_date")
        return users.select(registration_date, F.lit(stage).alias("stage"))

    def count_stage_users(stage: str) -> Column:
        return F.count_if(F.col("stage") == stage).alias(f"{stage}_users")

    return (
        label_stage(registered, "registered")
        .union(label_stage(logged_in, "logged_in"))
        .union(label_stage(purchasing, "purchasing"))
        .groupBy("registration_date")
        .agg(
            count_stage_users("registered"),
            count_stage_users("logged_in"),
            count_stage_users("purchasing"),
        )
    )


def _filter_by_event_type(events: DataFrame, event_type: str) -> DataFrame:
    return events.where(F.col("event_type") == event_type).select(
        "user_id", "event_time"
    )


def _compute_next_funnel_stage(
    users: DataFrame, events: DataFrame, max_delay: timedelta
) -> DataFrame:
    time = F.col("event_time")
    return (
        lookup(events, users, ["user_id"], "inner")
        .where(
            (time > F.col("reached_at"))
            & (time <= F.col("started_at") + F.lit(max_delay))
        )
        .groupBy("user_id", "started_at")
        .agg(F.min(time).alias("reached_at"))
    )

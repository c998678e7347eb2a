"""Queries for user activity analytics and the models trained on that activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.numbers import percent, sum_if
from eventkeep.functions.times import truncate_to_day
from eventkeep.models import forecast, returns, segments
from eventkeep.operators import activity
from eventkeep.queries.workspace import RUN_TIME, Workspace, read
from eventkeep.schemas import USER_EVENTS


def metrics_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals with a 7-day average, week-over-week change and cumulative spend."""
    return activity.add_trend_metrics(
        activity.compute_daily_totals(read(spark, data_dir, USER_EVENTS))
    )


def late_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and duplicate events change each day's metrics after its first report."""
    return activity.compute_late_event_impact(read(spark, data_dir, USER_EVENTS))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten spenders per day and their share of daily spend."""
    return activity.find_top_spenders(read(spark, data_dir, USER_EVENTS))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who account for at least 0.1% of a month's events."""
    return activity.find_heavy_hitters(read(spark, data_dir, USER_EVENTS))


def points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper percentiles of points per spending action, by month and type."""
    return activity.compute_points_quantiles(read(spark, data_dir, USER_EVENTS))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout."""
    return activity.sessionize(read(spark, data_dir, USER_EVENTS))


def registration_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's new users who log in and then purchase within seven days."""
    return activity.compute_registration_funnel(read(spark, data_dir, USER_EVENTS))


def ordered_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return action and spend totals, sorted by date and event type."""
    daily_totals = activity.compute_daily_totals(read(spark, data_dir, USER_EVENTS))
    return daily_totals.orderBy("event_date", "event_type")


def same_day_spend_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of daily spend ingested by end of day; 0 for types with no spend."""
    event_date = truncate_to_day("event_time")
    same_day_spend = sum_if(
        truncate_to_day("inserted_at") <= event_date, "points_spent"
    )
    return (
        read(spark, data_dir, USER_EVENTS)
        .groupBy(event_date.alias("event_date"), "event_type")
        .agg(percent(same_day_spend, F.sum("points_spent")).alias("same_day_percent"))
    )


def return_7d_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier months and predict return probability for users active July 1 to 24."""
    examples = returns.build_return_examples(read(spark, data_dir, USER_EVENTS))
    model_table = Workspace(spark).table("model")
    returns.train_return_model(examples, date(2024, 6, 23), model_table)
    holdout = examples.where(
        F.col("event_date").between(date(2024, 7, 1), date(2024, 7, 24))
    )
    predictions = returns.score_returns(holdout, model_table)
    return predictions.select("user_id", "event_date", "probability", "returned")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by recency, frequency and monetary value (RFM)."""
    profiles = segments.build_user_profiles(
        read(spark, data_dir, USER_EVENTS), RUN_TIME.date()
    )
    return segments.segment_users(profiles)


def daily_actions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual actions per type for the two weeks after a July 17 cutoff."""
    daily_totals = activity.compute_daily_totals(read(spark, data_dir, USER_EVENTS))
    return forecast.forecast_actions(daily_totals, date(2024, 7, 17))

"""User retention and cohort queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.operators import retention
from eventkeep.queries.workspace import Workspace, read, stream_dataset
from eventkeep.schemas import USER_EVENTS
from eventkeep.streaming.events import RetentionTracker


def retention_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many of each day's active users return within the next seven days."""
    return retention.daily_retention(read(spark, data_dir, USER_EVENTS))


def stream_retention_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-day retention from a stream, updating earlier days for late-arriving events."""
    workspace = Workspace(spark)
    tracker = RetentionTracker(spark, workspace.path("retention"))
    tracker.follow(stream_dataset(spark, data_dir, USER_EVENTS), workspace.runner())
    return tracker.report()


def retention_7d_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven-day retention from stored daily sketches, which can outlive the raw events."""
    sketches = retention.sketch_daily_users(read(spark, data_dir, USER_EVENTS))
    return retention.estimated_retention(
        Workspace(spark).table("sketches").append(sketches).read()
    )


def retention_first_seen_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of users first seen in the same week."""
    return retention.weekly_cohorts(read(spark, data_dir, USER_EVENTS))


def retention_by_type_and_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 7-, 14- and 30-day retention by event type on the cohort date."""
    return retention.retention_by_type(read(spark, data_dir, USER_EVENTS))


def user_lifecycle_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, reactivated and lapsed users per day."""
    return retention.daily_lifecycle(read(spark, data_dir, USER_EVENTS))


def active_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of each daily cohort: the distinct users with an event on that day."""
    return retention.active_user_days(read(spark, data_dir, USER_EVENTS))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of active users per day."""
    user_days = active_user_days(spark, data_dir)
    return user_days.groupBy("event_date").agg(F.count("*").alias("cohort_users"))


def cohort_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily cohort's size and returning user count (0 if no users return)."""
    return retention.cohort_counts(active_user_days(spark, data_dir))


def return_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each of a user's active days with their return dates in the next seven days."""
    return retention.find_return_visits(active_user_days(spark, data_dir))


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users in each daily cohort who are active again within seven days."""
    user_days = retention.with_returned_flag(active_user_days(spark, data_dir))
    return user_days.where("returned").drop("returned")

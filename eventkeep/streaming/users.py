"""Streaming jobs that maintain the user audit log, the users replica and last-activity data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.operators.archival import ArchivalRule
from eventkeep.operators.users import newest_states, users_to_states, updates_to_states
from eventkeep.plans.audit import log_updates
from eventkeep.sources.tables import Step, SummaryTable, Table
from eventkeep.streaming.runner import StreamRunner


def audit_updates(updates: DataFrame, audit_log: Table, runner: StreamRunner) -> None:
    """Log each update once on arrival, however late its duplicates arrive."""
    runner.run(updates, lambda batch, step: log_updates(batch, audit_log, step))


class UserReplica:
    """A replica of the users table that tolerates duplicate and out-of-order updates.

    A removed id is retained as a tombstone, so that a late, older update cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._states = SummaryTable(Table(spark, path, sort_by=["id"]), newest_states)

    def seed(self, users: DataFrame) -> None:
        """Load the initial snapshot. Subsequent calls are no-ops."""
        self._states.add(users_to_states(users), Step("seed"))

    def follow(self, updates: DataFrame, runner: StreamRunner) -> None:
        runner.run(updates, self.add)

    def add(self, updates: DataFrame, step: Step) -> None:
        self._states.add(newest_states(updates_to_states(updates)), step)

    def read(self) -> DataFrame:
        """Return the latest values and ``present`` flag for every id seen so far."""
        return self._states.read()


class ActivityTracker:
    """Tracks each user's last activity, to find inactive users without scanning their documents.

    Stores aggregates per user and registration date instead of a flag, so any rule can be applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._activity = SummaryTable(
            Table(spark, path, sort_by=["user_id"]), _merge_activity
        )

    def follow(self, docs: DataFrame, runner: StreamRunner) -> None:
        runner.run(docs, self.add)

    def add(self, docs: DataFrame, step: Step) -> None:
        self._activity.add(
            _merge_activity(docs.withColumn("documents", F.lit(1))), step
        )

    def users(self, rule: ArchivalRule) -> DataFrame:
        """Return each user's document count, last activity and inactive flag under ``rule``."""
        return (
            self._activity.partials.read()
            .groupBy("user_id")
            .agg(
                F.sum("documents").alias("documents"),
                F.max("event_time").alias("last_seen"),
                rule.last_event().alias("last_event"),
            )
            .withColumn(
                "inactive", F.coalesce(rule.is_idle("last_event"), F.lit(False))
            )
        )


def _merge_activity(rows: DataFrame) -> DataFrame:
    user_info = F.struct("user_info.registration_date").alias("user_info")
    return rows.groupBy("user_id", user_info).agg(
        F.sum("documents").alias("documents"), F.max("event_time").alias("event_time")
    )

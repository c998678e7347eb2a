"""Streaming jobs that update the event store and the retention report from user events.

None of these jobs uses a watermark: late events always count toward their event date.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eventkeep.functions.times import truncate_to_week
from eventkeep.operators.retention import (
    RETURN_DAYS,
    active_user_days,
    cohort_count_deltas,
    merge_cohort_counts,
    format_retention_report,
)
from eventkeep.operators.rollup import summarise_events
from eventkeep.plans.event_store import store_events
from eventkeep.sources.scratch import cached
from eventkeep.sources.tables import Step, SummaryTable, Table
from eventkeep.streaming.runner import StreamRunner


def ingest_events(
    events: DataFrame,
    raw: Table,
    rollup: SummaryTable,
    runner: StreamRunner,
    rejects: Table | None = None,
) -> None:
    """Append each batch to the raw table and add its partial aggregates to the rollup.

    If ``rejects`` is given, events are validated first and invalid ones are written there instead.
    """
    runner.run(
        events, lambda batch, step: store_events(batch, raw, rollup, step, rejects)
    )


def maintain_rollup(
    events: DataFrame, rollup: SummaryTable, runner: StreamRunner
) -> None:
    """Update only the rollup, for events whose raw log is stored elsewhere."""
    runner.run(events, lambda batch, step: rollup.add(summarise_events(batch), step))


class RetentionTracker:
    """Updates daily retention incrementally with each batch, without rescanning earlier events.

    Stores each user's active days alongside the cohort counts. A batch is compared only with the
    weekly partitions that overlap the retention window around its event dates.
    """

    def __init__(self, spark: SparkSession, path: str, days: int = RETURN_DAYS):
        self._days = days
        self._counts = SummaryTable(Table(spark, f"{path}/counts"), merge_cohort_counts)
        self._user_days = Table(
            spark,
            f"{path}/user_days",
            partition_by="week",
            sort_by=("event_date", "user_id"),
        )

    def follow(self, events: DataFrame, runner: StreamRunner) -> None:
        runner.run(events, self.add)

    def add(self, events: DataFrame, step: Step) -> None:
        """Update the cohort counts from a batch of events. Idempotent per ``step``."""
        with cached(active_user_days(events)) as incoming:
            existing = self._known_near(incoming)
            new = incoming.join(existing, ["event_date", "user_id"], "left_anti")
            # Commit the counts first: once the user-days are stored, a replay finds no new ones.
            self._counts.add(cohort_count_deltas(existing, new, self._days), step)
            self._user_days.append(
                new.withColumn("week", truncate_to_week("event_date")), step
            )

    def report(self) -> DataFrame:
        """Return the retention report for every date with events so far."""
        return format_retention_report(self._counts.read(), self._days)

    def _known_near(self, incoming: DataFrame) -> DataFrame:
        """Return the stored user-days for the batch's users in the weeks around its dates."""
        if not self._user_days.exists():
            return incoming.where("false")
        # Safe to collect: one row per calendar day.
        event_dates = [
            day for (day,) in incoming.select("event_date").distinct().collect()
        ]
        offsets = range(-self._days, self._days + 1)
        window_dates = {
            day + timedelta(days=offset) for day in event_dates for offset in offsets
        }
        week_starts = {day - timedelta(days=day.weekday()) for day in window_dates}
        existing = self._user_days.read_partitions(week_starts).drop("week")
        return existing.join(incoming, "user_id", "left_semi")

"""Consumers of the relay's event topic.

Each takes the stream returned by ``Topic.subscribe``. An invalid message never fails a consumer:
it is written to a reject table with its topic position, payload and rejection reason.
"""

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.times import (
    truncate_to_day,
    interval_literal,
    floor_time,
    timestamp_literal,
)
from eventkeep.operators.joins import lookup, find_unmatched_rows
from eventkeep.operators.messages import (
    EVENT_KEY,
    POSITION_COLUMNS,
    decode,
    event_key_columns,
    to_logins,
    with_login_time,
)
from eventkeep.operators.rollup import merge_hourly_summaries, summarise_logins_hourly
from eventkeep.operators.validation import get_valid_rows, get_rejected_rows
from eventkeep.sources.scratch import cached
from eventkeep.sources.tables import Step, SummaryTable, Table
from eventkeep.streaming.runner import BatchHandler, StreamRunner

# Maximum number of time ranges pushed down to a scan for data skipping.
_SCAN_RANGES = 32


def distinct_login_table(spark: SparkSession, path: str) -> Table:
    """Return a login table partitioned by day to keep duplicate lookups cheap."""
    return Table(spark, path, partition_by="event_date", sort_by=["exact_time"])


def hourly_login_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return a rollup table of relayed events by hour and event type."""
    return SummaryTable(
        Table(spark, path, sort_by=["hour_start"]), merge_hourly_summaries
    )


def consume_logins(
    messages: DataFrame, logins: Table, rejects: Table, runner: StreamRunner
) -> None:
    """Append every valid message to the login table, including redelivered events."""
    _consume(
        decode(messages),
        rejects,
        runner,
        lambda valid, step: logins.append(to_logins(valid), step),
    )


def consume_distinct_logins(
    messages: DataFrame, logins: Table, rejects: Table, runner: StreamRunner
) -> None:
    """Write each event once to a ``distinct_login_table``, however late its duplicates arrive.

    Deduplicates against the target table, avoiding an unbounded state store. Duplicates share an
    event time, so a batch is compared only with the time ranges that its own events fall in.
    """

    def write_batch(valid: DataFrame, step: Step) -> None:
        events = valid.select(*event_key_columns()).distinct()
        events = events.withColumn("event_date", truncate_to_day("exact_time"))
        if logins.exists() and (ranges := _get_hourly_time_ranges(events)):
            existing = logins.read_partitions({start.date() for start, _ in ranges})
            events = find_unmatched_rows(
                events, existing.where(_build_time_range_filter(ranges)), EVENT_KEY
            )
        logins.append(with_login_time(events), step)

    _consume(decode(messages), rejects, runner, write_batch)


def consume_logins_within_horizon(
    messages: DataFrame,
    logins: Table,
    rejects: Table,
    runner: StreamRunner,
    horizon: timedelta = timedelta(hours=1),
) -> None:
    """Write events, dropping duplicates that reach the topic within ``horizon`` of each other.

    Broker time is bucketed into periods of length ``horizon``, and an event is written unless it
    was seen in the same or the previous period. A small state table under ``logins`` retains the
    last two periods of each topic partition. Messages are never dropped for being late: one from a
    lagging partition is written unless a duplicate is still in the state. State eviction ignores
    event time and, if the stream is ordered by ``appended_at``, is independent of batch boundaries.
    """
    state_table = Table(logins.spark, f"{logins.path}/recent_events")
    dedup_key = [*EVENT_KEY, "period"]

    def expand_periods(df: DataFrame, *shifts: int) -> DataFrame:
        periods = F.array(
            *(F.col("period") + interval_literal(horizon * shift) for shift in shifts)
        )
        return df.select(*EVENT_KEY, F.explode(periods).alias("period"))

    def write_batch(valid: DataFrame, step: Step) -> None:
        period = floor_time(F.col("appended_at"), horizon).alias("period")
        incoming = valid.select(
            *event_key_columns(), period, "msg_partition"
        ).distinct()
        state = state_table.read_or_empty(incoming.schema)
        matched_state = state.join(incoming, list(EVENT_KEY), "left_semi")
        duplicate_keys = expand_periods(matched_state, -1, 0, 1).union(
            expand_periods(incoming, 1)
        )
        new = (
            incoming.select(dedup_key)
            .distinct()
            .join(duplicate_keys, dedup_key, "left_anti")
        )
        # Commit the events first: once they are in the state, a replay treats them as duplicates.
        logins.append(with_login_time(new.drop("period")), step)

        merged_state = state.union(incoming)
        latest_periods = merged_state.groupBy("msg_partition").agg(
            F.max("period").alias("newest")
        )
        joined = lookup(merged_state, latest_periods, ["msg_partition"], "inner")
        unexpired = joined.where(
            F.col("period") >= F.col("newest") - interval_literal(horizon)
        )
        state_table.replace(unexpired.drop("newest").distinct(), step=step)

    _consume(decode(messages), rejects, runner, write_batch)


def track_login_metrics(
    messages: DataFrame,
    hourly_rollup: SummaryTable,
    rejects: Table,
    runner: StreamRunner,
) -> None:
    """Aggregate every valid message into an ``hourly_login_table`` by event-time hour."""

    def write_batch(valid: DataFrame, step: Step) -> None:
        hourly_rollup.add(summarise_logins_hourly(to_logins(valid)), step)

    _consume(decode(messages), rejects, runner, write_batch)


def store_messages(messages: DataFrame, target: Table, runner: StreamRunner) -> None:
    """Store every raw message, valid or not, with an increasing ``batch_no`` for each write."""

    def write_batch(batch: DataFrame, step: Step) -> None:
        batch_no = F.lit(step.number << 32 | step.part).cast("bigint")
        target.append(batch.withColumn("batch_no", batch_no), step)

    runner.run(messages, write_batch)


def _consume(
    decoded: DataFrame, rejects: Table, runner: StreamRunner, sink: BatchHandler
) -> None:
    def route_batch(batch: DataFrame, step: Step) -> None:
        if rejects.has_taken(step):
            return
        with cached(batch):
            sink(get_valid_rows(batch), step)
            rejects.append(
                get_rejected_rows(batch).select(*POSITION_COLUMNS, "payload", "reason"),
                step,
            )

    # Only rejected rows need their payload, so null it for valid rows before caching the batch.
    rejected_payload = F.when(F.isnotnull("reason"), F.col("payload"))
    runner.run(decoded.withColumn("payload", rejected_payload), route_batch)


def _get_hourly_time_ranges(events: DataFrame) -> list[tuple[datetime, datetime]]:
    """Return the min and max ``exact_time`` of each calendar hour with events, in time order."""
    by_hour = events.groupBy(floor_time(F.col("exact_time"), timedelta(hours=1)))
    ranges = by_hour.agg(F.min("exact_time"), F.max("exact_time")).toArrow()
    return sorted(zip(ranges[1].to_pylist(), ranges[2].to_pylist()))


def _build_time_range_filter(ranges: list[tuple[datetime, datetime]]) -> Column:
    """Build a bounded-size predicate that covers all ranges and excludes the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = sorted(indices_by_gap[: _SCAN_RANGES - 1])
    predicates = [
        F.col("exact_time").between(
            timestamp_literal(ranges[start][0]), timestamp_literal(ranges[end - 1][1])
        )
        for start, end in zip([0, *split_points], [*split_points, len(ranges)])
    ]
    return reduce(or_, predicates)

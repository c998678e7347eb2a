"""Queries that consume the event topic."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.times import (
    start_of_day,
    from_epoch_seconds_rounded,
    from_epoch_seconds_truncated,
)
from eventkeep.operators import messages
from eventkeep.operators.messages import EVENT_KEY, POSITION_COLUMNS
from eventkeep.operators.rollup import unique_users
from eventkeep.operators.validation import get_valid_rows
from eventkeep.plans.relay import login_table
from eventkeep.queries.workspace import Workspace, dataset_path, read
from eventkeep.schemas import TOPIC_MESSAGES
from eventkeep.sources.tables import Table
from eventkeep.sources.topics import FolderTopic
from eventkeep.streaming import relay
from eventkeep.streaming.runner import BatchLimit


def topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire topic and return the login table."""
    logins, _ = _consume(spark, data_dir)
    return logins.read()


def stream_error_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer's rejected messages with their partition, offset and reason."""
    _, rejects = _consume(spark, data_dir)
    return rejects.read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login table after deduplicating events, however late they are redelivered."""
    workspace = Workspace(spark)
    logins = relay.distinct_login_table(spark, workspace.path("logins"))
    stream = _open_topic(spark, data_dir).subscribe()
    relay.consume_distinct_logins(
        stream, logins, workspace.table("rejects"), workspace.runner()
    )
    return logins.read().select(*EVENT_KEY, "event_time")


def stream_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's topic and sink counts when deduplicating with a one-hour horizon."""
    workspace = Workspace(spark)
    backlog = read(spark, data_dir, TOPIC_MESSAGES)
    logins = login_table(spark, workspace.path("logins"))
    runner = workspace.runner(
        _one_fifth_batch_limit(backlog, ("appended_at", *POSITION_COLUMNS))
    )
    stream = _open_topic(spark, data_dir).subscribe()
    relay.consume_logins_within_horizon(
        stream, logins, workspace.table("rejects"), runner
    )

    by_event = get_valid_rows(messages.decode(backlog)).groupBy(
        *messages.event_key_columns()
    )
    sink_counts = logins.read().groupBy(*EVENT_KEY).agg(F.count("*").alias("landed"))
    counts = by_event.agg(F.count("*").alias("copies")).join(
        sink_counts, list(EVENT_KEY), "left"
    )
    return counts.fillna(0)


def stream_login_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a rollup and return event and unique user counts per hour and type."""
    workspace = Workspace(spark)
    hourly_rollup = relay.hourly_login_table(spark, workspace.path("hourly"))
    stream = _open_topic(spark, data_dir).subscribe()
    relay.track_login_metrics(
        stream, hourly_rollup, workspace.table("rejects"), workspace.runner()
    )
    return hourly_rollup.read().select(
        "hour_start", "event_type", unique_users(), "total_actions"
    )


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise messages consumed per partition before a July 15 shutdown and after restart."""
    workspace = Workspace(spark)
    topic = FolderTopic(spark, workspace.path("topic"))
    sink = workspace.table("store")
    before_shutdown = F.col("appended_at") < start_of_day(date(2024, 7, 15))
    for run_no, arrival_filter in enumerate(
        (before_shutdown, ~before_shutdown), start=1
    ):
        topic.extend(read(spark, data_dir, TOPIC_MESSAGES).where(arrival_filter))
        stream = topic.subscribe().withColumn("run_no", F.lit(run_no))
        relay.store_messages(stream, sink, workspace.runner())
    return (
        sink.read()
        .groupBy("msg_partition", "run_no")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum(messages.payload_bytes()).alias("payload_bytes"),
        )
    )


def stream_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's batch number with batch size capped at one fifth of the backlog."""
    workspace = Workspace(spark)
    backlog = read(spark, data_dir, TOPIC_MESSAGES)
    sink = workspace.table("store")
    runner = workspace.runner(_one_fifth_batch_limit(backlog, POSITION_COLUMNS))
    relay.store_messages(_open_topic(spark, data_dir).subscribe(), sink, runner)
    payload_size = messages.payload_bytes().alias("payload_bytes")
    return sink.read().select(*POSITION_COLUMNS, payload_size, "batch_no")


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message a new subscriber receives, starting from the earliest offset."""
    workspace = Workspace(spark)
    sink = workspace.table("store")
    relay.store_messages(
        _open_topic(spark, data_dir).subscribe(), sink, workspace.runner()
    )
    return sink.read().drop("batch_no")


def stream_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid messages to a plain Parquet sink that other tools can read, and return them."""
    workspace = Workspace(spark)
    logins = messages.to_logins(
        get_valid_rows(messages.decode(_open_topic(spark, data_dir).subscribe()))
    )
    workspace.runner().append_to_folder(logins, workspace.path("logins"))
    return spark.read.schema(logins.schema).parquet(workspace.path("logins"))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's parseable fields, with a rejection reason if it is invalid."""
    decoded = messages.decode(read(spark, data_dir, TOPIC_MESSAGES))
    return decoded.select(*POSITION_COLUMNS, "user", "event", "timestamp", "reason")


def message_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid messages' epoch seconds to timestamps at microsecond and stored precision."""
    return get_valid_rows(decoded_messages(spark, data_dir)).select(
        *POSITION_COLUMNS,
        from_epoch_seconds_rounded(F.col("timestamp")).alias("exact_time"),
        from_epoch_seconds_truncated(F.col("timestamp")).alias("event_time"),
    )


def message_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid messages to the login table schema without storing them."""
    return messages.to_logins(get_valid_rows(decoded_messages(spark, data_dir)))


def _open_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, dataset_path(data_dir, TOPIC_MESSAGES))


def _one_fifth_batch_limit(backlog: DataFrame, order: tuple[str, ...]) -> BatchLimit:
    return BatchLimit(max(math.ceil(backlog.count() / 5), 1), order)


def _consume(spark: SparkSession, data_dir: str) -> tuple[Table, Table]:
    workspace = Workspace(spark)
    logins = login_table(spark, workspace.path("logins"))
    rejects = workspace.table("rejects")
    relay.consume_logins(
        _open_topic(spark, data_dir).subscribe(), logins, rejects, workspace.runner()
    )
    return logins, rejects

"""Outbox and publisher queries, and end-to-end relay health checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.times import epoch_seconds, from_epoch_seconds_rounded
from eventkeep.operators import messages, outbox, relay_health
from eventkeep.operators.outbox import ROW_VALUES
from eventkeep.plans import relay
from eventkeep.queries.workspace import Workspace, read
from eventkeep.schemas import LOGIN_OUTBOX, TOPIC_MESSAGES
from eventkeep.sources.tables import Table
from eventkeep.sources.topics import FolderTopic
from eventkeep.streaming.relay import consume_logins


def outbox_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending outbox rows, mark them as sent and return the decoded topic messages."""
    workspace = Workspace(spark)
    outbox_table = _create_outbox(spark, data_dir)
    topic = FolderTopic(spark, workspace.path("topic"))
    relay.publish_outbox(outbox_table, topic, workspace.table("unsendable"))
    return _decode_message_fields(topic.read())


def login_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publisher and consumer twice on a topic with a backlog and count the loaded rows."""
    workspace = Workspace(spark)
    outbox_table = _create_outbox(spark, data_dir)
    topic = FolderTopic(spark, workspace.path("topic"))
    topic.extend(read(spark, data_dir, TOPIC_MESSAGES))
    login_table = relay.login_table(spark, workspace.path("logins"))
    for _ in range(2):
        relay.publish_outbox(outbox_table, topic, workspace.table("unsendable"))
        consume_logins(
            topic.subscribe(),
            login_table,
            workspace.table("rejects"),
            workspace.runner(),
        )
    return login_table.read().groupBy(*ROW_VALUES).agg(F.count("*").alias("copies"))


def outbox_publish_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a publisher that sent rows without marking them; return delivery counts per event."""
    workspace = Workspace(spark)
    outbox_table = _create_outbox(spark, data_dir)
    topic = FolderTopic(spark, workspace.path("topic"))
    pending_before = outbox.sendable(outbox_table.read())
    relay.send_rows(pending_before, topic)
    relay.publish_outbox(outbox_table, topic, workspace.table("unsendable"))

    published = messages.decode(topic.read()).select(
        "user",
        "event",
        from_epoch_seconds_rounded(F.col("timestamp")),
        F.lit("messages"),
    )
    pending_after = outbox.pending(outbox_table.read()).select(
        *ROW_VALUES, F.lit("still_pending")
    )
    categories = ("pending_rows", "messages", "still_pending")
    return (
        pending_before.select(*ROW_VALUES, F.lit("pending_rows").alias("counts_as"))
        .union(published)
        .union(pending_after)
        .groupBy(*ROW_VALUES)
        .agg(
            *(
                F.count_if(F.col("counts_as") == category).alias(category)
                for category in categories
            )
        )
        .where(F.col("pending_rows") > 0)
    )


def outbox_mark_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark every row that matches a sendable row as sent and return the updated outbox."""
    outbox_table = _create_outbox(spark, data_dir)
    relay.mark_rows_sent(outbox_table, outbox.sendable(outbox_table.read()))
    return outbox_table.read()


def login_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login table after backfilling it with outbox rows that conform to its schema."""
    workspace = Workspace(spark)
    login_table = relay.login_table(spark, workspace.path("logins"))
    relay.backfill_logins(
        read(spark, data_dir, LOGIN_OUTBOX), login_table, workspace.table("rejects")
    )
    return login_table.read()


def outbox_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sent, pending and undeliverable outbox rows per day."""
    return relay_health.summarise_outbox_backlog(read(spark, data_dir, LOGIN_OUTBOX))


def relay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the outbox with the topic; return lost, repeated, unflagged and unknown events."""
    return relay_health.reconcile(
        read(spark, data_dir, LOGIN_OUTBOX), read(spark, data_dir, TOPIC_MESSAGES)
    )


def relay_resend_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend events missing from the topic and return the number of copies resent per event."""
    topic = FolderTopic(spark, Workspace(spark).path("topic"))
    topic.extend(read(spark, data_dir, TOPIC_MESSAGES))
    return relay.resend_lost_events(read(spark, data_dir, LOGIN_OUTBOX), topic)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the topic."""
    return relay_health.find_offset_gaps(read(spark, data_dir, TOPIC_MESSAGES))


def relay_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily median and tail latency from event time to topic append time."""
    return relay_health.compute_delay_quantiles(read(spark, data_dir, TOPIC_MESSAGES))


def outbox_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox rows waiting to be published."""
    return outbox.pending(read(spark, data_dir, LOGIN_OUTBOX))


def outbox_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outbox event time with its message timestamp in fractional epoch seconds."""
    seconds = epoch_seconds(F.col("event_time")).cast("double").alias("epoch_seconds")
    return read(spark, data_dir, LOGIN_OUTBOX).select("event_time", seconds)


def outbox_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every outbox row to the message schema."""
    message_fields = messages.to_messages(read(spark, data_dir, LOGIN_OUTBOX))
    return message_fields.withColumn("timestamp", F.col("timestamp").cast("double"))


def outbox_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise every outbox row to its JSON payload bytes."""
    return messages.encode(messages.to_messages(read(spark, data_dir, LOGIN_OUTBOX)))


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full outbox to a new topic, as for a new consumer; return the decoded messages."""
    topic = FolderTopic(spark, Workspace(spark).path("topic"))
    relay.send_rows(read(spark, data_dir, LOGIN_OUTBOX), topic)
    return _decode_message_fields(topic.read())


def _create_outbox(spark: SparkSession, data_dir: str) -> Table:
    outbox_table = relay.outbox_table(spark, Workspace(spark).path("outbox"))
    return outbox_table.append(read(spark, data_dir, LOGIN_OUTBOX))


def _decode_message_fields(topic_rows: DataFrame) -> DataFrame:
    return messages.decode(topic_rows).select("user", "event", "timestamp")

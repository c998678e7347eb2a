"""Relay health checks: outbox backlog, lost or duplicate messages, and delivery latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.numbers import quantiles
from eventkeep.functions.times import truncate_to_day, epoch_seconds
from eventkeep.operators.messages import decode, event_key_columns
from eventkeep.operators.ordering import next_row, scan_in_order
from eventkeep.operators.outbox import ROW_VALUES, SENT_FLAG
from eventkeep.operators.validation import get_valid_rows


def summarise_outbox_backlog(outbox: DataFrame) -> DataFrame:
    """Summarise outbox rows by day and state: sent, pending, or undeliverable (split by cause)."""
    state = (
        F.when(F.col(SENT_FLAG), "sent")
        .when(F.isnull(SENT_FLAG), "no_flag")
        .when(F.isnull("event_time"), "no_time")
        .when(F.isnull("username") | F.isnull("event_type"), "incomplete")
        .otherwise("pending")
    )
    return outbox.groupBy(
        truncate_to_day("event_time").alias("event_date"), state.alias("state")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("username").alias("usernames"),
        F.min("event_time").alias("oldest_time"),
    )


def reconcile(outbox: DataFrame, messages: DataFrame) -> DataFrame:
    """Find events whose valid message count differs from their count of outbox rows marked sent.

    Both sides are counted in one aggregation, so duplicate events cannot cause join fan-out.
    """
    outbox_events = outbox.dropna(subset=ROW_VALUES).select(
        *ROW_VALUES, F.lit(True).alias("in_outbox"), SENT_FLAG
    )
    topic_events = get_valid_rows(decode(messages)).select(
        *event_key_columns(), F.lit(False), F.lit(False)
    )
    sent_count = F.col("flagged_rows")
    delivered_count = F.col("messages")
    mismatch_type = (
        F.when(F.col("outbox_rows") == 0, "unknown")
        .when(delivered_count < sent_count, "lost")
        .when(sent_count == 0, "unflagged")
        .otherwise("repeated")
    )
    return (
        outbox_events.union(topic_events)
        .groupBy(*ROW_VALUES)
        .agg(
            F.count_if("in_outbox").alias("outbox_rows"),
            F.count_if(SENT_FLAG).alias("flagged_rows"),
            F.count_if(~F.col("in_outbox")).alias("messages"),
        )
        .where(delivered_count != sent_count)
        .withColumn("problem", mismatch_type)
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition."""
    offset_pairs = scan_in_order(
        messages.select("msg_partition", "msg_offset", "appended_at"),
        keys=["msg_partition"],
        order=["msg_offset"],
        next=next_row("msg_offset", "appended_at"),
    )
    offset = F.col("msg_offset")
    next_offset = F.col("next.msg_offset")
    return offset_pairs.where(next_offset - offset > 1).select(
        "msg_partition",
        (offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - offset - 1).alias("missing_count"),
        F.col("appended_at").alias("appended_before"),
        F.col("next.appended_at").alias("appended_after"),
    )


def compute_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Compute quantiles of event-to-topic latency, in whole seconds, for each append date."""
    delay = F.floor(epoch_seconds(F.col("appended_at"))).cast("bigint") - F.floor(
        "timestamp"
    )
    return (
        get_valid_rows(decode(messages))
        .select(
            truncate_to_day("appended_at").alias("append_date"), delay.alias("delay")
        )
        .groupBy("append_date")
        .agg(
            F.count("*").alias("messages"),
            *quantiles("delay"),
            F.max("delay").alias("max_delay")
        )
    )

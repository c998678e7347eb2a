"""Event store queries: ingestion, the daily rollup, and TTL expiry."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.times import (
    add_days,
    truncate_to_day,
    start_of_day,
    truncate_to_week,
)
from eventkeep.operators import rollup
from eventkeep.operators.rollup import ROLLUP_KEYS
from eventkeep.plans import event_store
from eventkeep.queries.workspace import RUN_TIME, Workspace, read, stream_dataset
from eventkeep.schemas import USER_EVENTS
from eventkeep.sources.tables import SummaryTable, Table
from eventkeep.streaming.events import ingest_events, maintain_rollup


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unique users, points spent and actions per day and type from daily rollup partials."""
    rollup_table = _create_rollup(read(spark, data_dir, USER_EVENTS), _insert_date())
    return rollup.daily_metrics(rollup_table.partials.read())


def daily_metrics_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics from a rollup with exact distinct user counts, for audited reporting."""
    rollup_table = event_store.exact_rollup_table(
        spark, Workspace(spark).path("rollup")
    )
    events = read(spark, data_dir, USER_EVENTS)
    rollup_table.add(rollup.summarise_events_exactly(events, [_insert_date()]))
    return rollup.exact_daily_metrics(rollup_table.partials.read())


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly metrics, per type and overall, from the stored daily rollup."""
    return rollup.period_metrics(
        _create_rollup(read(spark, data_dir, USER_EVENTS)).partials.read()
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 1-, 7- and 30-day active users for each day from the stored daily rollup."""
    rollup_table = _create_rollup(read(spark, data_dir, USER_EVENTS))
    return rollup.rolling_active_users(rollup_table.partials.read())


def event_ingest_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into the store and return the rollup joined with the raw table's row counts."""
    workspace = Workspace(spark)
    raw_table = event_store.raw_event_table(spark, workspace.path("raw"))
    rollup_table = event_store.rollup_table(spark, workspace.path("rollup"))
    ingest_events(
        stream_dataset(spark, data_dir, USER_EVENTS),
        raw_table,
        rollup_table,
        workspace.runner(),
    )
    raw_counts = (
        raw_table.read().groupBy(*ROLLUP_KEYS).agg(F.count("*").alias("raw_rows"))
    )
    metrics = rollup_table.read().select(*ROLLUP_KEYS, *rollup.metric_columns())
    return metrics.join(raw_counts, list(ROLLUP_KEYS), "full")


def rollup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics from a rollup updated incrementally by a stream, without a raw table."""
    workspace = Workspace(spark)
    rollup_table = event_store.rollup_table(spark, workspace.path("rollup"))
    maintain_rollup(
        stream_dataset(spark, data_dir, USER_EVENTS), rollup_table, workspace.runner()
    )
    return rollup.daily_metrics(rollup_table.partials.read())


def event_store_nightly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, roll up and expire events, then report totals and retention from the unexpired data."""
    workspace = Workspace(spark)
    raw_table = event_store.raw_event_table(spark, workspace.path("raw"))
    rollup_table = event_store.rollup_table(spark, workspace.path("rollup"))
    return event_store.run_nightly(
        read(spark, data_dir, USER_EVENTS), raw_table, rollup_table, RUN_TIME
    )


def rollup_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summaries after compacting at the start of July and again at the end."""
    events = read(spark, data_dir, USER_EVENTS)
    is_before_july = F.col("inserted_at") < start_of_day(date(2024, 7, 1))
    rollup_table = _create_rollup(
        events.where(is_before_july), _insert_date()
    ).compact()
    rollup_table.add(
        rollup.summarise_events(events.where(~is_before_july), [_insert_date()])
    ).compact()
    return rollup_table.partials.read().select(
        *ROLLUP_KEYS, "partials_merged", *rollup.metric_columns()
    )


def rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a rollup enabled in May and return its metrics. The second backfill is a no-op."""
    events = read(spark, data_dir, USER_EVENTS)
    enabled_at = datetime(2024, 5, 1)
    rollup_table = _create_rollup(
        events.where(F.col("inserted_at") >= start_of_day(enabled_at))
    )
    event_store.backfill_rollup(events, rollup_table, enabled_at)
    event_store.backfill_rollup(events, rollup_table, enabled_at)
    return rollup_table.read().select(
        *ROLLUP_KEYS, *rollup.metric_columns(), "backfilled_actions"
    )


def ttl_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire raw events that are at least 30 days old and return the remaining events."""
    raw_table = event_store.raw_event_table(spark, Workspace(spark).path("raw"))
    event_store.store_raw_events(read(spark, data_dir, USER_EVENTS), raw_table)
    event_store.expire_raw_events(raw_table, RUN_TIME)
    return raw_table.read().drop("event_date")


def ttl_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire rollup rows that are at least 180 days old and return the remaining daily metrics."""
    rollup_table = _create_rollup(read(spark, data_dir, USER_EVENTS))
    event_store.expire_rollup(rollup_table, RUN_TIME.date())
    return rollup_table.read().select(*ROLLUP_KEYS, *rollup.metric_columns())


def sorted_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write time-sorted daily partitions and return their bounds and out-of-order row counts."""
    raw_table = event_store.raw_event_table(spark, Workspace(spark).path("raw"))
    event_store.store_raw_events(read(spark, data_dir, USER_EVENTS), raw_table)
    return event_store.build_layout_report(raw_table)


def raw_events_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert events in weekly batches, compact the table and return daily row and file counts."""
    workspace = Workspace(spark)
    events = read(spark, data_dir, USER_EVENTS)
    staging_table = Table(spark, workspace.path("inbox"), partition_by="week")
    staging_table.append(events.withColumn("week", truncate_to_week("inserted_at")))
    raw_table = event_store.raw_event_table(
        spark, workspace.path("raw"), compact_after=None
    )
    for week in sorted(set(staging_table.partitions().values())) or [None]:
        event_store.store_raw_events(
            staging_table.read_partitions([week]).drop("week"), raw_table
        )

    files_before = (
        event_store.build_file_report(raw_table)
        .drop("bytes")
        .toDF("event_date", "files_before")
    )
    files_after = event_store.build_file_report(raw_table.compact()).toDF(
        "event_date", "files_after", "bytes_after"
    )
    daily_stats = event_store.build_layout_report(
        raw_table, F.count_distinct("user_id").alias("unique_users")
    )
    file_stats = files_before.join(files_after, "event_date")
    summary_columns = ("event_date", "row_count", "unique_users", "total_spent")
    return daily_stats.join(file_stats, "event_date").select(
        *summary_columns, *file_stats.columns[1:], "unsorted_rows"
    )


def typed_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events with their declared schema."""
    return read(spark, data_dir, USER_EVENTS)


def event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC partition date of each event."""
    events = read(spark, data_dir, USER_EVENTS)
    return events.select(
        "user_id", "event_time", truncate_to_day("event_time").alias("event_date")
    )


def event_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's expiry time in the raw table and expiry date in the rollup."""
    rollup_expiry_date = F.date_add(
        truncate_to_day("event_time"), event_store.ROLLUP_TTL_DAYS
    )
    return read(spark, data_dir, USER_EVENTS).select(
        "user_id",
        "event_time",
        add_days(F.col("event_time"), event_store.RAW_TTL_DAYS).alias("raw_expires_at"),
        rollup_expiry_date.alias("rollup_expires_on"),
    )


def partial_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partial unique user counts per event date, event type and insert date."""
    return _build_partial_summaries(spark, data_dir).select(
        *ROLLUP_KEYS, "insert_date", rollup.unique_users()
    )


def partial_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partial sums of points spent per event date, event type and insert date."""
    return _build_partial_summaries(spark, data_dir).select(
        *ROLLUP_KEYS, "insert_date", "total_spent"
    )


def partial_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partial action counts per event date, event type and insert date."""
    return _build_partial_summaries(spark, data_dir).select(
        *ROLLUP_KEYS, "insert_date", "total_actions"
    )


def merged_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unique user counts per day and type, deduplicated across the partial summaries."""
    merged = rollup.merge_summaries(_build_partial_summaries(spark, data_dir))
    return merged.select(*ROLLUP_KEYS, rollup.unique_users())


def merged_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points spent per day and type after merging the partial summaries."""
    return rollup.merge_summaries(_build_partial_summaries(spark, data_dir)).select(
        *ROLLUP_KEYS, "total_spent"
    )


def merged_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return action counts per day and type after merging the partial summaries."""
    return rollup.merge_summaries(_build_partial_summaries(spark, data_dir)).select(
        *ROLLUP_KEYS, "total_actions"
    )


def _insert_date() -> Column:
    return truncate_to_day("inserted_at").alias("insert_date")


def _build_partial_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.summarise_events(read(spark, data_dir, USER_EVENTS), [_insert_date()])


def _create_rollup(events: DataFrame, *extra_keys: Column) -> SummaryTable:
    spark = events.sparkSession
    rollup_table = event_store.rollup_table(spark, Workspace(spark).path("rollup"))
    return rollup_table.add(rollup.summarise_events(events, extra_keys))

"""Entry points for scheduled jobs, each taking paths and scalar arguments.

A path can be any location or URI that Spark can access. ``run_time`` defaults to now in UTC.
Streaming jobs process available data and stop, unless ``every`` sets a trigger like "1 minute".
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.times import utc_now
from eventkeep.operators import objects, retention
from eventkeep.operators.archival import ArchivalRule
from eventkeep.operators.messages import POSITION_COLUMNS
from eventkeep.operators.rollup import daily_metrics
from eventkeep.plans import archival, audit, event_store, relay
from eventkeep.plans import bucket as buckets
from eventkeep.plans.users import insert_users, update_users, update_users_audited
from eventkeep.queries.catalog import all_queries
from eventkeep.schemas import (
    BUCKET_OBJECTS,
    LOGIN_OUTBOX,
    USER_EVENTS,
    USER_INSERTS,
    USER_UPDATES,
)
from eventkeep.sources.database import Database
from eventkeep.sources.datasets import read_parquet, stream_parquet
from eventkeep.sources.exports import ReportFolder
from eventkeep.sources.tables import Table, build_idempotent_step
from eventkeep.sources.topics import FolderTopic, open_topic
from eventkeep.streaming import relay as consumers
from eventkeep.streaming.events import ingest_events
from eventkeep.streaming.runner import BatchLimit, StreamRunner
from eventkeep.streaming.users import audit_updates


def events_ingest(
    spark: SparkSession,
    source: str,
    raw: str,
    rollup: str,
    checkpoint: str,
    every: str | None = None,
    rejects: str | None = None,
) -> None:
    """Stream event files from a directory into the raw table and the daily rollup.

    Events that fail schema validation go to the rejects table, which defaults to <raw>/rejects.
    """
    ingest_events(
        stream_parquet(spark, source, USER_EVENTS),
        event_store.raw_event_table(spark, raw),
        event_store.rollup_table(spark, rollup),
        StreamRunner(checkpoint, every),
        Table(spark, rejects or f"{raw}/rejects"),
    )


def events_load(
    spark: SparkSession,
    feed: str,
    raw: str,
    rollup: str,
    rejects: str,
    label: str | None = None,
) -> None:
    """Load an event feed idempotently, quarantining events that fail schema validation."""
    events_df = read_parquet(spark, feed, USER_EVENTS)
    event_store.store_events(
        events_df,
        event_store.raw_event_table(spark, raw),
        event_store.rollup_table(spark, rollup),
        build_idempotent_step(events_df, label or feed),
        Table(spark, rejects),
    )


def events_repair(
    spark: SparkSession,
    raw: str,
    rollup: str,
    run_time: datetime | None = None,
    raw_days: int = event_store.RAW_TTL_DAYS,
) -> DataFrame:
    """Recompute the rollup for days and event types that do not match the raw events."""
    tables = event_store.raw_event_table(spark, raw), event_store.rollup_table(
        spark, rollup
    )
    return event_store.repair_rollup(*tables, run_time or utc_now(), raw_days)


def events_expire(
    spark: SparkSession,
    raw: str,
    rollup: str,
    run_time: datetime | None = None,
    raw_days: int = event_store.RAW_TTL_DAYS,
    rollup_days: int = event_store.ROLLUP_TTL_DAYS,
) -> None:
    """Delete raw events and rollup rows that are past their TTL."""
    now = run_time or utc_now()
    event_store.expire_raw_events(
        event_store.raw_event_table(spark, raw), now, raw_days
    )
    event_store.expire_rollup(
        event_store.rollup_table(spark, rollup), now.date(), rollup_days
    )


def events_nightly(
    spark: SparkSession,
    delivery: str,
    raw: str,
    rollup: str,
    run_time: datetime | None = None,
    label: str | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Load the nightly event batch, apply both tables' TTLs, and report on the remaining data.

    Loading is idempotent per label, which defaults to the batch's path. Reusing a label for
    different events raises an error.
    """
    return event_store.run_nightly(
        read_parquet(spark, delivery, USER_EVENTS),
        event_store.raw_event_table(spark, raw),
        event_store.rollup_table(spark, rollup),
        run_time or utc_now(),
        label or delivery,
        Table(spark, rejects or f"{raw}/rejects"),
    )


def events_metrics(spark: SparkSession, rollup: str) -> DataFrame:
    """Report unique users, points spent and actions per day and event type."""
    return daily_metrics(Table(spark, rollup).read())


def events_retention(
    spark: SparkSession, raw: str, days: int = retention.RETURN_DAYS
) -> DataFrame:
    """Report user retention for each daily cohort."""
    return retention.daily_retention(Table(spark, raw).read(), days)


def relay_import(spark: SparkSession, source: str, outbox: str) -> None:
    """Append rows from Parquet files to an outbox table."""
    relay.outbox_table(spark, outbox).append(read_parquet(spark, source, LOGIN_OUTBOX))


def relay_publish(
    spark: SparkSession,
    outbox: str,
    topic: str,
    unsendable: str,
    jdbc_url: str | None = None,
) -> str:
    """Publish the pending outbox rows to a topic and mark them as sent.

    The topic is kafka://host:port/name or a directory. With a JDBC URL, the outbox is a table in
    that database, and connection properties come from the spark.eventkeep.jdbc.* configs.
    """
    target_topic = open_topic(spark, topic)
    rejects_table = Table(spark, unsendable)
    if jdbc_url:
        database = Database.from_settings(spark, jdbc_url)
        sent_count = relay.publish_database_outbox(
            database, outbox, target_topic, rejects_table
        )
    else:
        sent_count = relay.publish_outbox(
            Table(spark, outbox), target_topic, rejects_table
        )
    return f"sent {sent_count} messages"


def relay_consume(
    spark: SparkSession,
    topic: str,
    logins: str,
    rejects: str,
    checkpoint: str,
    every: str | None = None,
    messages_per_batch: int | None = None,
) -> None:
    """Write every valid message from a topic to the login table."""
    messages_df, runner = _subscribe(
        spark, topic, checkpoint, every, messages_per_batch
    )
    target = relay.login_table(spark, logins)
    consumers.consume_logins(messages_df, target, Table(spark, rejects), runner)


def relay_consume_distinct(
    spark: SparkSession,
    topic: str,
    logins: str,
    rejects: str,
    checkpoint: str,
    every: str | None = None,
    messages_per_batch: int | None = None,
    horizon_minutes: int | None = None,
) -> None:
    """Write events from a topic to the login table, deduplicating redeliveries.

    With a horizon, only duplicates within it are dropped, and the login table is never read.
    """
    messages_df, runner = _subscribe(
        spark, topic, checkpoint, every, messages_per_batch
    )
    rejects_table = Table(spark, rejects)
    if horizon_minutes:
        target = relay.login_table(spark, logins)
        horizon = timedelta(minutes=horizon_minutes)
        consumers.consume_logins_within_horizon(
            messages_df, target, rejects_table, runner, horizon
        )
    else:
        target = consumers.distinct_login_table(spark, logins)
        consumers.consume_distinct_logins(messages_df, target, rejects_table, runner)


def archive_users(
    spark: SparkSession,
    live: str,
    archive: str,
    reports: str,
    run_time: datetime | None = None,
    registered_days: int = ArchivalRule.registered_days,
    idle_days: int = ArchivalRule.idle_days,
) -> str:
    """Move the documents of inactive users to the archive and write the daily report."""
    rule = ArchivalRule(run_time or utc_now(), registered_days, idle_days)
    archived_df = archival.archive_inactive_users(
        *_get_collection_tables(spark, live, archive),
        ReportFolder(spark, reports),
        rule,
    )
    return f"moved {archived_df.count()} documents"


def archive_catch_up(
    spark: SparkSession,
    live: str,
    archive: str,
    reports: str,
    runs: int,
    run_time: datetime | None = None,
) -> DataFrame:
    """Backfill the given number of missed daily archival runs, ending at the run time."""
    first_rule = ArchivalRule((run_time or utc_now()) - timedelta(days=runs - 1))
    return archival.backfill_archival(
        *_get_collection_tables(spark, live, archive),
        ReportFolder(spark, reports),
        first_rule,
        runs,
    )


def archive_restore(
    spark: SparkSession, live: str, archive: str, run_time: datetime | None = None
) -> str:
    """Restore the archived documents of users who are active again."""
    rule = ArchivalRule(run_time or utc_now())
    unarchived_df = archival.restore_returning_users(
        *_get_collection_tables(spark, live, archive), rule
    )
    return f"took {unarchived_df.count()} documents out of the archive"


def documents_import(
    spark: SparkSession, export: str, collection: str, rejects: str
) -> None:
    """Upsert a JSON Lines export into a collection, keeping only the fields in the schema."""
    lines_df = archival.read_export_files(spark, export)
    target = archival.collection_table(spark, collection)
    archival.upsert_export(lines_df, target, Table(spark, rejects))


def documents_import_whole(
    spark: SparkSession, export: str, collection: str, rejects: str
) -> None:
    """Upsert a JSON Lines export into a schemaless collection, keeping every field."""
    lines_df = archival.read_export_files(spark, export)
    target = Table(spark, collection, sort_by=["_id"])
    archival.upsert_variant_export(lines_df, target, Table(spark, rejects))


def users_insert(
    spark: SparkSession,
    inserts: str,
    users: str,
    rejects: str,
    run_time: datetime | None = None,
    label: str | None = None,
) -> None:
    """Insert a Parquet batch of users. Idempotent per label, which defaults to the input path."""
    inserts_df = read_parquet(spark, inserts, USER_INSERTS)
    tables = Table(spark, users), Table(spark, rejects)
    insert_users(inserts_df, *tables, run_time or utc_now(), label or inserts)


def users_edit(
    spark: SparkSession,
    updates: str,
    users: str,
    log: str,
    folder: str,
    run_time: datetime | None = None,
    account: str | None = None,
) -> str:
    """Apply updates that have no before image, log the changes, and export today's audit log."""
    updates_df = read_parquet(spark, updates, USER_UPDATES).drop("old_row")
    tables = Table(spark, users), Table(spark, log)
    return update_users_audited(
        updates_df, *tables, folder, run_time or utc_now(), account
    )


def users_update(spark: SparkSession, updates: str, users: str, log: str) -> None:
    """Record a batch of updates in the audit log, then merge it into the users table."""
    updates_df = read_parquet(spark, updates, USER_UPDATES)
    audit.log_updates(updates_df, Table(spark, log))
    update_users(updates_df, Table(spark, users))


def audit_follow(
    spark: SparkSession,
    updates: str,
    log: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream update files from a directory into the audit log."""
    updates_df = stream_parquet(spark, updates, USER_UPDATES)
    audit_updates(updates_df, Table(spark, log), StreamRunner(checkpoint, every))


def audit_export(
    spark: SparkSession,
    log: str,
    folder: str,
    run_date: date | None = None,
    since: date | None = None,
) -> str:
    """Export yesterday's changes to CSV, optionally backfilling missed runs since a given date."""
    last_run = run_date or utc_now().date()
    file_names = audit.export_days(
        Table(spark, log).read(), folder, since or last_run, last_run
    )
    return "\n".join(file_names)


def audit_day(
    spark: SparkSession,
    updates: str,
    log: str,
    folder: str,
    run_time: datetime | None = None,
) -> str:
    """Record a batch of updates in the audit log, then export yesterday's changes to CSV."""
    updates_df = read_parquet(spark, updates, USER_UPDATES)
    return audit.run_audit_day(
        updates_df, Table(spark, log), folder, run_time or utc_now()
    )


def bucket_import(spark: SparkSession, source: str, bucket: str) -> None:
    """Import a Parquet dump of object versions into a bucket."""
    versions_df = read_parquet(spark, source, BUCKET_OBJECTS)
    buckets.store_versions(versions_df, buckets.bucket_table(spark, bucket))


def bucket_upload(
    spark: SparkSession, source: str, bucket: str, run_time: datetime | None = None
) -> DataFrame:
    """Upload every file under a directory as a new object version, keyed by file name."""
    return buckets.upload_folder(
        source, buckets.bucket_table(spark, bucket), run_time or utc_now()
    )


def bucket_verify(
    spark: SparkSession,
    source: str,
    bucket: str,
    target: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Verify a round trip: upload a directory, list and check the keys, and download everything."""
    bucket_table = buckets.bucket_table(spark, bucket)
    return buckets.upload_and_verify(
        source, bucket_table, target, run_time or utc_now()
    )


def bucket_list(spark: SparkSession, bucket: str, prefix: str = "") -> DataFrame:
    """List the keys under a prefix."""
    return objects.list_keys(Table(spark, bucket).read(), prefix).orderBy("object_key")


def bucket_exists(spark: SparkSession, bucket: str, key: str) -> bool:
    """Check whether a key exists in the bucket."""
    return not Table(spark, bucket).read().where(F.col("object_key") == key).isEmpty()


def bucket_download(
    spark: SparkSession, bucket: str, target: str, prefix: str = ""
) -> DataFrame:
    """Download the current version of each key under a prefix to a directory."""
    bucket_table = Table(spark, bucket)
    return buckets.download(
        bucket_table, objects.list_keys(bucket_table.read(), prefix), target
    )


def bucket_download_to(
    spark: SparkSession, bucket: str, requests: str, target: str
) -> DataFrame:
    """Download objects to the paths requested in Parquet rows of object_key and target_path."""
    return buckets.download_to_paths(
        Table(spark, bucket), spark.read.parquet(requests), target
    )


def bucket_roll_back(
    spark: SparkSession,
    bucket: str,
    restore_point: datetime,
    run_time: datetime | None = None,
    prefix: str = "",
) -> DataFrame:
    """Roll each key back to its content as of the restore point by writing a new version."""
    return buckets.roll_back(
        Table(spark, bucket), restore_point, run_time or utc_now(), prefix
    )


def bucket_expire(
    spark: SparkSession,
    bucket: str,
    run_time: datetime | None = None,
    days: int = objects.TTL_DAYS,
    prefix: str = "",
) -> None:
    """Delete keys that have not been written for the given number of days."""
    buckets.expire_objects(
        buckets.bucket_table(spark, bucket), run_time or utc_now(), days, prefix
    )


def bucket_prune(
    spark: SparkSession,
    bucket: str,
    run_time: datetime | None = None,
    days: int = objects.TTL_DAYS,
) -> None:
    """Delete object versions that have been noncurrent for the given number of days."""
    buckets.prune_versions(
        buckets.bucket_table(spark, bucket), run_time or utc_now(), days
    )


def table_import(spark: SparkSession, source: str, table: str) -> None:
    """Append plain Parquet files to a table, such as the users table or an audit log."""
    Table(spark, table).append(spark.read.parquet(source))


def table_show(spark: SparkSession, table: str) -> DataFrame:
    """Read the current rows of a table."""
    return Table(spark, table).read()


def table_compact(spark: SparkSession, table: str, target_mib: int = 128) -> None:
    """Compact the small files in each table partition into larger, sorted files."""
    Table(spark, table).compact(target_mib * 1024**2)


def table_retired(spark: SparkSession, table: str, grace_hours: float = 24) -> str:
    """List a table's files that have been unreferenced for the grace period."""
    return "\n".join(Table(spark, table).retired_files(timedelta(hours=grace_hours)))


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query, such as retention_7d, on a directory of datasets."""
    queries_by_name = all_queries()
    if name not in queries_by_name:
        raise ValueError(f"there is no query named {name}; query-list shows them all")
    return queries_by_name[name](spark, data_dir)


def query_list(spark: SparkSession) -> str:
    """List the predefined queries with their descriptions."""
    return "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in all_queries().items()
    )


def _subscribe(
    spark: SparkSession,
    topic_uri: str,
    checkpoint: str,
    every: str | None,
    batch_size: int | None,
) -> tuple[DataFrame, StreamRunner]:
    topic = open_topic(spark, topic_uri, batch_size)
    skip_runner_limit = not batch_size or not isinstance(topic, FolderTopic)
    limit = (
        None
        if skip_runner_limit
        else BatchLimit(batch_size, ("appended_at", *POSITION_COLUMNS))
    )
    return topic.subscribe(), StreamRunner(checkpoint, every, limit)


def _get_collection_tables(spark: SparkSession, *paths: str) -> list[Table]:
    return [archival.collection_table(spark, path) for path in paths]


JOBS = (
    events_ingest,
    events_load,
    events_repair,
    events_expire,
    events_nightly,
    events_metrics,
    events_retention,
    relay_import,
    relay_publish,
    relay_consume,
    relay_consume_distinct,
    archive_users,
    archive_catch_up,
    archive_restore,
    documents_import,
    documents_import_whole,
    users_insert,
    users_edit,
    users_update,
    audit_follow,
    audit_export,
    audit_day,
    bucket_import,
    bucket_upload,
    bucket_verify,
    bucket_list,
    bucket_exists,
    bucket_download,
    bucket_download_to,
    bucket_roll_back,
    bucket_expire,
    bucket_prune,
    table_import,
    table_show,
    table_compact,
    table_retired,
    query,
    query_list,
)

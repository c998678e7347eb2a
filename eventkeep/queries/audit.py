"""Queries that write, export and analyse the audit log."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.text import is_distinct_from
from eventkeep.models import anomalies
from eventkeep.operators import audit, forensics, history
from eventkeep.operators.audit import AUDIT_COLUMNS
from eventkeep.plans import audit as jobs
from eventkeep.queries.workspace import RUN_TIME, Workspace, read, stream_dataset
from eventkeep.schemas import APP_USERS, USER_EVENTS, USER_UPDATES, USERS_AUDIT
from eventkeep.sources.exports import EXPORT_NAME
from eventkeep.streaming.users import audit_updates

# End time of the audit dataset. Later changes are in the update feed.
LOG_END = datetime(2024, 7, 1, 3)


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an audit row for each field changed by the updates and return the full log."""
    audit_log = Workspace(spark).table("log").append(read(spark, data_dir, USERS_AUDIT))
    jobs.log_updates(read(spark, data_dir, USER_UPDATES), audit_log)
    return audit_log.read().select(*AUDIT_COLUMNS)


def audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the update stream and return the rows appended to the log."""
    workspace = Workspace(spark)
    audit_log = workspace.table("log").append(read(spark, data_dir, USERS_AUDIT))
    audit_updates(
        stream_dataset(spark, data_dir, USER_UPDATES), audit_log, workspace.runner()
    )
    return (
        audit_log.read()
        .where(F.isnotnull("update_seq"))
        .select("update_seq", *AUDIT_COLUMNS)
    )


def audit_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log's last full day to CSV and read it back with the export name."""
    export_dir = Workspace(spark).path("exports")
    name = jobs.export_previous_day(
        read(spark, data_dir, USERS_AUDIT), export_dir, LOG_END
    )
    return jobs.read_audit_exports(spark, export_dir, [name]).select(
        *AUDIT_COLUMNS, EXPORT_NAME
    )


def audit_log_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the pending updates, export yesterday's changes and read the export back."""
    workspace = Workspace(spark)
    audit_log = workspace.table("log").append(read(spark, data_dir, USERS_AUDIT))
    export_dir = workspace.path("exports")
    name = jobs.run_audit_day(
        read(spark, data_dir, USER_UPDATES), audit_log, export_dir, RUN_TIME
    )
    return jobs.read_audit_exports(spark, export_dir, [name]).select(*AUDIT_COLUMNS)


def audit_export_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill six months of daily exports; return each one's row count and first and last id."""
    start_date = date(2024, 1, 2)
    end_date = date(2024, 7, 2)
    export_dir = Workspace(spark).path("exports")
    names = jobs.export_days(
        read(spark, data_dir, USERS_AUDIT), export_dir, start_date, end_date
    )
    export_stats = (
        jobs.read_audit_exports(spark, export_dir, names)
        .groupBy(EXPORT_NAME)
        .agg(
            F.count("*").alias("row_count"),
            F.min_by("id", "position").alias("first_id"),
            F.max_by("id", "position").alias("last_id"),
        )
    )
    run_dates = spark.tvf.explode(F.sequence(F.lit(start_date), F.lit(end_date))).toDF(
        "run_date"
    )
    return (
        run_dates.withColumn(EXPORT_NAME, jobs.export_name(F.col("run_date")))
        .join(export_stats, EXPORT_NAME, "left")
        .select("run_date", *export_stats.columns)
        .fillna({"row_count": 0})
    )


def full_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full log as a single CSV export in chronological order and read it back."""
    export_dir = Workspace(spark).path("exports")
    name = jobs.export_whole_log(read(spark, data_dir, USERS_AUDIT), export_dir)
    return jobs.read_audit_exports(spark, export_dir, [name]).select(*AUDIT_COLUMNS)


def users_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of user names, emails and roles as of the start of April."""
    return history.users_as_of(
        *_read_users_and_log(spark, data_dir), datetime(2024, 4, 1)
    )


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full versions of each user record with their validity intervals (SCD Type 2)."""
    return history.build_user_versions(*_read_users_and_log(spark, data_dir))


def metrics_by_role_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily activity and spend by each user's role at event time."""
    updates = read(spark, data_dir, USER_UPDATES)
    timeline = history.build_role_timeline(
        *_read_users_and_log(spark, data_dir), updates
    )
    return history.metrics_by_role(read(spark, data_dir, USER_EVENTS), timeline)


def audit_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit rows inconsistent with the field's next change or with the users table."""
    return forensics.find_broken_chains(*_read_users_and_log(spark, data_dir))


def audit_reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes reverted within 24 hours, such as a temporary privilege escalation."""
    return forensics.find_reverted_changes(read(spark, data_dir, USERS_AUDIT))


def role_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise role transitions and how long users held the previous role."""
    return forensics.summarise_role_transitions(read(spark, data_dir, USERS_AUDIT))


def audit_actor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of users changed and the largest bulk change per actor and day."""
    return forensics.summarise_actor_activity(read(spark, data_dir, USERS_AUDIT))


def audit_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each actor's daily activity by how far it exceeds that actor's baseline."""
    return anomalies.score_account_days(
        anomalies.compute_daily_account_signals(read(spark, data_dir, USERS_AUDIT))
    )


def pending_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit rows for pending updates without assigning ids or storing them."""
    return audit.extract_field_changes(read(spark, data_dir, USER_UPDATES))


def changed_field_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which audited fields changed in each row of the update feed."""
    flags = [
        is_distinct_from(F.col("old_row")[field], F.col("new_row")[field]).alias(
            f"{field}_changed"
        )
        for field in audit.AUDITED_FIELDS
    ]
    return read(spark, data_dir, USER_UPDATES).select("update_seq", *flags)


def audit_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes from the log's last full day."""
    day = LOG_END.date() - timedelta(days=1)
    return audit.filter_changes_by_date(read(spark, data_dir, USERS_AUDIT), day, day)


def export_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily export name for each audit row, or null if the row has no timestamp."""
    name_column = jobs.export_name(jobs.export_date()).alias(EXPORT_NAME)
    return read(spark, data_dir, USERS_AUDIT).select("id", name_column)


def _read_users_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, APP_USERS), read(spark, data_dir, USERS_AUDIT)

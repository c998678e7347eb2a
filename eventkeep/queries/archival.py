"""Queries for the document collections: archival, dry runs and document exports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.operators import archival, documents
from eventkeep.operators.archival import ArchivalRule
from eventkeep.operators.joins import with_membership_flag
from eventkeep.plans import archival as jobs
from eventkeep.queries.workspace import RUN_TIME, Workspace, read, stream_dataset
from eventkeep.schemas import ARCHIVED_DOCS, DOC_EXPORT_LINES, USER_DOCS, Dataset
from eventkeep.sources.exports import ReportFolder
from eventkeep.sources.tables import Table
from eventkeep.streaming.users import ActivityTracker

RULE = ArchivalRule(RUN_TIME)


def archive_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily archival and return both collections, flagging the moved documents."""
    live, archive, reports = _create_collections(spark, data_dir)
    moved_docs = jobs.archive_inactive_users(live, archive, reports, RULE)
    columns = ("_id", "user_id", "event_time")
    live_docs = live.read().select(F.lit("live").alias("collection"), *columns)
    archived_docs = archive.read().select(
        F.lit("archive").alias("collection"), *columns
    )
    return live_docs.withColumn("moved", F.lit(False)).unionByName(
        with_membership_flag(archived_docs, moved_docs.select("_id"), "moved")
    )


def archive_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a run interrupted before the delete step; return its report and document counts."""
    live, archive, reports = _create_collections(spark, data_dir)
    jobs.copy_inactive_users(live.read(), archive, RULE)
    jobs.archive_inactive_users(live, archive, reports, RULE)

    def count_docs(docs: DataFrame, alias: str) -> Column:
        return docs.agg(F.count("*")).scalar().alias(alias)

    reported_count = F.zeroifnull(F.sum("archived_users_count")).alias(
        "archived_users_count"
    )
    return (
        reports.read(jobs.REPORT_SCHEMA)
        .agg(reported_count)
        .select(
            F.lit(RUN_TIME.date().isoformat()).alias("date"),
            "archived_users_count",
            count_docs(live.read(), "live_docs"),
            count_docs(archive.read(), "archive_docs"),
            count_docs(
                live.read().join(archive.read(), "_id", "left_semi"), "docs_in_both"
            ),
        )
    )


def archive_daily_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 31 daily runs ending today and return a summary of each run."""
    num_runs = 31
    first_rule = ArchivalRule(RUN_TIME - timedelta(days=num_runs - 1))
    return jobs.backfill_archival(
        *_create_collections(spark, data_dir), first_rule, num_runs
    )


def archive_restore_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore users who are active again and return the documents removed from the archive."""
    live, archive, _ = _create_collections(spark, data_dir)
    outcome = F.when(F.col("already_live"), "already_live").otherwise("restored")
    unarchived_docs = jobs.restore_returning_users(live, archive, RULE)
    return unarchived_docs.select(
        "_id", "user_id", "event_time", outcome.alias("outcome")
    )


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every live document into the archive and return the stored result."""
    docs = read(spark, data_dir, USER_DOCS)
    archive = _stored(spark, data_dir, ARCHIVED_DOCS)
    jobs.upsert_documents(archive, docs)
    return archive.read().select(*docs.columns, "note")


def archive_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and documents that today's run would archive, without modifying data."""
    return archival.find_archival_candidates(read(spark, data_dir, USER_DOCS), RULE)


def archive_policy_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and documents that other registration and idle thresholds would archive."""
    rules = [
        ArchivalRule(RUN_TIME, registered_days, idle_days)
        for registered_days in (14, 30, 60, 90)
        for idle_days in (7, 14, 30, 60)
    ]
    return archival.compare_rules(read(spark, data_dir, USER_DOCS), rules)


def archive_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents present in both collections and the fields that differ between copies."""
    return archival.find_overlapping_documents(
        read(spark, data_dir, USER_DOCS), read(spark, data_dir, ARCHIVED_DOCS)
    )


def stream_idle_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's last activity from the document stream and flag inactive users."""
    workspace = Workspace(spark)
    tracker = ActivityTracker(spark, workspace.path("activity"))
    tracker.follow(stream_dataset(spark, data_dir, USER_DOCS), workspace.runner())
    return tracker.users(RULE)


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and return each line's status, with typed fields for valid lines."""
    workspace = Workspace(spark)
    collection = workspace.table("documents")
    rejects = workspace.table("rejects")
    jobs.load_export(read(spark, data_dir, DOC_EXPORT_LINES), collection, rejects)
    valid_lines = collection.read().withColumn("status", F.lit("ok"))
    return valid_lines.unionByName(rejects.read(), allowMissingColumns=True).select(
        "line_no", "status", "_id", "user_id", "event_type", "event_time", "user_info.*"
    )


def doc_export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the archive field by field and return the stored result."""
    workspace = Workspace(spark)
    archive = _stored(spark, data_dir, ARCHIVED_DOCS)
    jobs.upsert_export(
        read(spark, data_dir, DOC_EXPORT_LINES), archive, workspace.table("rejects")
    )
    return archive.read().select(
        "_id", "user_id", "event_type", "event_time", "user_info.*", "detail", "note"
    )


def doc_import_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all exported fields into a new schemaless collection and return it flattened."""
    workspace = Workspace(spark)
    collection = workspace.table("collection")
    lines = read(spark, data_dir, DOC_EXPORT_LINES)
    jobs.upsert_variant_export(lines, collection, workspace.table("rejects"))
    return documents.flatten_documents(collection.read())


def doc_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field paths and JSON types observed in the export."""
    return documents.profile_schema(read(spark, data_dir, DOC_EXPORT_LINES))


def document_user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nested email and registration date from each document."""
    return read(spark, data_dir, USER_DOCS).select("_id", "user_info.*")


def established_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents whose registration date is at least 30 days old."""
    return _select_summary_columns(
        archival.filter_established_documents(read(spark, data_dir, USER_DOCS), RULE)
    )


def last_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event time across all their documents."""
    return archival.get_last_event_times(read(spark, data_dir, USER_DOCS))


def doc_ids_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's document ids in pages of 1,000."""
    return archival.paginate_document_ids(read(spark, data_dir, USER_DOCS))


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return established users inactive for at least 14 days, with their last event time."""
    return archival.find_inactive_users(read(spark, data_dir, USER_DOCS), RULE)


def inactive_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of inactive users (not documents) that today's report would show."""
    return inactive_users(spark, data_dir).agg(
        F.lit(RUN_TIME.date().isoformat()).alias("date"),
        F.count("*").alias("archived_users_count"),
    )


def documents_to_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents of inactive users, including recent and undated ones."""
    docs = read(spark, data_dir, USER_DOCS)
    return _select_summary_columns(
        archival.filter_documents_by_users(
            docs, archival.find_inactive_users(docs, RULE)
        )
    )


def documents_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive users' documents by id and return the remaining live collection."""
    live = _stored(spark, data_dir, USER_DOCS)
    jobs.delete_documents(live, documents_to_move(spark, data_dir))
    return _select_summary_columns(live.read())


def written_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write today's JSON report and read it back. The result is empty if no users are inactive."""
    reports = ReportFolder(spark, Workspace(spark).path("reports"))
    jobs.stage_report(
        reports, "preview", RUN_TIME.date(), inactive_users(spark, data_dir).count()
    )
    reports.publish()
    return reports.read(jobs.REPORT_SCHEMA)


def _select_summary_columns(docs: DataFrame) -> DataFrame:
    return docs.select("_id", "user_id", "event_time", "user_info.registration_date")


def _stored(spark: SparkSession, data_dir: str, dataset: Dataset) -> Table:
    collection = jobs.collection_table(spark, Workspace(spark).path(dataset.name))
    return collection.append(read(spark, data_dir, dataset))


def _create_collections(
    spark: SparkSession, data_dir: str
) -> tuple[Table, Table, ReportFolder]:
    reports = ReportFolder(spark, Workspace(spark).path("reports"))
    return (
        _stored(spark, data_dir, USER_DOCS),
        _stored(spark, data_dir, ARCHIVED_DOCS),
        reports,
    )

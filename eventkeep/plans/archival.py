"""Move documents between the live collection and the archive.

A move writes to the target collection before deleting from the source. A failure in between leaves
the document in both collections, so no data is lost, and the next run completes the move.
"""

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeep.operators.archival import (
    ArchivalRule,
    compute_archival_dates,
    filter_documents_by_users,
    find_inactive_users,
    find_documents_to_restore,
    exclude_documents_by_users,
)
from eventkeep.operators.documents import (
    VARIANT_DOCUMENT_SCHEMA,
    get_rejected_lines,
    get_valid_documents,
    parse_variant_documents,
    merge_variant_documents,
    parse_export,
    patch_documents,
)
from eventkeep.operators.joins import lookup, find_unmatched_rows, with_membership_flag
from eventkeep.operators.mutations import upsert
from eventkeep.operators.ordering import number_rows
from eventkeep.schemas import USER_DOCS
from eventkeep.sources.exports import ReportFolder
from eventkeep.sources.scratch import cached, checkpoint
from eventkeep.sources.tables import Step, Table, Transform

REPORT_SCHEMA = "date string, archived_users_count bigint"
# Fields set in the archive. They are preserved when an upserted live document lacks them.
ARCHIVE_FIELDS = ("note",)


def collection_table(spark: SparkSession, path: str) -> Table:
    """Return a collection clustered by user, so moving a user's documents rewrites few files."""
    return Table(spark, path, sort_by=["user_id"], cluster_by=["user_id"])


def archive_inactive_users(
    live: Table, archive: Table, reports: ReportFolder, rule: ArchivalRule
) -> DataFrame:
    """Move all documents of inactive users to the archive, and return the moved documents.

    Writes a daily report with the number of archived users, unless there are none.
    """
    files = live.files()
    docs = live.read(files)
    users = copy_inactive_users(docs, archive, rule)
    _delete_and_report(
        live, files, users, reports, {rule.run_time.date(): users.count()}
    )
    return filter_documents_by_users(docs, users)


def copy_inactive_users(
    docs: DataFrame, archive: Table, rule: ArchivalRule
) -> DataFrame:
    """Upsert inactive users' documents into the archive, and return those users.

    This is the first phase of an archival run.
    """
    users = checkpoint(find_inactive_users(docs, rule))
    upsert_documents(archive, filter_documents_by_users(docs, users))
    return users


def backfill_archival(
    live: Table,
    archive: Table,
    reports: ReportFolder,
    first_rule: ArchivalRule,
    runs: int,
) -> DataFrame:
    """Backfill ``runs`` missed daily runs in a single batch, starting with ``first_rule``.

    The resulting collections and reports are the same as if each run had executed. Returns one row
    per run, with the archived user and document counts and each collection's size after that run.
    """
    files = live.files()
    docs = live.read(files)
    archived_ids = archive.read_or_empty(docs.schema).select("_id")
    users = checkpoint(compute_archival_dates(docs, first_rule, runs))
    to_archive = lookup(docs, users, ["user_id"], "inner")
    run_stats = checkpoint(
        _count_archived_per_run(
            to_archive, archived_ids, first_rule.run_time.date(), runs
        )
    )

    upsert_documents(archive, to_archive.drop("run_date"))
    # There is only one row per run, so the collect and the unpartitioned window below are safe.
    user_counts = dict(run_stats.select("run_date", "archived_users_count").collect())
    _delete_and_report(live, files, users, reports, user_counts)

    running_window = Window.orderBy("run_date")
    return run_stats.select(
        "run_date",
        "archived_users_count",
        "moved_docs",
        (docs.count() - F.sum("moved_docs").over(running_window)).alias("live_docs"),
        (archived_ids.count() + F.sum("new_to_archive").over(running_window)).alias(
            "archive_docs"
        ),
    )


def restore_returning_users(
    live: Table, archive: Table, rule: ArchivalRule
) -> DataFrame:
    """Restore the archived documents of users who are active again.

    Returns the documents, flagged as ``already_live`` where an existing live copy is kept.
    """
    to_restore = checkpoint(
        find_documents_to_restore(live.read(), archive.read(), rule)
    )
    if not to_restore.isEmpty():
        live.append(to_restore.where(~F.col("already_live")).drop("already_live"))
        delete_documents(archive, to_restore)
    return to_restore


def upsert_documents(collection: Table, docs: DataFrame) -> None:
    """Upsert ``docs`` into a collection by ``_id``. If all ids are new, this is a plain append."""
    if collection.exists():
        _rewrite_by_id(
            collection, docs, lambda stored: upsert(stored, docs, "_id", ARCHIVE_FIELDS)
        )
    else:
        collection.append(docs)


def delete_documents(collection: Table, docs: DataFrame) -> None:
    """Delete the documents in a collection that match ``docs`` on ``_id``."""
    _rewrite_by_id(
        collection, docs, lambda stored: stored.join(docs, "_id", "left_anti")
    )


def stage_report(
    reports: ReportFolder, change_id: str, run_date: date, user_count: int
) -> None:
    """Stage the report for an archival run, unless ``user_count`` is zero."""
    if user_count:
        report = {"date": run_date.isoformat(), "archived_users_count": user_count}
        reports.stage(
            change_id, f"archive_report_users_{run_date.isoformat()}.json", report
        )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's text files as ``line_no`` and ``line_text``, numbered across all files."""
    order_by = ["file", "block", "read_order"]
    lines = spark.read.text(path).select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    return number_rows(lines, order_by, "line_no").select("line_no", "line_text")


def load_export(lines: DataFrame, documents: Table, rejects: Table) -> None:
    """Load an export into a table of typed documents, writing invalid lines to ``rejects``."""
    with cached(parse_export(lines)) as parsed:
        documents.replace(get_valid_documents(parsed).drop("present"))
        _store_rejected_lines(parsed, rejects)


def upsert_export(lines: DataFrame, collection: Table, rejects: Table) -> None:
    """Upsert an export into a collection field by field. The operation is idempotent."""
    with cached(parse_export(lines)) as parsed:
        _store_rejected_lines(parsed, rejects)
        docs = get_valid_documents(parsed)
        _rewrite_by_id(collection, docs, lambda stored: patch_documents(stored, docs))


def upsert_variant_export(lines: DataFrame, collection: Table, rejects: Table) -> None:
    """Like ``upsert_export``, but for a variant collection that preserves every document field."""
    with cached(parse_variant_documents(lines)) as parsed:
        _store_rejected_lines(parsed, rejects)
        docs = get_valid_documents(parsed)
        _rewrite_by_id(
            collection,
            docs,
            lambda stored: merge_variant_documents(stored, docs),
            VARIANT_DOCUMENT_SCHEMA,
        )


def _rewrite_by_id(
    collection: Table,
    docs: DataFrame,
    transform: Transform,
    schema: str = USER_DOCS.schema,
) -> None:
    """Apply ``transform`` to the files containing an ``_id`` in ``docs``, or a new collection."""
    if collection.exists():
        files = collection.files_holding(
            lambda stored: stored.join(docs, "_id", "left_semi")
        )
        collection.replace(transform(collection.read(files)), files)
    else:
        collection.append(transform(collection.read_or_empty(schema)))


def _store_rejected_lines(parsed: DataFrame, rejects: Table) -> None:
    """Append rejected lines, skipping those already stored so that replays add no duplicates."""
    invalid = get_rejected_lines(parsed)
    rejects.append(
        find_unmatched_rows(invalid, rejects.read(), invalid.columns)
        if rejects.exists()
        else invalid
    )


def _delete_and_report(
    live: Table,
    files: list[str],
    users: DataFrame,
    reports: ReportFolder,
    counts: dict[date, int],
) -> None:
    """Delete the archived users' documents from the live collection and publish the reports.

    Only the copied ``files`` are affected, because data written since then has not been archived.
    The delete is committed under the reports' change id, so a later run can tell whether the staged
    reports describe a committed change.
    """
    change_id = f"archival-{time.time_ns()}"
    for run_date, count in counts.items():
        stage_report(reports, change_id, run_date, count)
    if any(counts.values()):
        files = live.files_holding(
            lambda docs: filter_documents_by_users(docs, users), among=files
        )
        live.replace(
            exclude_documents_by_users(live.read(files), users), files, Step(change_id)
        )
    reports.publish(lambda staged_id: live.has_taken(Step(staged_id)))


def _count_archived_per_run(
    docs: DataFrame, archived_ids: DataFrame, start_date: date, runs: int
) -> DataFrame:
    counts = (
        with_membership_flag(docs, archived_ids, "in_archive")
        .groupBy("run_date")
        .agg(
            # Wrap in a struct so that a null user_id is counted too.
            F.count_distinct(F.struct("user_id")).alias("archived_users_count"),
            F.count("*").alias("moved_docs"),
            F.count_if(~F.col("in_archive")).alias("new_to_archive"),
        )
    )
    run_date = F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("run_date")
    date_spine = docs.sparkSession.range(runs, numPartitions=1).select(run_date)
    return date_spine.join(counts, "run_date", "left").fillna(0)

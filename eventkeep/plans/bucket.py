"""Bulk uploads, downloads and expiry for a stored, versioned bucket."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.text import file_name, is_safe_relative_path, safe_file_name
from eventkeep.functions.times import truncate_to_day, timestamp_literal
from eventkeep.operators import objects
from eventkeep.operators.joins import broadcast_if_small, lookup, with_membership_flag
from eventkeep.operators.ordering import number_rows
from eventkeep.operators.validation import get_valid_rows, get_rejected_rows
from eventkeep.plans.constraints import get_last_serial, filter_new_rows
from eventkeep.sources.files import list_files, read_files, write_files
from eventkeep.sources.scratch import checkpoint
from eventkeep.sources.tables import Table

_VERSION_COLUMNS = ("write_seq", "object_key", "content", "last_modified")
# Offsetting a wider range of request ids would exhaust the write sequence too quickly.
_MAX_ID_RANGE = 2**40


def bucket_table(spark: SparkSession, path: str) -> Table:
    """Return a bucket table with one row per write.

    It is partitioned by write date so that expiry skips recent partitions, and files are sorted by
    key so that prefix scans read little data.
    """
    sort_columns = ("object_key", *objects.VERSION_ORDER)
    return Table(spark, path, partition_by="write_date", sort_by=sort_columns)


def store_versions(versions: DataFrame, bucket: Table) -> None:
    """Append sequenced, timestamped versions to the bucket, adding their size and digest."""
    if bucket.exists() and "sha256" not in bucket.read().columns:
        raise ValueError(f"{bucket.path} is not a bucket: its versions have no digests")
    bucket.append(
        objects.with_content_metadata(versions).withColumn(
            "write_date", truncate_to_day("last_modified")
        )
    )


def store_puts(
    puts: DataFrame, bucket: Table, rejects: Table, run_time: datetime
) -> None:
    """Store queued puts as new versions keyed by file name, writing invalid puts to ``rejects``.

    Both tables record the ``request_id``, so redelivered requests are skipped.
    """
    validated = objects.validate_puts(puts)
    rejects.append(filter_new_rows(rejects, get_rejected_rows(validated), "request_id"))
    valid_puts = filter_new_rows(bucket, get_valid_rows(validated), "request_id")
    _append_puts(
        bucket, valid_puts.withColumn("last_modified", timestamp_literal(run_time))
    )


def sync_puts(puts: DataFrame, bucket: Table, run_time: datetime) -> DataFrame:
    """Store the latest put for each key unless its content is unchanged, and return the actions."""
    valid_puts = get_valid_rows(objects.validate_puts(puts))
    actions = checkpoint(objects.plan_sync_actions(bucket.read(), valid_puts))
    changed = actions.where(F.col("action") != "unchanged")
    uploads = broadcast_if_small(
        changed.select("request_id", _superseding_time(run_time))
    )
    _append_puts(bucket, valid_puts.join(uploads, "request_id"))
    return actions.drop("compared_time")


def roll_back(
    bucket: Table, restore_point: datetime, run_time: datetime, prefix: str = ""
) -> DataFrame:
    """Restore keys under ``prefix`` to their content at ``restore_point``, and return the actions.

    Restored content is written as new versions in a single commit, so no version is lost and a
    rerun finds every key unchanged.
    """
    actions = checkpoint(
        objects.plan_rollback_actions(bucket.read(), restore_point, prefix)
    )
    restored = _with_write_seq(
        actions.where(F.col("action") == "restored"), "object_key", bucket
    )
    to_copy = restored.select(
        "object_key",
        F.col("wanted_write_seq").alias("write_seq"),
        F.col("write_seq").alias("new_write_seq"),
        _superseding_time(run_time),
    )
    if not to_copy.isEmpty():
        copies = with_contents(to_copy, bucket).withColumn(
            "write_seq", F.col("new_write_seq")
        )
        store_versions(copies.select(*_VERSION_COLUMNS), bucket)
    return actions.drop("compared_time")


def upload_folder(source: str, bucket: Table, run_time: datetime) -> DataFrame:
    """Upload every file under ``source`` in path order, using its file name as the object key.

    Returns each file's ``path``, ``object_key`` and ``write_seq``. Content is written directly to
    the bucket by the task that reads it.
    """
    files = _with_write_seq(list_files(bucket.spark, source), "path", bucket)
    uploads = files.withColumn("object_key", file_name(F.col("path")))
    versions = read_files(uploads, source).withColumn(
        "last_modified", timestamp_literal(run_time)
    )
    store_versions(versions.select(*_VERSION_COLUMNS), bucket)
    return uploads


def with_contents(requests: DataFrame, bucket: Table | DataFrame) -> DataFrame:
    """Add the ``content`` of each requested version, joining on ``object_key`` and ``write_seq``.

    The requested key range is pushed down to the scan. For a stored bucket, only files containing a
    requested version are read, and no content is shuffled unless the request is very large.
    """
    min_key, max_key = requests.agg(F.min("object_key"), F.max("object_key")).first()
    in_range = F.col("object_key").between(min_key, max_key)
    join_keys = ["object_key", "write_seq"]
    requests = broadcast_if_small(requests)
    if isinstance(bucket, Table):
        files = bucket.files_holding(
            lambda df: df.where(in_range).join(requests, join_keys, "left_semi")
        )
        bucket = bucket.read(files)
    return (
        bucket.where(in_range).select(*join_keys, "content").join(requests, join_keys)
    )


def download(bucket: Table | DataFrame, keys: DataFrame, target: str) -> DataFrame:
    """Download the current version of each requested ``object_key`` to a file in ``target``.

    Returns one row per distinct key: whether it was ``found``, and if so the version's
    ``write_seq`` and the file's ``path`` relative to ``target``.
    """
    found = F.isnotnull("write_seq")
    path = F.when(found, safe_file_name(F.col("object_key")))
    results = checkpoint(
        keys.select("object_key")
        .dropna()
        .distinct()
        .join(_read_current_versions(bucket), "object_key", "left")
        .select("object_key", found.alias("found"), "write_seq", path.alias("path"))
    )
    write_files(with_contents(results.where("found"), bucket), target)
    return results


def download_to_paths(
    bucket: Table | DataFrame, requests: DataFrame, target: str
) -> DataFrame:
    """Download the current version of each ``object_key`` to its ``target_path`` under ``target``.

    Returns each request with its ``status``: 'missing' if the key does not exist, 'refused' if the
    path is not a safe relative path or is requested for different keys, and otherwise 'written',
    with the version's ``write_seq``. Existing files are overwritten.
    """
    path = F.col("target_path")
    matched = lookup(
        requests, _read_current_versions(bucket).drop("last_modified"), ["object_key"]
    )
    conflict_flags = matched.groupBy(path).agg(
        (F.min("write_seq") < F.max("write_seq")).alias("contested")
    )
    status = (
        F.when(F.isnull("write_seq"), "missing")
        .when(~is_safe_relative_path(path) | F.col("contested"), "refused")
        .otherwise("written")
    )
    results = checkpoint(
        lookup(matched, conflict_flags, ["target_path"]).select(
            *requests.columns,
            status.alias("status"),
            F.when(status == "written", F.col("write_seq")).alias("write_seq"),
        )
    )
    files = (
        results.select("object_key", "write_seq", path.alias("path"))
        .dropna()
        .distinct()
    )
    write_files(with_contents(checkpoint(files), bucket), target)
    return results


def expire_objects(
    bucket: Table,
    run_time: datetime,
    ttl_days: int = objects.TTL_DAYS,
    prefix: str = "",
) -> None:
    """Delete all versions of the keys under ``prefix`` whose latest write has expired."""
    expired = objects.find_expired_keys(bucket.read(), run_time, ttl_days, prefix)
    _delete_versions(bucket, checkpoint(expired), "object_key")


def prune_versions(
    bucket: Table, run_time: datetime, ttl_days: int = objects.TTL_DAYS
) -> None:
    """Delete versions superseded at least ``ttl_days`` days ago. Current versions are always kept.

    A frequently written key never expires, so its versions would otherwise accumulate.
    """
    is_expired = objects.expiry_time("replaced_at", ttl_days) <= timestamp_literal(
        run_time
    )
    expired = (
        objects.build_version_history(bucket.read())
        .where(is_expired)
        .select("write_seq")
    )
    _delete_versions(bucket, checkpoint(expired), "write_seq")


def upload_and_verify(
    source: str, bucket: Table, target: str, run_time: datetime
) -> DataFrame:
    """Upload a directory tree, then list the bucket, check each key exists and download every key.

    Returns one row per uploaded key, with the size and digest of the downloaded file.
    """
    uploads = upload_folder(source, bucket, run_time)
    counts = uploads.groupBy("object_key").agg(F.count("*").alias("uploads"))
    versions = bucket.read()
    listing = objects.list_keys(versions)
    files = read_files(download(bucket, listing, target), target)
    downloaded = objects.with_content_metadata(files).select(
        "object_key", "size_bytes", "sha256"
    )
    report = with_membership_flag(
        counts.join(downloaded, "object_key", "left"), listing, "listed"
    )
    return objects.with_found_flag(report, versions)


def _read_current_versions(bucket: Table | DataFrame) -> DataFrame:
    return objects.get_current_versions(
        bucket.read() if isinstance(bucket, Table) else bucket
    )


def _superseding_time(run_time: datetime) -> Column:
    """Return a timestamp that makes a new version current, even if the old one is future-dated."""
    return F.greatest(timestamp_literal(run_time), "compared_time").alias(
        "last_modified"
    )


def _delete_versions(bucket: Table, to_delete: DataFrame, join_key: str) -> None:
    to_delete = broadcast_if_small(to_delete)
    bucket.rewrite(
        lambda versions: lookup(versions, to_delete, [join_key], "left_anti"),
        affected=lambda versions: lookup(versions, to_delete, [join_key], "left_semi"),
    )


def _append_puts(bucket: Table, puts: DataFrame) -> None:
    """Append puts, offsetting request ids to get ``write_seq`` where possible to avoid a join."""
    min_id, max_id = puts.agg(F.min("request_id"), F.max("request_id")).first()
    if min_id is None or max_id - min_id <= _MAX_ID_RANGE:
        write_seq = (
            F.col("request_id")
            - (min_id or 0)
            + (get_last_serial(bucket, "write_seq") + 1)
        )
        numbered = puts.withColumn("write_seq", write_seq)
    else:
        seq_mapping = _with_write_seq(puts.select("request_id"), "request_id", bucket)
        numbered = puts.join(broadcast_if_small(seq_mapping), "request_id")
    store_versions(numbered.select(*_VERSION_COLUMNS, "request_id"), bucket)


def _with_write_seq(writes: DataFrame, order_by: str, bucket: Table) -> DataFrame:
    return number_rows(
        writes, [order_by], "write_seq", after=get_last_serial(bucket, "write_seq")
    )

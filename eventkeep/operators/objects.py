"""Bulk operations on a versioned bucket, modelled as a table with one row per write.

A key's versions are ordered by ``last_modified``, then ``write_seq``; reads return the latest.
Content is reduced to its size or digest before any shuffle that does not need the bytes.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkeep.functions.numbers import sum_if
from eventkeep.functions.text import file_name
from eventkeep.functions.times import truncate_to_day, timestamp_literal
from eventkeep.operators.joins import lookup, with_membership_flag
from eventkeep.operators.ordering import as_of_join, next_row, row_number, scan_in_order

TTL_DAYS = 3
VERSION_ORDER = ("last_modified", "write_seq")


def with_content_metadata(files: DataFrame) -> DataFrame:
    """Add the ``size_bytes`` and hexadecimal ``sha256`` of ``content``, unless already present.

    A stored bucket has both columns, so only downloads need to read the content.
    """
    metadata = {
        "size_bytes": F.length("content").cast("bigint"),
        "sha256": F.sha2("content", 256),
    }
    return files.withColumns(
        {name: metadata[name] for name in metadata if name not in files.columns}
    )


def expiry_time(last_modified: str = "last_modified", days: int = TTL_DAYS) -> Column:
    """Return a write's expiry time: the next midnight after ``days`` days have elapsed."""
    return F.date_add(truncate_to_day(last_modified), days + 1).cast("timestamp_ntz")


def filter_requests(requests: DataFrame, operation: str) -> DataFrame:
    """Filter queued requests by operation: 'put', 'get', 'head' or 'list'."""
    return requests.where(F.col("operation") == operation)


def validate_puts(puts: DataFrame) -> DataFrame:
    """Set each put's ``object_key`` to its file name, and add a rejection ``reason`` if invalid."""
    reason = (
        F.when(F.isnull("local_path"), "no_path")
        .when(F.col("object_key") == "", "no_file_name")
        .when(F.isnull("content"), "no_content")
    )
    keyed_puts = puts.withColumn("object_key", file_name(F.col("local_path")))
    return keyed_puts.withColumn("reason", reason)


def get_current_versions(objects: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each key's latest version: ``last_modified``, ``write_seq`` and ``extra_columns``."""
    current = F.max(F.struct(*VERSION_ORDER, *extra_columns)).alias("current")
    return objects.groupBy("object_key").agg(current).select("object_key", "current.*")


def catalog_entries(objects: DataFrame) -> DataFrame:
    """Return each key's current version and its totals over all versions, excluding content."""
    version_count = F.lit(1).cast("bigint").alias("versions")
    writes = with_content_metadata(objects).select(
        "object_key", *VERSION_ORDER, "size_bytes", version_count
    )
    return merge_catalog_entries(writes.withColumn("stored_bytes", F.col("size_bytes")))


def merge_catalog_entries(entries: DataFrame) -> DataFrame:
    """Merge catalog entries into one per key. The result is independent of input order."""
    return (
        entries.groupBy("object_key")
        .agg(
            F.max(F.struct(*VERSION_ORDER, "size_bytes")).alias("current"),
            F.sum("versions").alias("versions"),
            F.sum("stored_bytes").alias("stored_bytes"),
        )
        .select("object_key", "current.*", "versions", "stored_bytes")
    )


def build_catalog_listing(entries: DataFrame, days: int = TTL_DAYS) -> DataFrame:
    """Build a listing from merged catalog entries, adding each key's ``expires_at``."""
    return entries.select(
        "object_key",
        "write_seq",
        "last_modified",
        "size_bytes",
        expiry_time(days=days).alias("expires_at"),
        "versions",
        "stored_bytes",
    )


def find_expired_keys(
    objects: DataFrame, now: datetime, days: int = TTL_DAYS, prefix: str = ""
) -> DataFrame:
    """Return the keys under ``prefix`` whose latest version has expired as of ``now``."""
    return (
        objects.where(F.col("object_key").startswith(prefix))
        .groupBy("object_key")
        .agg(F.max("last_modified").alias("last_modified"))
        .where(expiry_time(days=days) <= timestamp_literal(now))
        .select("object_key")
    )


def build_version_history(objects: DataFrame) -> DataFrame:
    """Return every write with its 1-based ``version`` number and the time it was replaced."""
    versions = scan_in_order(
        with_content_metadata(objects).select(
            "object_key", *VERSION_ORDER, "size_bytes"
        ),
        keys=["object_key"],
        order=VERSION_ORDER,
        version=row_number(),
        next=next_row("last_modified"),
    )
    return versions.select(
        "write_seq",
        "object_key",
        "last_modified",
        "version",
        F.isnull("next").alias("is_latest"),
        F.col("next.last_modified").alias("replaced_at"),
        "size_bytes",
    )


def list_keys(objects: DataFrame, prefix: str = "") -> DataFrame:
    """List the distinct keys under ``prefix``. The filter is pushed down to the Parquet scan."""
    return (
        objects.where(F.col("object_key").startswith(prefix))
        .select("object_key")
        .distinct()
    )


def list_keys_by_prefix(objects: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pair each distinct ``prefix`` with every key that starts with it. Null is treated as empty.

    To avoid a cross join of keys and prefixes, each key is truncated to every distinct prefix
    length, and these candidates are semi-joined to the requested prefixes.
    """
    requested_prefixes = prefixes.select(
        F.coalesce("prefix", F.lit("")).alias("prefix")
    ).distinct()
    # The size of this set is bounded by the length of the longest prefix.
    prefix_lengths = requested_prefixes.agg(F.collect_set(F.length("prefix"))).scalar()
    candidates = (
        list_keys(objects)
        .withColumn("lengths", prefix_lengths)
        .select("object_key", F.explode("lengths").alias("length"))
        .where(F.col("length") <= F.length("object_key"))
        .select(F.left("object_key", "length").alias("prefix"), "object_key")
    )
    return lookup(candidates, requested_prefixes, ["prefix"], "left_semi")


def with_found_flag(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Add ``found``: whether the bucket has a version of the request's ``object_key``."""
    return with_membership_flag(requests, list_keys(objects), "found")


def read_as_of(objects: DataFrame, gets: DataFrame, days: int = TTL_DAYS) -> DataFrame:
    """Resolve each get as of its request time to a 'served' or 'expired' version, or 'missing'."""
    writes = with_content_metadata(objects).select(
        "object_key", F.col("last_modified").alias("time"), "write_seq", "size_bytes"
    )
    reads = gets.select("request_id", "object_key", F.col("requested_at").alias("time"))
    status = (
        F.when(F.isnull("seen"), "missing")
        .when(F.col("time") >= expiry_time("seen.time", days), "expired")
        .otherwise("served")
    )
    return as_of_join(reads, writes, key="object_key", time="time", name="seen").select(
        "request_id",
        "object_key",
        status.alias("status"),
        "seen.write_seq",
        "seen.size_bytes",
    )


def plan_sync_actions(objects: DataFrame, puts: DataFrame) -> DataFrame:
    """Classify the latest valid put for each key as 'new', 'changed' or 'unchanged'."""
    latest_puts = (
        with_content_metadata(puts)
        .groupBy("object_key")
        .agg(F.max(F.struct("request_id", "size_bytes", "sha256")).alias("put"))
        .select("object_key", "put.*")
    )
    current_versions = get_current_versions(
        with_content_metadata(objects), "sha256"
    ).withColumnRenamed("sha256", "served")
    action = (
        F.when(F.isnull("write_seq"), "new")
        .when(F.col("sha256") == F.col("served"), "unchanged")
        .otherwise("changed")
    )
    return latest_puts.join(current_versions, "object_key", "left").select(
        "object_key",
        "request_id",
        "size_bytes",
        action.alias("action"),
        F.col("write_seq").alias("compared_write_seq"),
        F.col("last_modified").alias("compared_time"),
    )


def plan_rollback_actions(
    objects: DataFrame, restore_point: datetime, prefix: str = ""
) -> DataFrame:
    """Plan how to restore each key under ``prefix`` to its content as of ``restore_point``.

    The ``action`` is 'newer' if the key did not exist yet, otherwise 'unchanged' or 'restored'.
    """
    version = F.struct(*VERSION_ORDER, "sha256")
    existed_at_restore_point = F.col("last_modified") <= timestamp_literal(
        restore_point
    )
    action = (
        F.when(F.isnull("wanted"), "newer")
        .when(F.col("wanted.sha256") == F.col("current.sha256"), "unchanged")
        .otherwise("restored")
    )
    return (
        with_content_metadata(objects.where(F.col("object_key").startswith(prefix)))
        .groupBy("object_key")
        .agg(
            F.max(version).alias("current"),
            F.max(F.when(existed_at_restore_point, version)).alias("wanted"),
        )
        .select(
            "object_key",
            action.alias("action"),
            F.col("wanted.write_seq").alias("wanted_write_seq"),
            F.col("current.last_modified").alias("compared_time"),
        )
    )


def storage_by_day(objects: DataFrame, days: int = TTL_DAYS) -> DataFrame:
    """Compute written, cumulative and live (current, unexpired) bytes for each day with writes."""
    key_days = (
        with_content_metadata(objects)
        .groupBy("object_key", truncate_to_day("last_modified").alias("written_on"))
        .agg(
            F.count("*").alias("writes"),
            F.sum("size_bytes").alias("bytes_written"),
            F.max_by("size_bytes", F.struct(*VERSION_ORDER)).alias("closing_size"),
        )
    )
    # A day's last version stays current until it expires or the key is written again.
    key_window = Window.partitionBy("object_key").orderBy("written_on")
    last_current_date = F.least(
        F.date_add("written_on", days),
        F.date_sub(F.lead("written_on").over(key_window), 1),
    )
    is_write_day = F.col("write_date") == F.col("written_on")
    daily_totals = (
        key_days.withColumn("last_current", last_current_date)
        .withColumn("write_date", F.explode(F.sequence("written_on", "last_current")))
        .groupBy("write_date")
        .agg(
            sum_if(is_write_day, "writes").alias("writes"),
            sum_if(is_write_day, "bytes_written").alias("bytes_written"),
            F.count("*").alias("live_keys"),
            F.sum("closing_size").alias("live_bytes"),
        )
        .where(F.col("writes") > 0)
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    stored_bytes = (
        F.sum("bytes_written").over(Window.orderBy("write_date")).alias("stored_bytes")
    )
    return daily_totals.select(
        "write_date", "writes", "bytes_written", stored_bytes, "live_keys", "live_bytes"
    )


def duplicate_content(objects: DataFrame) -> DataFrame:
    """Find content duplicated across versions, and the bytes wasted by the extra copies."""
    return (
        with_content_metadata(objects)
        .groupBy("sha256", "size_bytes")
        .agg(
            F.count("*").alias("versions"),
            F.count_distinct("object_key").alias("distinct_keys"),
            F.min("write_seq").alias("first_write_seq"),
        )
        .where(F.col("versions") > 1)
        .withColumn("wasted_bytes", F.col("size_bytes") * (F.col("versions") - 1))
    )

"""Queries on the versioned bucket and its queued requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.operators import objects
from eventkeep.plans import bucket as jobs
from eventkeep.queries.workspace import RUN_TIME, Workspace, read, stream_dataset
from eventkeep.schemas import BUCKET_OBJECTS, OBJECT_REQUESTS
from eventkeep.sources.files import read_files
from eventkeep.sources.tables import Table
from eventkeep.streaming.catalog import ObjectCatalog


def object_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the queued PUT requests and return the object versions they added to the bucket."""
    bucket = _create_bucket(spark, data_dir)
    rejects_table = Workspace(spark).table("rejects")
    jobs.store_puts(
        _read_requests(spark, data_dir, "put"), bucket, rejects_table, RUN_TIME
    )
    new_versions = bucket.read().where(F.isnotnull("request_id"))
    return new_versions.select(
        "request_id", "object_key", "size_bytes", "sha256", *objects.VERSION_ORDER
    )


def object_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload only the queued files that are new or changed and return the sync action per key."""
    bucket = _create_bucket(spark, data_dir)
    return jobs.sync_puts(_read_requests(spark, data_dir, "put"), bucket, RUN_TIME)


def object_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the requested objects, record missing keys and return the downloaded contents."""
    workspace = Workspace(spark)
    download_dir = workspace.path("downloads")
    get_requests = _read_requests(spark, data_dir, "get")
    download_results = jobs.download(
        read(spark, data_dir, BUCKET_OBJECTS), get_requests, download_dir
    )
    workspace.table("missing_keys").append(
        download_results.where(~F.col("found")).select("object_key")
    )
    return read_files(download_results.where("found"), download_dir).select(
        "object_key", "write_seq", "content"
    )


def object_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three-day lifecycle rule to the bucket and return the unexpired keys."""
    bucket = _create_bucket(spark, data_dir)
    jobs.expire_objects(bucket, RUN_TIME)
    return objects.build_catalog_listing(objects.catalog_entries(bucket.read())).drop(
        "stored_bytes"
    )


def object_version_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune versions that have been noncurrent for three days and return the remaining versions."""
    bucket = _create_bucket(spark, data_dir)
    jobs.prune_versions(bucket, RUN_TIME)
    return bucket.read().select(
        "write_seq", "object_key", "last_modified", "size_bytes"
    )


def object_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the bucket back to the start of July 30 and return each key's current version."""
    bucket = _create_bucket(spark, data_dir)
    actions = jobs.roll_back(bucket, datetime(2024, 7, 30), RUN_TIME)
    latest_version = F.max_by(
        F.struct("size_bytes", "sha256"), F.struct(*objects.VERSION_ORDER)
    )
    versions_by_key = bucket.read().groupBy("object_key")
    current_objects = versions_by_key.agg(
        F.count("*").alias("versions"), latest_version.alias("current")
    )
    return actions.join(current_objects, "object_key").select(
        *actions.columns, "versions", "current.*"
    )


def stream_object_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream writes into the catalog and return each key's current version, expiry and totals."""
    workspace = Workspace(spark)
    catalog = ObjectCatalog(spark, workspace.path("catalog"))
    catalog.follow(stream_dataset(spark, data_dir, BUCKET_OBJECTS), workspace.runner())
    return catalog.listing()


def object_list_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys under each requested prefix."""
    prefixes = _read_requests(spark, data_dir, "list").select(
        F.col("object_key").alias("prefix")
    )
    return objects.list_keys_by_prefix(read(spark, data_dir, BUCKET_OBJECTS), prefixes)


def object_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the key in each queued HEAD request exists."""
    head_requests = _read_requests(spark, data_dir, "head").select(
        "request_id", "object_key"
    )
    return objects.with_found_flag(head_requests, read(spark, data_dir, BUCKET_OBJECTS))


def object_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's numbered version history with the latest version flagged."""
    return objects.build_version_history(read(spark, data_dir, BUCKET_OBJECTS))


def object_read_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object version that was current at the time of each GET request."""
    get_requests = _read_requests(spark, data_dir, "get")
    return objects.read_as_of(read(spark, data_dir, BUCKET_OBJECTS), get_requests)


def object_storage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily storage usage: cumulative bytes of all versions and live bytes after expiry."""
    return objects.storage_by_day(read(spark, data_dir, BUCKET_OBJECTS))


def object_duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate content in the bucket and the storage it wastes."""
    return objects.duplicate_content(read(spark, data_dir, BUCKET_OBJECTS))


def put_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object key for each queued PUT request: the basename of its local path."""
    put_requests = objects.validate_puts(_read_requests(spark, data_dir, "put"))
    return put_requests.select("request_id", "local_path", "object_key")


def _read_requests(spark: SparkSession, data_dir: str, operation: str) -> DataFrame:
    return objects.filter_requests(read(spark, data_dir, OBJECT_REQUESTS), operation)


def _create_bucket(spark: SparkSession, data_dir: str) -> Table:
    bucket = jobs.bucket_table(spark, Workspace(spark).path("bucket"))
    jobs.store_versions(read(spark, data_dir, BUCKET_OBJECTS), bucket)
    return bucket

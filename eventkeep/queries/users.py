"""Queries on the users table: inserts, updates, replication, and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from eventkeep.operators import identity
from eventkeep.operators.audit import AUDITED_FIELDS
from eventkeep.operators.mutations import with_default_time
from eventkeep.operators.users import is_omitted, find_primary_key_conflicts
from eventkeep.plans.constraints import append_with_serial_ids
from eventkeep.plans.users import insert_users, update_users
from eventkeep.queries.workspace import RUN_TIME, Workspace, read, stream_dataset
from eventkeep.schemas import APP_USERS, USER_INSERTS, USER_UPDATES, USERS_AUDIT
from eventkeep.streaming.users import UserReplica


def user_bulk_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the pending batch and return the users table, with ``insert_seq`` set on new rows."""
    workspace = Workspace(spark)
    users_table = workspace.table("users").append(read(spark, data_dir, APP_USERS))
    inserts = read(spark, data_dir, USER_INSERTS)
    insert_users(
        inserts, users_table, workspace.table("rejects"), RUN_TIME, USER_INSERTS.name
    )
    return users_table.read()


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate ids in the pending batch that would violate the primary key."""
    return find_primary_key_conflicts(
        read(spark, data_dir, APP_USERS), read(spark, data_dir, USER_INSERTS)
    )


def users_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed, including id changes, into the users table and return the result."""
    users_table = (
        Workspace(spark).table("users").append(read(spark, data_dir, APP_USERS))
    )
    update_users(read(spark, data_dir, USER_UPDATES), users_table)
    return users_table.read().select("id", *AUDITED_FIELDS, "last_update_seq")


def stream_users_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users replica after streaming all updates, with vacated ids marked as absent."""
    workspace = Workspace(spark)
    replica = UserReplica(spark, workspace.path("replica"))
    replica.seed(read(spark, data_dir, APP_USERS))
    replica.follow(stream_dataset(spark, data_dir, USER_UPDATES), workspace.runner())
    return replica.read()


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a current or past email address."""
    addresses = identity.get_email_addresses(
        read(spark, data_dir, APP_USERS), read(spark, data_dir, USERS_AUDIT)
    )
    return identity.find_linked_accounts(addresses)


def user_id_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user id change with the final id it resolves to."""
    return identity.resolve_id_lineage(read(spark, data_dir, USER_UPDATES))


def import_with_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the whole batch with new serial ids, ignoring supplied ids; return the users table."""
    users_table = (
        Workspace(spark).table("users").append(read(spark, data_dir, APP_USERS))
    )
    inserts = read(spark, data_dir, USER_INSERTS).select("insert_seq", *AUDITED_FIELDS)
    append_with_serial_ids(users_table, inserts, ["insert_seq"])
    return users_table.read().select("id", *AUDITED_FIELDS, "insert_seq")


def insert_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insert's ``updated_at``, defaulting to the run time if the column is omitted."""
    inserts = read(spark, data_dir, USER_INSERTS)
    with_defaults = with_default_time(
        inserts, "updated_at", RUN_TIME, is_omitted("updated_at")
    )
    return with_defaults.select("insert_seq", "updated_at")

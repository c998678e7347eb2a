"""Reconstruct point-in-time user state and version history from the audit log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.text import is_distinct_from
from eventkeep.functions.times import truncate_to_day, timestamp_literal
from eventkeep.operators.audit import AUDITED_FIELDS
from eventkeep.operators.joins import lookup, with_membership_flag
from eventkeep.operators.ordering import (
    as_of_join,
    latest_value,
    next_row,
    scan_in_order,
)

LOG_ORDER = ("changed_at", "id")


def filter_valid_changes(
    log: DataFrame, fields: Sequence[str] = AUDITED_FIELDS
) -> DataFrame:
    """Keep changes to ``fields`` with a user id and timestamp, which manual entries may lack."""
    return log.where(
        F.isnotnull("user_id")
        & F.isnotnull("changed_at")
        & F.col("field_changed").isin(*fields)
    )


def users_as_of(users: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Return current users with their values at ``as_of`` by rolling back all later changes."""
    later_changes = filter_valid_changes(log).where(
        F.col("changed_at") > timestamp_literal(as_of)
    )
    prior_values = _get_first_old_values(later_changes).withColumnRenamed(
        "user_id", "id"
    )
    return users.join(prior_values, "id", "left").select(
        "id",
        *(_logged_or_current(field, f"first_{field}") for field in AUDITED_FIELDS),
        F.zeroifnull("changes").alias("changes_undone"),
    )


def build_user_versions(users: DataFrame, log: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one full row per user and change time, valid until the next."""
    changes = filter_valid_changes(log)
    change_sets = changes.groupBy(
        "user_id", F.col("changed_at").alias("valid_from")
    ).agg(
        *(
            F.max_by(
                _wrap_in_struct("new_value"), F.when(_is_change_to(field), F.col("id"))
            ).alias(f"set_{field}")
            for field in AUDITED_FIELDS
        )
    )
    versions = scan_in_order(
        change_sets,
        keys=["user_id"],
        order=["valid_from"],
        next=next_row("valid_from"),
        **{f"latest_{field}": latest_value(f"set_{field}") for field in AUDITED_FIELDS},
    )
    initial_values = (
        _get_first_old_values(changes)
        .join(users.withColumnRenamed("id", "user_id"), "user_id", "left")
        .select(
            "user_id", *(_logged_or_current(f, f"first_{f}") for f in AUDITED_FIELDS)
        )
    )
    return lookup(versions, initial_values, ["user_id"]).select(
        "user_id",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        *(_logged_or_current(field, f"latest_{field}") for field in AUDITED_FIELDS),
    )


def build_role_timeline(
    users: DataFrame, log: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build each user's role history from the audit log and the updates not yet logged.

    The sort key is (``since``, ``from_feed``, ``seq``). A user's initial role has a null ``since``;
    it is the old value of their first change, or their current role if they have no changes.
    """
    logged = filter_valid_changes(log, ["role"]).select(
        "user_id",
        F.col("changed_at").alias("since"),
        F.lit(False).alias("from_feed"),
        F.col("id").alias("seq"),
        F.col("new_value").alias("role"),
        "old_value",
    )
    unlogged = updates.where(
        is_distinct_from(F.col("old_row.role"), F.col("new_row.role"))
    ).select(
        "old_id",
        "changed_at",
        F.lit(True),
        "update_seq",
        "new_row.role",
        "old_row.role",
    )
    changes = logged.union(unlogged.distinct())
    initial_roles = (
        changes.groupBy("user_id")
        .agg(
            F.min_by(
                _wrap_in_struct("old_value"), F.struct("since", "from_feed", "seq")
            ).alias("first")
        )
        .join(users.select(F.col("id").alias("user_id"), "role"), "user_id", "full")
        .select("user_id", _logged_or_current("role", "first"))
    )
    return changes.drop("old_value").unionByName(
        initial_roles, allowMissingColumns=True
    )


def metrics_by_role(events: DataFrame, timeline: DataFrame) -> DataFrame:
    """Aggregate daily users, actions and spend by each user's role at event time."""
    change_days = timeline.where(F.isnotnull("since")).select(
        "user_id", truncate_to_day("since").alias("event_date")
    )
    dated_events = events.withColumn("event_date", truncate_to_day("event_time"))
    # On a day without a role change, a user's events all share a role and need only one lookup.
    lookup_time = F.when(F.col("role_changes"), F.col("event_time")).otherwise(
        F.col("event_date").cast("timestamp_ntz")
    )
    activity = (
        with_membership_flag(dated_events, change_days.distinct(), "role_changes")
        .groupBy("user_id", lookup_time.alias("since"))
        .agg(F.count("*").alias("actions"), F.sum("points_spent").alias("spent"))
    )
    return (
        as_of_join(activity, timeline, key="user_id", time="since", name="held")
        .groupBy(
            truncate_to_day("since").alias("event_date"),
            F.col("held.role").alias("role"),
        )
        .agg(
            F.count_distinct("user_id").alias("unique_users"),
            F.sum("actions").alias("total_actions"),
            F.sum("spent").alias("total_spent"),
        )
    )


def _get_first_old_values(changes: DataFrame) -> DataFrame:
    """Return each user's change count and earliest old value per field, wrapped in a struct."""
    sort_key = F.struct(*LOG_ORDER)
    return changes.groupBy("user_id").agg(
        F.count("*").alias("changes"),
        *(
            F.min_by(
                _wrap_in_struct("old_value"), F.when(_is_change_to(field), sort_key)
            ).alias(f"first_{field}")
            for field in AUDITED_FIELDS
        ),
    )


def _is_change_to(field: str) -> Column:
    return F.col("field_changed") == field


def _wrap_in_struct(column: str) -> Column:
    """Wrap a value in a struct to distinguish a logged null from a missing log entry."""
    return F.struct(F.col(column).alias("value"))


def _logged_or_current(field: str, struct_column: str) -> Column:
    return (
        F.when(F.isnull(struct_column), F.col(field))
        .otherwise(F.col(f"{struct_column}.value"))
        .alias(field)
    )

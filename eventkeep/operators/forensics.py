"""Audit log analysis: completeness, reverted changes, role transitions and actor activity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.text import is_distinct_from
from eventkeep.functions.times import truncate_to_day, epoch_seconds
from eventkeep.operators.audit import AUDITED_FIELDS
from eventkeep.operators.history import LOG_ORDER, filter_valid_changes
from eventkeep.operators.joins import lookup
from eventkeep.operators.ordering import next_row, previous_row, scan_in_order

_CHAIN_KEYS = ("user_id", "field_changed")


def find_broken_chains(users: DataFrame, log: DataFrame) -> DataFrame:
    """Find audit rows whose new value differs from the next one observed (an unlogged change).

    ``problem`` is 'gap' if the field's next row has a different old value. For a field's last row,
    it is 'drift' if the users table has a different value, and 'no_user' if the user is missing.
    """
    is_last = F.isnull("next")
    candidates = scan_in_order(
        filter_valid_changes(log).drop("changed_by"),
        _CHAIN_KEYS,
        LOG_ORDER,
        next=next_row("id", "old_value"),
    ).where(is_last | is_distinct_from(F.col("new_value"), F.col("next.old_value")))
    current_values = users.select(
        F.col("id").alias("user_id"), *AUDITED_FIELDS
    ).unpivot("user_id", list(AUDITED_FIELDS), "field_changed", "current_value")

    found_value = F.when(is_last, F.col("current_value")).otherwise(
        F.col("next.old_value")
    )
    problem = (
        F.when(~is_last, "gap")
        .when(F.isnull("has_user"), "no_user")
        .when(is_distinct_from(F.col("new_value"), found_value), "drift")
    )
    return (
        lookup(
            candidates, current_values.withColumn("has_user", F.lit(True)), _CHAIN_KEYS
        )
        .select(
            "id",
            *_CHAIN_KEYS,
            problem.alias("problem"),
            "new_value",
            found_value.alias("found_value"),
            F.col("next.id").alias("next_id"),
        )
        .where(F.isnotnull("problem"))
    )


def find_reverted_changes(
    log: DataFrame, max_delay: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find changes reverted by the next change to the same field within ``max_delay``."""
    changes_with_next = scan_in_order(
        filter_valid_changes(log),
        _CHAIN_KEYS,
        LOG_ORDER,
        next=next_row("id", "changed_at", "changed_by", "new_value"),
    )
    return changes_with_next.where(
        is_distinct_from(F.col("old_value"), F.col("new_value"))
        & F.col("old_value").eqNullSafe(F.col("next.new_value"))
        & (F.col("next.changed_at") - F.col("changed_at") <= F.lit(max_delay))
    ).select(
        "id",
        *_CHAIN_KEYS,
        F.col("new_value").alias("temporary_value"),
        "changed_at",
        "changed_by",
        F.col("next.id").alias("revert_id"),
        F.col("next.changed_at").alias("reverted_at"),
        F.col("next.changed_by").alias("reverted_by"),
    )


def summarise_role_transitions(log: DataFrame) -> DataFrame:
    """Count transitions between each pair of roles, with the average time in the previous role."""
    changes = filter_valid_changes(log, ["role"]).select(
        "user_id",
        *LOG_ORDER,
        F.col("old_value").alias("from_role"),
        F.col("new_value").alias("to_role"),
    )
    duration = epoch_seconds(F.col("changed_at")) - epoch_seconds(
        F.col("previous.changed_at")
    )
    return (
        scan_in_order(
            changes, ["user_id"], LOG_ORDER, previous=previous_row("changed_at")
        )
        .groupBy("from_role", "to_role")
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("user_id").alias("users_changed"),
            F.try_divide(F.sum(duration).cast("double"), F.count(duration)).alias(
                "avg_held_seconds"
            ),
        )
    )


def summarise_actor_activity(log: DataFrame) -> DataFrame:
    """Summarise the changes made by each actor per day.

    ``largest_burst`` is the maximum number of rows with the same timestamp. A high value indicates
    a bulk update.
    """
    keys = ("change_date", "changed_by")
    count_columns = ["changes", *(f"{field}_changes" for field in AUDITED_FIELDS)]
    # Grouping sets produce both the per-timestamp counts and the distinct users in a single scan.
    grouped = (
        log.withColumn("change_date", truncate_to_day("changed_at"))
        .groupingSets(
            [[*keys, "changed_at"], [*keys, "user_id"]], *keys, "changed_at", "user_id"
        )
        .agg(
            (F.grouping("user_id") == 1).alias("is_moment"),
            F.count("*").alias("changes"),
            *(
                F.count_if(F.col("field_changed") == field).alias(f"{field}_changes")
                for field in AUDITED_FIELDS
            ),
        )
    )
    total_changes, *field_totals = (
        F.sum(F.when(F.col("is_moment"), F.col(column))).alias(column)
        for column in count_columns
    )
    return grouped.groupBy(*keys).agg(
        total_changes,
        F.count("user_id").alias("users_changed"),
        *field_totals,
        F.max(F.when(F.col("is_moment"), F.col("changes"))).alias("largest_burst"),
    )

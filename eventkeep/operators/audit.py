"""Convert user updates into audit rows, one per changed field."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.text import is_distinct_from
from eventkeep.functions.times import start_of_day, timestamp_literal

AUDITED_FIELDS = ("name", "email", "role")
AUDIT_COLUMNS = (
    "id",
    "user_id",
    "changed_at",
    "changed_by",
    "field_changed",
    "old_value",
    "new_value",
)


def fill_audit_defaults(
    updates: DataFrame, now: datetime, actor: str | None = None
) -> DataFrame:
    """Fill missing ``changed_at`` and ``changed_by`` values with ``now`` and ``actor``.

    Nulls are treated as missing, because a file without the column is read as nulls. The actor
    defaults to the account that runs the job.
    """
    actor_col = F.lit(actor) if actor else F.current_user()
    defaults = {"changed_at": timestamp_literal(now), "changed_by": actor_col}
    filled = {
        name: F.coalesce(name, defaults[name])
        for name in updates.columns
        if name in defaults
    }
    return updates.withColumns(defaults | filled)


def extract_field_changes(
    updates: DataFrame, fields: Sequence[str] = AUDITED_FIELDS
) -> DataFrame:
    """Convert an update feed into audit rows without ids, deduplicating redelivered updates.

    Each change is recorded under the user's pre-update id and keeps its ``update_seq``.
    """
    return (
        updates.select(
            "update_seq",
            F.col("old_id").alias("user_id"),
            "changed_at",
            "changed_by",
            _explode_field_pairs(fields),
        )
        .where(is_distinct_from(F.col("old_value"), F.col("new_value")))
        .distinct()
    )


def diff_snapshots(
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    fields: Sequence[str] = AUDITED_FIELDS,
) -> DataFrame:
    """Return the field changes between two user snapshots, for a table without a change feed.

    An added or removed user produces a row for every field. Changes reverted between the snapshots
    are not detected.
    """
    before = old_snapshot.select("id", F.struct(*fields).alias("old_row"))
    after = new_snapshot.select("id", F.struct(*fields).alias("new_row"))
    kind = F.when(F.isnull("old_row"), "added").when(F.isnull("new_row"), "removed")
    is_changed = is_distinct_from(F.col("old_value"), F.col("new_value"))
    return (
        before.join(after, "id", "full")
        .select(
            "id",
            kind.otherwise("updated").alias("change_kind"),
            _explode_field_pairs(fields),
        )
        .where((F.col("change_kind") != "updated") | is_changed)
        .select(
            F.col("id").alias("user_id"),
            "field_changed",
            "change_kind",
            "old_value",
            "new_value",
        )
    )


def filter_changes_by_date(
    log: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the audit rows dated from ``start_date`` to ``end_date``, both inclusive."""
    changed_at = F.col("changed_at")
    end_exclusive = start_of_day(end_date + timedelta(days=1))
    return log.where(
        (changed_at >= start_of_day(start_date)) & (changed_at < end_exclusive)
    )


def _explode_field_pairs(fields: Sequence[str]) -> Column:
    """Explode ``old_row`` and ``new_row`` into one row per field with its old and new values."""
    pairs = [
        F.struct(
            F.lit(field).alias("field_changed"),
            F.col("old_row")[field].cast("string").alias("old_value"),
            F.col("new_row")[field].cast("string").alias("new_value"),
        )
        for field in fields
    ]
    return F.inline(F.array(*pairs))

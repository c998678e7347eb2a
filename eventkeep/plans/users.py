"""Insert and update jobs for the stored users table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.operators.audit import fill_audit_defaults
from eventkeep.operators.mutations import get_max_id, with_default_time
from eventkeep.operators.ordering import number_rows
from eventkeep.operators.users import (
    apply_updates,
    validate_inserts,
    is_omitted,
    updates_to_states,
    with_old_rows,
)
from eventkeep.operators.validation import get_valid_rows, get_rejected_rows
from eventkeep.plans.audit import export_previous_day, log_updates
from eventkeep.schemas import APP_USERS
from eventkeep.sources.scratch import checkpoint
from eventkeep.sources.tables import Table, Transform, build_idempotent_step


def insert_users(
    inserts: DataFrame,
    users: Table,
    rejects: Table,
    run_time: datetime,
    batch_name: str,
) -> None:
    """Insert a batch of users, writing primary key violations to ``rejects`` with their reason.

    An omitted id defaults to the next serial id, and an omitted ``updated_at`` to ``run_time``.
    ``batch_name`` is the idempotency key, since rows without ids cannot be deduplicated otherwise.
    Reusing a batch name for different rows raises an error.
    """
    step = build_idempotent_step(inserts, batch_name)
    if users.has_taken(step):
        return
    stored = users.read_or_empty(APP_USERS.schema)
    validated = checkpoint(validate_inserts(stored, inserts))
    rejects.append(get_rejected_rows(validated), step)

    rows = with_default_time(
        get_valid_rows(validated), "updated_at", run_time, is_omitted("updated_at")
    )
    rows_with_id = rows.where(~is_omitted("id"))
    max_id = get_max_id(stored.select("id").union(rows_with_id.select("id")), "id")
    numbered = number_rows(
        rows.where(is_omitted("id")), ["insert_seq"], "id", after=max_id
    )
    users.append(rows_with_id.unionByName(numbered).drop("omitted"), step)


def update_users(updates: DataFrame, users: Table) -> None:
    """Merge an update feed into the table. Updates that were already applied have no effect.

    Tombstones for vacated ids are stored in a separate table, so that a late-arriving update
    cannot recreate them. Only files containing an updated id are rewritten.
    """
    tombstones = Table(users.spark, f"{users.path}/given_up_ids")
    tombstones.append(updates_to_states(updates).where(~F.col("present")))
    files = users.files_holding(_affected_users_filter(updates))
    users.replace(apply_updates(users.read(files), updates, tombstones.read()), files)


def update_users_audited(
    updates: DataFrame,
    users: Table,
    log: Table,
    folder: str,
    run_time: datetime,
    actor: str | None,
) -> str:
    """Apply a feed that contains only new values, log its changes, and export the day's log.

    The log is written first, while the users table still has the old values, and skips updates that
    are already logged. A rerun after a failure therefore logs each change exactly once. Returns the
    export name.
    """
    changes = with_old_rows(
        users.read().transform(_affected_users_filter(updates)), updates
    )
    log_updates(fill_audit_defaults(changes, run_time, actor), log)
    update_users(updates, users)
    return export_previous_day(log.read(), folder, run_time + timedelta(days=1))


def _affected_users_filter(updates: DataFrame) -> Transform:
    ids = updates.select(F.explode(F.array("old_id", "new_id")).alias("id")).distinct()
    return lambda users: users.join(ids, "id", "left_semi")

"""Primary key validation for inserts and update merging for the users table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.operators.audit import AUDITED_FIELDS
from eventkeep.operators.graph import resolve_roots
from eventkeep.operators.joins import lookup
from eventkeep.operators.mutations import find_key_violations
from eventkeep.operators.ordering import as_of_join


def is_omitted(column: str) -> Column:
    """Return whether an insert omits ``column``, regardless of the column's value."""
    return F.coalesce(F.array_contains("omitted", column), F.lit(False))


def find_primary_key_conflicts(users: DataFrame, inserts: DataFrame) -> DataFrame:
    """Return the ids that would be null or duplicated after inserting all explicit ids."""
    incoming_ids = inserts.where(~is_omitted("id")).select("id", "insert_seq")
    return find_key_violations(
        incoming_ids.unionByName(users.select("id"), allowMissingColumns=True),
        "id",
        F.count_if(F.isnull("insert_seq")).alias("stored_rows"),
        F.count("insert_seq").alias("incoming_rows"),
        F.min("insert_seq").alias("first_insert_seq"),
    )


def validate_inserts(users: DataFrame, inserts: DataFrame) -> DataFrame:
    """Add a ``reason`` to each insert that violates the primary key.

    If several inserts share a new id, the first one is accepted.
    """
    reason = (
        F.when(is_omitted("id"), None)
        .when(F.isnull("id"), "null_id")
        .when(F.col("stored_rows") > 0, "id_taken")
        .when(F.col("insert_seq") > F.col("first_insert_seq"), "id_repeated")
    )
    joined = lookup(inserts, find_primary_key_conflicts(users, inserts), ["id"])
    return joined.select(*inserts.columns, reason.alias("reason"))


def users_to_states(users: DataFrame) -> DataFrame:
    """Convert users to state rows: ``id``, ``present``, audited fields and ``last_update_seq``."""
    seq = (
        F.col("last_update_seq") if "last_update_seq" in users.columns else F.lit(None)
    )
    return users.select(
        "id",
        F.lit(True).alias("present"),
        *AUDITED_FIELDS,
        seq.cast("bigint").alias("last_update_seq"),
    )


def updates_to_states(updates: DataFrame) -> DataFrame:
    """Convert updates to state rows: the new row, plus a tombstone for the old id if it changed."""
    present = F.col("id") == F.col("new_id")
    exploded = updates.withColumn(
        "id", F.explode(F.array_distinct(F.array("old_id", "new_id")))
    )
    return exploded.select(
        "id",
        present.alias("present"),
        *(
            F.when(present, F.col("new_row")[field]).alias(field)
            for field in AUDITED_FIELDS
        ),
        F.col("update_seq").alias("last_update_seq"),
    )


def newest_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each id, regardless of arrival order or duplicates."""
    # Structs compare field by field, and a never-updated user's null sequence number sorts first.
    latest = F.max(F.struct("last_update_seq", "present", *AUDITED_FIELDS)).alias(
        "newest"
    )
    return (
        states.groupBy("id")
        .agg(latest)
        .select("id", "newest.*")
        .select(*states.columns)
    )


def apply_updates(
    users: DataFrame, updates: DataFrame, tombstones: DataFrame | None = None
) -> DataFrame:
    """Apply updates to users in ``update_seq`` order, re-keying each updated row to ``new_id``.

    Only the latest update for each id matters, so no sequential processing is needed. Columns
    missing from the updates, such as ``updated_at``, are preserved across id changes.
    ``tombstones`` marks the ids vacated by earlier feeds, which ``users`` does not record.
    """
    states = users_to_states(users).union(updates_to_states(updates))
    if tombstones is not None:
        states = states.unionByName(tombstones)
    updated = newest_states(states).where("present").drop("present")
    passthrough_columns = [
        column for column in users.columns if column not in updated.columns
    ]
    if not passthrough_columns:
        return updated
    passthrough_values = users.select(F.col("id").alias("origin"), *passthrough_columns)
    with_lineage = updated.join(_resolve_original_ids(users, updates), "id", "left")
    original_id = F.when(F.col("renumbered"), F.col("origin")).otherwise(F.col("id"))
    joined = lookup(
        with_lineage.withColumn("origin", original_id), passthrough_values, ["origin"]
    )
    return joined.select(*updated.columns, *passthrough_columns)


def with_old_rows(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Add each update's before image as ``old_row``, dropping updates that match no row.

    The before image is the state of ``old_id`` after the latest preceding update, or else the
    stored user. A stored user that already reflects the update is not used, so replaying a feed
    produces no additional changes.
    """
    states = users_to_states(users).union(updates_to_states(updates))
    previous_seq = F.col("update_seq") - 1
    keyed_updates = updates.withColumns(
        {"id": F.col("old_id"), "last_update_seq": previous_seq}
    )
    joined = as_of_join(
        keyed_updates, states, key="id", time="last_update_seq", name="before"
    )
    old_row = F.struct(
        *(F.col("before")[field].alias(field) for field in AUDITED_FIELDS)
    )
    return joined.where("before.present").select(
        *updates.columns, old_row.alias("old_row")
    )


def _resolve_original_ids(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Map each ``id`` involved in an id change to its final row's original stored id, or null."""
    id_changes = updates.where(F.col("old_id") != F.col("new_id"))
    id_changes = id_changes.select("update_seq", "old_id", "new_id").distinct()
    # Build each id's history. An entry is a re-keyed row, a tombstone or the stored row.
    change_events = id_changes.withColumn(
        "id", F.explode(F.array("old_id", "new_id"))
    ).select(
        "id",
        F.col("update_seq").alias("time"),
        F.lit(False).alias("stored"),
        F.when(F.col("id") == F.col("new_id"), F.col("update_seq")).alias("move"),
    )
    stored = users_to_states(users).join(change_events, "id", "left_semi")
    history = change_events.union(
        stored.select("id", "last_update_seq", F.lit(True), F.lit(None))
    )

    old_ids = id_changes.select(
        F.col("old_id").alias("id"),
        (F.col("update_seq") - 1).alias("time"),
        "update_seq",
    )
    sources = as_of_join(old_ids, history, key="id", time="time", name="row")
    edges = sources.select(
        F.col("update_seq").alias("node"), F.col("row.move").alias("target")
    )
    root_changes = resolve_roots(edges.dropna()).toDF("move", "first_move", "hops")
    root_ids = (
        sources.where("row.stored")
        .select("update_seq", "id")
        .toDF("first_move", "first_id")
    )
    latest = F.max(F.struct("time", "stored", "move")).alias("last")
    return (
        history.groupBy("id")
        .agg(latest)
        .select("id", "last.*")
        .transform(lookup, root_changes, ["move"])
        .withColumn("first_move", F.coalesce("first_move", "move"))
        .transform(lookup, root_ids, ["first_move"])
        .select(
            "id",
            F.lit(True).alias("renumbered"),
            F.when(F.col("stored"), F.col("id"))
            .otherwise(F.col("first_id"))
            .alias("origin"),
        )
    )

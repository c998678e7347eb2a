"""Identity resolution: link accounts by shared email address and trace user id changes."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.text import ascii_lower
from eventkeep.operators.graph import connected_components, resolve_roots
from eventkeep.operators.joins import lookup
from eventkeep.operators.ordering import as_of_join
from eventkeep.sources.scratch import checkpoint

# Placeholders for a missing email address, which must not link accounts.
PLACEHOLDER_ADDRESSES = ("nobody@example.invalid",)


def get_email_addresses(
    users: DataFrame,
    log: DataFrame,
    placeholders: Collection[str] = PLACEHOLDER_ADDRESSES,
) -> DataFrame:
    """Return every current or historical normalised ``address`` for each ``user_id``."""
    logged = log.where(
        (F.col("field_changed") == "email") & F.isnotnull("user_id")
    ).select("user_id", F.explode(F.array("old_value", "new_value")).alias("email"))
    address = F.col("address")
    return (
        logged.union(users.select("id", "email"))
        .where(F.col("email").contains("@"))
        .select("user_id", ascii_lower(F.trim("email")).alias("address"))
        .where(~address.isin(*placeholders))
        .distinct()
    )


def find_linked_accounts(addresses: DataFrame) -> DataFrame:
    """Group users who are linked by shared addresses, directly or transitively.

    Each user is linked only to the smallest user id with the same address, so a widely shared
    address produces one edge per user instead of one per pair. Unlinked users are omitted.
    """
    shared = (
        addresses.groupBy("address")
        .agg(F.min("user_id").alias("a"), F.count("*").alias("users"))
        .where(F.col("users") > 1)
    )
    edges = lookup(addresses, shared, ["address"], "inner").withColumnRenamed(
        "user_id", "b"
    )
    members = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup(members, group_sizes, ["group_id"], "inner")


def resolve_id_lineage(updates: DataFrame) -> DataFrame:
    """Resolve each id change to the user's ``final_id`` and the number of ``hops`` to reach it.

    A change's successor is the next change whose old id matches its new id. Ids can be reused, so
    the graph's nodes are id changes rather than ids.
    """
    id_changes = checkpoint(
        updates.where(F.col("old_id") != F.col("new_id"))
        .select("update_seq", "old_id", "new_id")
        .distinct()
    )
    # Negate the sequence so the backward as-of join finds the next change instead of the previous.
    negated_seq = -F.col("update_seq")
    assigned_ids = id_changes.select(
        F.col("new_id").alias("id"), (negated_seq - 1).alias("time"), "update_seq"
    )
    released_ids = id_changes.select(
        F.col("old_id").alias("id"), negated_seq.alias("time"), "update_seq"
    )
    edges = (
        as_of_join(assigned_ids, released_ids, key="id", time="time", name="successor")
        .select(
            F.col("update_seq").alias("node"),
            F.col("successor.update_seq").alias("target"),
        )
        .where(F.isnotnull("target"))
    )
    roots = resolve_roots(edges).toDF("update_seq", "last_seq", "further_hops")
    final_ids = id_changes.select(
        F.col("update_seq").alias("last_seq"), F.col("new_id").alias("final_id")
    )
    return (
        id_changes.join(roots, "update_seq", "left")
        .withColumn("last_seq", F.coalesce("last_seq", "update_seq"))
        .transform(lookup, final_ids, ["last_seq"])
        .select(
            *id_changes.columns,
            "final_id",
            (F.zeroifnull("further_hops") + 1).alias("hops")
        )
    )

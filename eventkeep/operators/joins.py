"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of narrow rows or array elements to broadcast (tens of megabytes).
BROADCAST_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, row_weight: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a stored table if its count is within ``BROADCAST_LIMIT``.

    The hint avoids shuffling the wide side of the join, which adaptive query execution would
    already have started. Larger tables fall back to a shuffle join. For rows that contain arrays,
    ``row_weight`` gives the number of entries each row counts towards the limit.
    """
    size = (
        df.count() if row_weight is None else df.agg(F.sum(row_weight)).first()[0] or 0
    )
    return F.broadcast(df) if size <= BROADCAST_LIMIT else df


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``table`` with at most one row per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks, but not in a plain join that directly
    follows an aggregation on the same keys, which is how most lookup tables are built. The
    null-safe condition gives ``table`` its own exchange, so skew handling applies there too.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_membership_flag(rows: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name``, true if the row's key is in the deduplicated ``members``."""
    flagged = lookup(rows, members.withColumn(name, F.lit(True)), members.columns)
    return flagged.withColumn(name, F.col(name).isNotNull())


def find_unmatched_rows(
    rows: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is not in the much larger ``target``, using null-safe equality.

    An anti join can only broadcast its right side. Filtering ``target`` to the matching keys first
    lets Spark scan it without a shuffle whenever ``rows`` is small.
    """
    matched_keys = lookup(target.select(*keys), rows.select(*keys), keys, "left_semi")
    return lookup(rows, matched_keys, keys, "left_anti")

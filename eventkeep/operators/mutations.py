"""Database-style write operations: upserts, column defaults and primary key checks."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.times import timestamp_literal


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    preserve_on_null: Collection[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``target`` on ``key``, which must be unique on both sides.

    Each incoming value fully overwrites the existing one, even with null, except that nulls are
    ignored for columns in ``preserve_on_null``. Columns present only in ``target`` are unchanged.
    Unlike a full outer join, this avoids shuffling ``target`` when ``updates`` is small.
    """
    preserved_columns = [
        name
        for name in target.columns
        if name not in updates.columns or name in preserve_on_null
    ]
    unchanged = target.join(updates, key, "left_anti")
    if preserved_columns:
        existing_values = {name: F.col("_stored")[name] for name in preserved_columns}
        coalesced_values = {
            name: F.coalesce(name, existing_values[name])
            for name in preserved_columns
            if name in updates.columns
        }
        joined = updates.join(
            target.select(key, F.struct(*preserved_columns).alias("_stored")),
            key,
            "left",
        )
        updates = joined.withColumns(existing_values | coalesced_values).drop("_stored")
    return unchanged.unionByName(updates, allowMissingColumns=True)


def with_default_time(
    df: DataFrame, column: str, now: datetime, is_omitted: Column | None = None
) -> DataFrame:
    """Default a timestamp column to ``now`` where it was omitted, preserving explicit nulls.

    The default applies to every row if ``df`` lacks the column, else where ``is_omitted`` is true.
    """
    if column not in df.columns:
        return df.withColumn(column, timestamp_literal(now))
    if is_omitted is None:
        return df
    return df.withColumn(
        column, F.when(is_omitted, timestamp_literal(now)).otherwise(F.col(column))
    )


def find_key_violations(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return one row per null or duplicate value of ``key``, with the given ``aggregates``."""
    violation = F.when(F.col(key).isNull(), "null_key").when(
        F.count("*") > 1, "duplicate_key"
    )
    checked = df.groupBy(key).agg(violation.alias("violation"), *aggregates)
    return checked.where(F.col("violation").isNotNull())


def get_max_id(df: DataFrame, key: str) -> int:
    """Return the maximum ``key``, or 0 if there is none. Serial ids continue from this value."""
    return df.agg(F.zeroifnull(F.max(key))).first()[0]

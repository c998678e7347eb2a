"""Primary key constraints and serial ids for stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.operators.joins import broadcast_if_small
from eventkeep.operators.mutations import get_max_id, find_key_violations
from eventkeep.operators.ordering import number_rows
from eventkeep.sources.tables import Step, Table


class PrimaryKeyError(ValueError):
    """Raised when a write would store a null or duplicate primary key."""


def append_unique(
    table: Table, df: DataFrame, key: str = "id", step: Step | None = None
) -> None:
    """Append ``df``, or raise without writing if any key is null, duplicated or already stored."""
    keys = df.select(key)
    if table.exists():
        # Stored keys below the minimum incoming key cannot conflict, so the scan skips their files.
        min_key = keys.agg(F.min(key)).scalar()
        keys = keys.union(table.read().where(F.col(key) >= min_key).select(key))
    conflict = find_key_violations(keys, key).first()
    if conflict is not None:
        raise PrimaryKeyError(
            f"{conflict.violation} {key}={conflict[key]} in {table.path}"
        )
    table.append(df, step)


def append_with_serial_ids(
    table: Table,
    df: DataFrame,
    order_by: Sequence[str | Column],
    step: Step | None = None,
) -> None:
    """Append ``df`` with consecutive ids after the maximum stored ``id``, in ``order_by`` order."""
    append_unique(
        table,
        number_rows(df, order_by, "id", after=get_last_serial(table, "id")),
        step=step,
    )


def get_last_serial(table: Table, column: str) -> int:
    """Return the maximum stored value of a serial column, or 0 if there is none."""
    files = table.files()
    if not files:
        return 0
    # The latest file gives a tight lower bound, so older files can be skipped by their statistics.
    latest_file_max = table.read(files[-1:]).agg(F.max(column)).first()[0]
    if latest_file_max is None:
        return get_max_id(table.read(), column)
    if len(files) == 1:
        return latest_file_max
    return get_max_id(table.read().where(F.col(column) >= latest_file_max), column)


def filter_new_rows(table: Table, df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose sequence number in ``column`` is not yet in the table."""
    if not table.exists() or column not in (stored := table.read()).columns:
        return df
    # The lower bound lets the scan skip files that contain only older sequence numbers.
    recent = stored.where(F.col(column) >= df.agg(F.min(column)).scalar())
    return df.join(broadcast_if_small(recent.select(column)), column, "left_anti")

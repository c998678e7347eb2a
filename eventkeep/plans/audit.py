"""Maintain the audit log and export daily changes to CSV."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.text import dated_label
from eventkeep.functions.times import truncate_to_day, utc_now
from eventkeep.operators.audit import (
    AUDIT_COLUMNS,
    AUDITED_FIELDS,
    filter_changes_by_date,
    extract_field_changes,
    fill_audit_defaults,
)
from eventkeep.operators.history import LOG_ORDER
from eventkeep.plans.constraints import append_with_serial_ids, filter_new_rows
from eventkeep.schemas import USERS_AUDIT
from eventkeep.sources.exports import EXPORT_NAME, read_csv_exports, write_csv_exports
from eventkeep.sources.tables import Step, Table

# An export is named after its run date and contains the previous day's changes.
_EXPORT_PREFIX = "user_audit_export_"
_EXPORT_SUFFIX = ".csv"
_DAY = timedelta(days=1)


def log_updates(
    updates: DataFrame,
    log: Table,
    step: Step | None = None,
    fields: Sequence[str] = AUDITED_FIELDS,
) -> None:
    """Log each change to ``fields``, assigning serial ids ordered by update, then by field.

    The log stores each row's ``update_seq``, so already logged updates from a rerun or a late
    redelivery are skipped. A missing timestamp defaults to the current time, and a missing actor
    to the job's account.
    """
    updates = fill_audit_defaults(updates, utc_now())
    changes = extract_field_changes(filter_new_rows(log, updates, "update_seq"), fields)
    field_order = F.array_position(F.lit(list(fields)), F.col("field_changed"))
    append_with_serial_ids(log, changes, ["update_seq", field_order], step)


def export_date() -> Column:
    """Return the run date on which an audit row is exported."""
    return F.date_add(truncate_to_day("changed_at"), 1)


def export_name(run_date: Column) -> Column:
    """Return the export name for ``run_date``."""
    return dated_label(_EXPORT_PREFIX, run_date, _EXPORT_SUFFIX)


def export_days(
    log: DataFrame, folder: str, start_date: date, end_date: date
) -> list[str]:
    """Write one export per run date in an inclusive range, and return the export names.

    The log is read once. Each export contains the previous day's changes in chronological order
    and overwrites any existing export for that date.
    """
    if end_date < start_date:
        raise ValueError(f"the range from {start_date} to {end_date} has no days")
    run_dates = (
        start_date + _DAY * offset for offset in range((end_date - start_date).days + 1)
    )
    names = [
        f"{_EXPORT_PREFIX}{run_date.isoformat()}{_EXPORT_SUFFIX}"
        for run_date in run_dates
    ]
    changes = filter_changes_by_date(log, start_date - _DAY, end_date - _DAY)
    rows = changes.select(*AUDIT_COLUMNS, export_name(export_date()).alias(EXPORT_NAME))
    write_csv_exports(rows, folder, names, LOG_ORDER)
    return names


def export_previous_day(log: DataFrame, folder: str, run_time: datetime) -> str:
    """Export the changes from the day before ``run_time``, and return the export name."""
    (name,) = export_days(log, folder, run_time.date(), run_time.date())
    return name


def export_whole_log(log: DataFrame, folder: str) -> str:
    """Export the full log, e.g. for an external audit, and return the export name.

    Rows without a timestamp are included.
    """
    name = f"{_EXPORT_PREFIX}all{_EXPORT_SUFFIX}"
    rows = log.select(*AUDIT_COLUMNS, F.lit(name).alias(EXPORT_NAME))
    write_csv_exports(rows, folder, [name], LOG_ORDER)
    return name


def read_audit_exports(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Read audit rows from the named exports, with their ``export_name`` and ``position``."""
    return read_csv_exports(spark, folder, names, USERS_AUDIT.schema)


def run_audit_day(
    updates: DataFrame, log: Table, folder: str, run_time: datetime
) -> str:
    """Log pending updates, export the previous day's changes, and return the export name."""
    log_updates(fill_audit_defaults(updates, run_time), log)
    return export_previous_day(log.read(), folder, run_time)

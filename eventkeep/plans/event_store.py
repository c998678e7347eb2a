"""The event store: raw events retained for a month, and a daily rollup retained for six months.

The rollup has the longer retention period, so only days that still have raw events can be rebuilt.
"""

from collections.abc import Iterator
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeep.functions.times import truncate_to_day, floor_time, timestamp_literal
from eventkeep.operators.joins import lookup
from eventkeep.operators.retention import retention_percent, with_returned_flag
from eventkeep.operators.rollup import (
    ROLLUP_KEYS,
    merge_exact_summaries,
    merge_summaries,
    summarise_events,
)
from eventkeep.operators.validation import (
    get_valid_rows,
    validate_events,
    get_rejected_rows,
)
from eventkeep.sources.scratch import materialize
from eventkeep.sources.tables import (
    COMPACTION_THRESHOLD,
    Step,
    SummaryTable,
    Table,
    build_idempotent_step,
)

RAW_TTL_DAYS = 30
ROLLUP_TTL_DAYS = 180

_RAW_SORT_COLUMNS = ("event_time", "user_id")
# Name of the step that records a raw table's latest expiry cutoff date.
_EXPIRY = "expiry"


def raw_event_table(
    spark: SparkSession, path: str, compact_after: int | None = COMPACTION_THRESHOLD
) -> Table:
    """Return the raw table, partitioned by day and sorted by time and user for time range scans."""
    return Table(
        spark, path, "event_date", _RAW_SORT_COLUMNS, compact_after=compact_after
    )


def rollup_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the daily rollup with approximate distinct user counts."""
    return SummaryTable(Table(spark, path, sort_by=ROLLUP_KEYS), merge_summaries)


def exact_rollup_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return a daily rollup with exact distinct user counts (larger than the approximate one)."""
    table = Table(spark, path, sort_by=(*ROLLUP_KEYS, "user_block"))
    return SummaryTable(table, merge_exact_summaries)


def store_raw_events(events: DataFrame, raw: Table, step: Step | None = None) -> None:
    """Append events to the raw table only."""
    raw.append(events.withColumn("event_date", truncate_to_day("event_time")), step)


def store_events(
    events: DataFrame,
    raw: Table,
    rollup: SummaryTable,
    step: Step,
    rejects: Table | None = None,
) -> None:
    """Add events to the raw table and the rollup. Each commits ``step`` once, so retries are safe.

    If ``rejects`` is given, the declared types are enforced: invalid events are written there
    unchanged with their reason, and the timestamps of valid events are truncated to the second.
    """
    if rejects is not None:
        validated = validate_events(events)
        rejects.append(get_rejected_rows(validated), step)
        truncated_time = floor_time(F.col("event_time"), timedelta(seconds=1))
        events = get_valid_rows(validated).withColumn("event_time", truncated_time)
    store_raw_events(events, raw, step)
    rollup.add(summarise_events(events), step)


def backfill_rollup(
    events: DataFrame,
    rollup: SummaryTable,
    enabled_at: datetime,
    label: str = "backfill",
) -> None:
    """Idempotently backfill the rollup with events inserted before ``enabled_at``.

    Reusing a ``label`` for a different set of events raises an error.
    """
    historical = events.where(F.col("inserted_at") < timestamp_literal(enabled_at))
    rollup.add(
        summarise_events(historical, backfilled=True),
        build_idempotent_step(historical, label),
    )


def repair_rollup(
    raw: Table,
    rollup: SummaryTable,
    run_time: datetime,
    raw_ttl_days: int = RAW_TTL_DAYS,
) -> DataFrame:
    """Rebuild the summaries whose totals do not match the raw events, and return their keys.

    Only days unaffected by expiry are compared, even if expiry used a shorter TTL than
    ``raw_ttl_days``. The summaries are replaced in one atomic commit, so a failed run changes
    nothing and a rerun after success is a no-op.
    """
    cutoff_day = (run_time - timedelta(days=raw_ttl_days)).date()
    if expiry := raw.last_step(_EXPIRY):
        cutoff_day = max(cutoff_day, date.fromordinal(expiry.number))
    full_days = {
        day for day in raw.partitions().values() if date.fromisoformat(day) > cutoff_day
    }
    events = raw.read_partitions(full_days)
    summaries = rollup.partials.read().where(F.col("event_date") > F.lit(cutoff_day))
    negated_events = events.select(*ROLLUP_KEYS, F.lit(-1), -F.col("points_spent"))
    mismatches = materialize(
        summaries.select(*ROLLUP_KEYS, "total_actions", "total_spent")
        .union(negated_events)
        .groupBy(*ROLLUP_KEYS)
        .agg(
            ((F.sum("total_actions") != 0) | (F.sum("total_spent") != 0)).alias(
                "differs"
            )
        )
        .where("differs")
        .drop("differs")
    )
    if not mismatches.isEmpty():
        partials = rollup.partials
        files = partials.files_holding(
            lambda df: lookup(df, mismatches, ROLLUP_KEYS, "left_semi")
        )
        unchanged = lookup(partials.read(files), mismatches, ROLLUP_KEYS, "left_anti")
        rebuilt = summarise_events(lookup(events, mismatches, ROLLUP_KEYS, "left_semi"))
        partials.replace(
            unchanged.unionByName(rebuilt, allowMissingColumns=True), files
        )
    return mismatches


def expire_raw_events(raw: Table, run_time: datetime, days: int = RAW_TTL_DAYS) -> None:
    """Delete the events that are at least ``days`` days old at ``run_time``.

    Fully expired partitions are dropped without being read. Only the cutoff partition is rewritten.
    """
    cutoff = run_time - timedelta(days=days)
    file_dates = {
        file: date.fromisoformat(day) for file, day in raw.partitions().items()
    }
    affected_files = [file for file, day in file_dates.items() if day <= cutoff.date()]
    if affected_files:
        cutoff_partition = raw.read(
            [file for file in affected_files if file_dates[file] == cutoff.date()]
        )
        retained = cutoff_partition.where(
            F.col("event_time") > timestamp_literal(cutoff)
        )
        expiry_step = Step(_EXPIRY, cutoff.toordinal())
        raw.replace(
            retained,
            affected_files,
            None if raw.has_taken(expiry_step) else expiry_step,
        )


def expire_rollup(
    rollup: SummaryTable, run_date: date, days: int = ROLLUP_TTL_DAYS
) -> None:
    """Delete the summaries that are at least ``days`` days old on ``run_date``."""
    is_expired = F.col("event_date") <= F.lit(run_date - timedelta(days=days))
    rollup.partials.rewrite(
        lambda summaries: summaries.where(~is_expired),
        affected=lambda summaries: summaries.where(is_expired),
    )


def build_file_report(raw: Table) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` per day, using the commit metadata."""
    sizes = raw.sizes()
    days = pa.array(raw.partitions().values(), pa.string())
    files = pa.table(
        {"day": days, "size": pa.array(map(sizes.get, raw.partitions()), pa.int64())}
    )
    by_day = raw.spark.createDataFrame(files).groupBy(
        truncate_to_day("day").alias("event_date")
    )
    return by_day.agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))


def build_layout_report(raw: Table, *extra_aggs: Column) -> DataFrame:
    """Return each day's totals, first and last row, and count of rows out of order within a file.

    ``extra_aggs`` are additional aggregations to compute per day.
    """
    events = raw.read()
    totals = events.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        *extra_aggs,
        F.sum("points_spent").alias("total_spent"),
    )
    row_positions = events.select(
        "event_date",
        *_RAW_SORT_COLUMNS,
        F.xxhash64(F.input_file_name()).alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    file_window = Window.partitionBy("file").orderBy("block", "read_order")
    min_key, max_key = F.min("key"), F.max("key")
    sort_stats = (
        row_positions.mapInArrow(_keep_sorted_run_boundaries, row_positions.schema)
        .withColumn("key", F.struct(*_RAW_SORT_COLUMNS))
        .withColumn("unsorted", F.col("key") < F.lag("key").over(file_window))
        .groupBy("event_date")
        .agg(
            min_key["event_time"].alias("first_time"),
            min_key["user_id"].alias("first_user"),
            max_key["event_time"].alias("last_time"),
            max_key["user_id"].alias("last_user"),
            F.count_if("unsorted").alias("unsorted_rows"),
        )
    )
    return lookup(totals, sort_stats, ["event_date"], "inner")


def _keep_sorted_run_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop the rows that are in order relative to both adjacent rows in their file.

    These rows affect neither the min/max keys nor the out-of-order count, so a sorted file only
    shuffles two rows per batch.
    """
    time_col, user_col = _RAW_SORT_COLUMNS
    for batch in filter(len, batches):
        current_rows, next_rows = batch[:-1], batch[1:]

        def compare(op, column: str) -> np.ndarray:
            return np.asarray(
                op(current_rows[column], next_rows[column]).fill_null(False)
            )

        ascending = compare(pc.less, time_col) | compare(pc.equal, time_col) & compare(
            pc.less_equal, user_col
        )
        same_run = ascending & compare(pc.equal, "file") & compare(pc.equal, "block")
        yield batch.filter(~(np.append(False, same_run) & np.append(same_run, False)))


def build_store_report(raw: Table, rollup: SummaryTable) -> DataFrame:
    """Return daily rollup totals, with row counts and user retention from remaining raw events."""
    daily_summaries = merge_summaries(rollup.partials.read(), ["event_date"])
    totals = daily_summaries.select("event_date", "total_actions", "total_spent")
    cohorts = (
        with_returned_flag(raw.read().groupBy("event_date", "user_id").count())
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.count("*").alias("cohort_users"),
            F.count_if("returned").alias("returned_users"),
        )
    )
    return (
        totals.join(cohorts, "event_date", "left")
        .fillna(0)
        .select(
            *totals.columns,
            "raw_rows",
            F.col("cohort_users").alias("total_users_day_0"),
            F.col("returned_users").alias("returned_in_7_days"),
            retention_percent().alias("retention_7d_percent"),
        )
    )


def run_nightly(
    events: DataFrame,
    raw: Table,
    rollup: SummaryTable,
    run_time: datetime,
    label: str | None = None,
    rejects: Table | None = None,
) -> DataFrame:
    """Load a batch of ``events``, expire old data in both tables, and report on what remains.

    A batch is identified by its rows and ``label``, not by the run date: a retry on a later day
    loads no duplicates, and a different batch on the same day is still loaded.
    """
    store_events(events, raw, rollup, build_idempotent_step(events, label), rejects)
    expire_raw_events(raw, run_time)
    expire_rollup(rollup, run_time.date())
    return build_store_report(raw, rollup)

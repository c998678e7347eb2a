"""Skew-resistant window functions, global row numbering and as-of joins.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, and a global ``row_number``
does so for the whole table. Instead, rows are range-partitioned by (key, order) into evenly sized
*slices*, so that a hot key spreads over many slices. A window runs within each slice, and results
for the few keys that span a slice boundary are corrected using one summary row per key and slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventkeep.functions.numbers import row_index_in_partition
from eventkeep.operators.joins import lookup
from eventkeep.sources.scratch import checkpoint

_SLICE_ID_COLUMN = "_slice"
_ROW_INDEX_COLUMN = "_place"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into per-slice and cross-slice steps."""

    # Computes the partial result within the row's own slice.
    within: Callable[[WindowSpec], Column]
    # Aggregates a key's rows in one slice, given their sort position.
    summary: Callable[[Column], Column]
    # Computes a slice's carry-over value from the summaries of the key's other slices.
    across: Callable[[Column, WindowSpec], Column]
    # Combines ``within`` and ``across`` into the final result.
    combine: Callable[[Column, Column], Column] = F.coalesce


def row_number() -> Scan:
    """Build a scan for the 1-based row number within each key."""
    return Scan(
        within=lambda window: F.row_number().over(window),
        summary=lambda position: F.count("*"),
        across=lambda row_count, window: F.sum(row_count).over(
            _cumulative_window(window, -1)
        ),
        combine=lambda local_number, offset: local_number + F.zeroifnull(offset),
    )


def previous_row(*columns: str) -> Scan:
    """Build a lag scan: a struct of the previous row's ``columns``, null for a key's first row."""
    value = F.struct(*columns)
    return Scan(
        within=lambda window: F.lag(value).over(window),
        summary=lambda position: F.max_by(value, position),
        across=lambda last_row, window: F.lag(last_row).over(window),
    )


def next_row(*columns: str) -> Scan:
    """Build a lead scan: a struct of the next row's ``columns``, null for a key's last row."""
    value = F.struct(*columns)
    return Scan(
        within=lambda window: F.lead(value).over(window),
        summary=lambda position: F.min_by(value, position),
        across=lambda first_row, window: F.lead(first_row).over(window),
    )


def latest_value(column: str) -> Scan:
    """Build a forward-fill scan: the key's last non-null ``column`` at or before each row."""
    value = F.col(column)
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        summary=lambda position: F.max_by(value, F.when(value.isNotNull(), position)),
        across=lambda last_value, window: F.last(last_value, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
    )


def scan_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add a column for each of ``scans``, computed over a key's rows in ascending ``order``."""
    sliced = _slice_by_range(df, [*keys, *order])
    slice_window = Window.partitionBy(_SLICE_ID_COLUMN, *keys).orderBy(
        _ROW_INDEX_COLUMN
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE_ID_COLUMN)
    carry_columns = {name: f"_carried_{name}" for name in scans}

    # A key that spans a boundary must be the first key of some slice. The two broadcasts therefore
    # hold at most one and two rows per shuffle partition respectively, regardless of the data.
    boundary_keys = sliced.where(F.col(_ROW_INDEX_COLUMN) == 0).select(*keys)
    carry_values = (
        lookup(sliced, F.broadcast(boundary_keys), keys, "left_semi")
        .groupBy(_SLICE_ID_COLUMN, *keys)
        .agg(
            *(
                scan.summary(F.col(_ROW_INDEX_COLUMN)).alias(name)
                for name, scan in scans.items()
            )
        )
        .withColumns(
            {
                carry_columns[name]: scan.across(F.col(name), cross_slice_window)
                for name, scan in scans.items()
            }
        )
        .drop(*scans)
    )
    partial_results = sliced.withColumns(
        {name: scan.within(slice_window) for name, scan in scans.items()}
    )
    return (
        lookup(partial_results, F.broadcast(carry_values), [_SLICE_ID_COLUMN, *keys])
        .withColumns(
            {
                name: scan.combine(F.col(name), F.col(carry_columns[name]))
                for name, scan in scans.items()
            }
        )
        .drop(_SLICE_ID_COLUMN, _ROW_INDEX_COLUMN, *carry_columns.values())
    )


def number_rows(
    df: DataFrame, order: Sequence[str | Column], name: str, after: int = 0
) -> DataFrame:
    """Set ``name`` to consecutive numbers in ascending ``order``, starting at ``after + 1``."""
    sliced = _slice_by_range(df, order)
    # Collects only one count per shuffle partition to the driver.
    slice_sizes = dict(sliced.groupBy(_SLICE_ID_COLUMN).count().collect())
    preceding_sizes = (
        slice_sizes.get(slice_id, 0) for slice_id in range(max(slice_sizes, default=0))
    )
    start_offsets = F.lit(
        np.fromiter(accumulate(preceding_sizes, initial=after + 1), np.int64)
    )
    return sliced.withColumn(
        name, start_offsets[F.col(_SLICE_ID_COLUMN)] + F.col(_ROW_INDEX_COLUMN)
    ).drop(_SLICE_ID_COLUMN, _ROW_INDEX_COLUMN)


def as_of_join(
    probes: DataFrame, history: DataFrame, key: str, time: str, name: str
) -> DataFrame:
    """Join each probe to its key's latest history row at or before its time, as struct ``name``.

    Both sides must have the columns ``key`` and ``time``. Ties between history rows are broken by
    their other columns, from left to right. The sides are unioned into one timeline, so the cost
    scales with their combined row count even when a key has many probes and a long history.
    """
    history_rows = history.select(
        key, time, F.struct(*history.drop(key).columns).alias("_entry")
    )
    probe_rows = probes.select(key, time, F.struct(*probes.columns).alias("_probe"))
    timeline = history_rows.unionByName(probe_rows, allowMissingColumns=True)
    # Nulls sort first, so at equal times a history row comes before the probes.
    forward_filled = scan_in_order(
        timeline, [key], [time, "_probe", "_entry"], **{name: latest_value("_entry")}
    )
    return forward_filled.where(F.col("_probe").isNotNull()).select("_probe.*", name)


def _slice_by_range(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort ``df``, adding each row's slice id and 0-based index in the slice.

    Spark picks range boundaries from a random sample, so the result is checkpointed to pin them.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_columns = {
        _SLICE_ID_COLUMN: F.spark_partition_id(),
        _ROW_INDEX_COLUMN: row_index_in_partition(),
    }
    return checkpoint(sorted_df.withColumns(position_columns))


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)

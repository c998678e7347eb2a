"""Sharding by fixed virtual slots.

A record's key always hashes to the same one of a few thousand slots. A small, versioned map assigns
slots to shards, balanced by size in bytes. When the data drifts or the number of shards changes,
a new version reassigns a few slots, and only the records in those slots move.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkeep.sources.filesystem import SharedPath

DEFAULT_SLOTS = 4096


@dataclass(frozen=True)
class SlotLoads:
    """Row count and size in bytes per slot."""

    rows: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class SlotMap:
    version: int
    n_shards: int
    shard_of_slot: tuple[int, ...]

    def slot(self, key: Column | str) -> Column:
        return virtual_slot(key, len(self.shard_of_slot))

    def shard(self, key: Column | str) -> Column:
        return _lookup_by_slot(np.array(self.shard_of_slot), self.slot(key)).cast("int")


class SlotMapStore:
    """Store each version of a slot map as a small JSON file. Assumes a single writer."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = SharedPath(spark, folder)

    def read(self, version: int) -> SlotMap:
        record = json.loads(self._file(version).read_text())
        return SlotMap(
            record["version"], record["n_shards"], tuple(record["shard_of_slot"])
        )

    def latest(self) -> SlotMap | None:
        versions = [int(name.removesuffix(".json")) for name in self._folder.names()]
        return self.read(max(versions)) if versions else None

    def rebalance(
        self, loads: SlotLoads, n_shards: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Store and return a map that balances ``loads`` across ``n_shards``.

        Starting from the latest version, slots are reassigned until the largest and smallest shards
        differ by at most ``tolerance`` of the mean, or no move improves the balance. No new version
        is written if the map is unchanged.
        """
        if not 1 <= n_shards <= len(loads.sizes):
            raise ValueError(
                "there must be at least one shard, and no more shards than slots"
            )
        latest = self.latest() or SlotMap(0, 0, (-1,) * len(loads.sizes))
        if len(latest.shard_of_slot) != len(loads.sizes):
            raise ValueError(
                f"this map has {len(latest.shard_of_slot)} slots, which cannot change"
            )
        shards = np.array(latest.shard_of_slot)
        _place_unassigned_slots(shards, loads.sizes, n_shards)
        _rebalance_shards(shards, loads.sizes, n_shards, tolerance)
        updated = SlotMap(latest.version + 1, n_shards, tuple(shards.tolist()))
        if (updated.n_shards, updated.shard_of_slot) == (
            latest.n_shards,
            latest.shard_of_slot,
        ):
            return latest
        temp_file = self._folder / f".{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(asdict(updated)))
        temp_file.move_to(self._file(updated.version))
        return updated

    def _file(self, version: int) -> SharedPath:
        return self._folder / f"{version:08d}.json"


def virtual_slot(key: Column | str, n_slots: int = DEFAULT_SLOTS) -> Column:
    """Hash a key to its slot. Equal keys share a slot, as do all null keys."""
    return F.pmod(F.xxhash64(key), F.lit(n_slots)).cast("int")


def compute_slot_loads(
    records: DataFrame,
    size: Column | str,
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> SlotLoads:
    """Aggregate row count and total size by slot. Null sizes count as 0."""
    loads = SlotLoads(np.zeros(n_slots, np.int64), np.zeros(n_slots, np.int64))
    totals = records.groupBy(virtual_slot(key, n_slots)).agg(F.count("*"), F.sum(size))
    for slot, row_count, total_size in totals.collect():
        loads.rows[slot], loads.sizes[slot] = row_count, total_size or 0
    return loads


def assign_shards(
    records: DataFrame, slot_map: SlotMap, loads: SlotLoads, key: str = "doc_id"
) -> DataFrame:
    """Add each record's ``virtual_slot``, ``shard`` and zero-based ``position`` within the shard.

    ``loads`` must be computed from the same records. Positions are contiguous and ordered by slot,
    then key; duplicate rows get consecutive positions. The window is partitioned by slot to avoid
    numbering a whole shard in one task. Existing columns with these three names are overwritten.
    """
    shards = np.array(slot_map.shard_of_slot)
    slot_offsets = np.zeros_like(loads.rows)
    for shard in range(slot_map.n_shards):
        in_shard = shards == shard
        slot_offsets[in_shard] = np.cumsum(loads.rows[in_shard]) - loads.rows[in_shard]
    index_in_slot = (
        F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key)) - 1
    )
    sharded = records.withColumns(
        {"virtual_slot": slot_map.slot(key), "shard": slot_map.shard(key)}
    )
    return sharded.withColumn(
        "position", _lookup_by_slot(slot_offsets, F.col("virtual_slot")) + index_in_slot
    )


def write_shards(
    records: DataFrame, slot_map: SlotMap, folder: str, key: str = "doc_id"
) -> None:
    """Write the records as Parquet to a new ``folder``, with one ``shard=N`` partition per shard.

    Large shards are split across several tasks. An existing ``shard`` column is overwritten.
    """
    sharded = records.withColumn("shard", slot_map.shard(key))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap, key: str = "doc_id"
) -> DataFrame:
    """Return the records that change shard between two map versions and must be rewritten."""
    return records.where(old_map.shard(key) != new_map.shard(key))


def _lookup_by_slot(values: np.ndarray, slot: Column) -> Column:
    """Look up a slot's value in a constant array, passed to the JVM as a single literal."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<bigint>")[slot]


def _place_unassigned_slots(
    shards: np.ndarray, sizes: np.ndarray, n_shards: int
) -> None:
    """Assign each unassigned slot to the least-loaded shard, largest slot first."""
    unassigned = (shards < 0) | (shards >= n_shards)
    shard_sizes = np.bincount(shards[~unassigned], sizes[~unassigned], n_shards)
    slot_counts = np.bincount(shards[~unassigned], minlength=n_shards)
    for slot in sorted(np.flatnonzero(unassigned), key=lambda slot: -sizes[slot]):
        # Balance empty slots by slot count so that future records are also evenly distributed.
        shards[slot] = target = np.argmin(shard_sizes if sizes[slot] else slot_counts)
        shard_sizes[target] += sizes[slot]
        slot_counts[target] += 1


def _rebalance_shards(
    shards: np.ndarray, sizes: np.ndarray, n_shards: int, tolerance: float
) -> None:
    """Greedily move slots to the smallest shard from the largest one that has a movable slot."""
    while True:
        shard_sizes = np.bincount(shards, sizes, n_shards)
        excess = shard_sizes[shards] - shard_sizes.min()
        movable = np.flatnonzero(
            (excess > tolerance * shard_sizes.mean()) & (sizes > 0) & (sizes < excess)
        )
        if len(movable) == 0:
            return
        residual_skew = np.abs(2 * sizes[movable] - excess[movable])
        shards[movable[np.lexsort((residual_skew, -excess[movable]))[0]]] = np.argmin(
            shard_sizes
        )

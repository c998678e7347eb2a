"""Find the first occurrence of each hash that appears in multiple documents.

Most hashes in a corpus occur once, and Spark's per-row overhead far exceeds the size of a hash.
Each task therefore pre-aggregates its entries and packs them into binary blocks by hash range,
and Spark groups the blocks. A hash is shuffled at most once per chunk regardless of its frequency,
and the number of ranges scales with the number of entries.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

# Approximate entries aggregated at once: per chunk before the shuffle, and per range after it.
_CHUNK_ENTRIES = 1 << 18
_RANGE_ENTRIES = 1 << 17


def find_first_occurrences(
    df: DataFrame,
    entries: Callable[[Batches], Batches],
    n_entries: int,
    placed: bool = False,
) -> DataFrame:
    """Return ``key``, the smallest ``source_id`` and ``n_holders`` for keys in multiple documents.

    ``entries`` maps the batches of ``df`` to about ``n_entries`` rows of a 64-bit hash ``key`` and
    a ``doc_id``; ``n_holders`` is the row count per key. If ``placed`` is true, entries also have a
    ``place`` column, and the key's last position in its first document replaces the count.
    """
    build_blocks = partial(
        _build_partition_blocks, entries, n_entries // _RANGE_ENTRIES + 1, placed
    )
    columns = ["key", "source_id", "place" if placed else "n_holders"]

    def find_shared_keys(blocks: pa.Table) -> pa.Table:
        aggregated = _aggregate_by_key(unpack_rows(blocks["block"], 3), placed)
        keys, ids, payloads = aggregated.compress(aggregated[:, 2] & 1, axis=0).T
        return pa.table([keys.byteswap(), ids, payloads >> 1], names=columns)

    by_range = df.mapInArrow(build_blocks, "range bigint, block binary").groupBy(
        "range"
    )
    return by_range.applyInArrow(
        find_shared_keys, ", ".join(f"{name} bigint" for name in columns)
    )


def pack_rows(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize the 64-bit ``rows`` into one binary block per pair of consecutive ``bounds``."""
    offsets = (bounds * rows.shape[1] * rows.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_rows(blocks: pa.Array, n_columns: int) -> np.ndarray:
    """Deserialize the blocks produced by ``pack_rows`` into a single array of rows."""
    data = b"".join(blocks.to_numpy(zero_copy_only=False))
    return np.frombuffer(data, np.int64).reshape(-1, n_columns)


def _build_partition_blocks(
    entries: Callable, n_ranges: int, placed: bool, batches: Batches
) -> Batches:
    for chunk in _iter_entry_chunks(entries(batches), placed):
        aggregated = _aggregate_by_key(chunk, placed)
        range_ids = (aggregated[:, 0] >> 32 & 0xFFFFFFFF) * n_ranges >> 32
        range_starts = np.flatnonzero(_is_run_start(range_ids))
        blocks = pack_rows(aggregated, np.append(range_starts, len(aggregated)))
        yield pa.record_batch({"range": range_ids[range_starts], "block": blocks})


def _iter_entry_chunks(batches: Batches, placed: bool) -> Iterator[np.ndarray]:
    """Yield chunks of (key, id, payload) rows.

    The payload is the position or count shifted left by one. Its low bit flags multiple ids.
    """
    buffer, n_buffered = [], 0
    for batch in batches:
        # Min-hashes skew small, so swap bytes: only the low bytes are uniformly distributed.
        keys = batch["key"].to_numpy().byteswap()
        payloads = 2 * batch["place"].to_numpy() if placed else np.full(len(batch), 2)
        buffer.append(np.column_stack([keys, batch["doc_id"], payloads]))
        n_buffered += len(batch)
        if n_buffered >= _CHUNK_ENTRIES:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _aggregate_by_key(rows: np.ndarray, placed: bool) -> np.ndarray:
    """Return one row per key, sorted by key, with its smallest id and merged payload."""
    rows = rows.take(rows[:, 0].argsort(), axis=0)
    is_first = _is_run_start(rows[:, 0])
    aggregated = rows.compress(is_first, axis=0)
    dup_idx = np.flatnonzero(~is_first)
    group_idx = dup_idx - np.arange(1, len(dup_idx) + 1)
    (_, ids, payloads), (_, dup_ids, dup_payloads) = (
        aggregated.T,
        rows.take(dup_idx, axis=0).T,
    )
    multi_id_groups = group_idx[
        (dup_ids != ids[group_idx]) | ((dup_payloads | payloads[group_idx]) & 1 > 0)
    ]
    new_min_groups = group_idx[dup_ids < ids[group_idx]]
    np.minimum.at(ids, group_idx, dup_ids)
    if placed:
        payloads[new_min_groups] = 0
        np.maximum.at(payloads, group_idx, dup_payloads * (dup_ids == ids[group_idx]))
    else:
        np.add.at(payloads, group_idx, dup_payloads & ~1)
    payloads[multi_id_groups] |= 1
    return aggregated


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])

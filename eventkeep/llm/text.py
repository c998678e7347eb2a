"""Hash the words and n-grams of a text batch into flat 64-bit arrays, for use on executors.

A word is a run of bytes without ASCII whitespace. Texts are passed to tasks as UTF-8 bytes and
processed without creating a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Process texts in slices of this size so that each slice's arrays fit in the CPU cache.
_SLICE_BYTES = 256 * 1024
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length row per text. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        values = lists.flatten().to_numpy().view(np.uint64)
        return cls.of_sizes(values, lists.value_lengths().to_numpy())

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, terms: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum ``terms`` by row. ``terms`` must have one element per value."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.of_sizes(self.values[mask], self.sums(mask))

    def ngrams(self, n: int) -> RaggedArray:
        """Hash every ``n`` consecutive values within a row. The high bits are the best mixed."""
        n_windows = max(len(self.values) - n + 1, 0)
        hashes = self.values[:n_windows] * GOLDEN_RATIO_64
        for offset in range(1, n):
            hashes += self.values[offset : offset + n_windows]
            hashes *= GOLDEN_RATIO_64
        in_bounds = np.ones(len(self.values), bool)
        for lookback in range(1, n):
            in_bounds[self.bounds[self.bounds >= lookback] - lookback] = False
        return RaggedArray.of_sizes(
            hashes[in_bounds[:n_windows]], np.maximum(self.sizes - n + 1, 0)
        )

    def scrambled(self) -> RaggedArray:
        return RaggedArray(mix64(self.values), self.bounds)

    def buckets(self, bits: int) -> RaggedArray:
        """Map the hashes to bucket indices below ``2 ** bits`` using their high bits."""
        return RaggedArray(
            (self.values >> np.uint64(64 - bits)).view(np.int64), self.bounds
        )


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to the UTF-8 bytes this module expects, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of whole texts so that memory use is independent of batch size."""
    return split_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices whose sizes sum to roughly ``target_size``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of all 64 bits."""
    mixed = hashes ^ (hashes >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_byte_arrays(texts: pa.Array) -> RaggedArray:
    """Return each text's bytes, with a trailing space so that words never span two texts."""
    joined = b" ".join([*texts.to_pylist(), b""])
    return RaggedArray.of_sizes(
        np.frombuffer(joined, np.uint8), pc.binary_length(texts).to_numpy() + 1
    )


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Decode each text to code points. Invalid UTF-8 becomes the replacement character."""
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return RaggedArray.of_sizes(
        code_points.astype(np.uint64), np.array([len(text) for text in decoded])
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in a byte array."""
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True, append=True))
    return boundaries[::2], boundaries[1::2]


def hash_words(texts: pa.Array, fold_case: bool = False) -> RaggedArray:
    """Hash each word of each text. If ``fold_case`` is set, lowercase ASCII letters first."""
    text_bytes = to_byte_arrays(texts)
    data = np.concatenate([text_bytes.values, np.full(8, 0x20, np.uint8)])
    if fold_case:
        data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(
            0x20
        )
    starts, ends = find_word_spans(data)
    return RaggedArray(
        _hash_spans(data, starts, ends), np.searchsorted(starts, text_bytes.bounds)
    )


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any window.

    Each window spans ``width`` positions from one of ``starts``, which must be distinct.
    """
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in vectorized passes of eight bytes. Rare long spans are hashed individually."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    pending = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        block = uint64_view[starts[pending] + offset] & byte_masks
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = np.flatnonzero(lengths > offset + 8)
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes

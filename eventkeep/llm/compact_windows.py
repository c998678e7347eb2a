"""Compact windows: all subsequences of a text, grouped by their min-hash in linear space.

For a given hash function, a text's Cartesian tree has the lowest-hash token at the root and the
tokens on either side in the subtrees. Every subsequence that lies within a node's span and
includes its token has that token as its min-hash. Only nodes spanning at least the minimum passage
length are needed, about two per passage length (Peng et al., "Near-Duplicate Sequence Search at
Scale for Large Language Model Memorization Evaluation", 2023).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from eventkeep.llm.text import GOLDEN_RATIO_64, RaggedArray, mix64

# Bit widths in a packed window: each of the two distances from the centre, and the hash index.
_DISTANCE_BITS = 12
_FUNCTION_BITS = 8
MAX_WIDTH = 1 << _DISTANCE_BITS
MAX_FUNCTIONS = 1 << _FUNCTION_BITS

# An invertible hash of token positions breaks ties, so repeated tokens do not create a deep tree.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 2**32))
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class CompactWindows:
    """Compact windows stored as parallel arrays of token positions.

    Minimum-length passages starting in [``first``, ``last``] have their min-hash at ``centre``.
    """

    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def __getitem__(self, index: np.ndarray) -> CompactWindows:
        return CompactWindows(self.centre[index], self.first[index], self.last[index])

    def pack(self, hash_index: int) -> np.ndarray:
        """Encode each window as one integer, centre in the upper 32 bits, to keep rows small."""
        distances = (self.centre - self.first) << _DISTANCE_BITS | (
            self.centre - self.last
        )
        return self.centre << 32 | distances << _FUNCTION_BITS | hash_index

    @classmethod
    def unpack(cls, packed: np.ndarray) -> CompactWindows:
        centre = packed >> 32
        dist_to_first, dist_to_last = np.divmod(
            (packed & 0xFFFFFFFF) >> _FUNCTION_BITS, MAX_WIDTH
        )
        return cls(centre, centre - dist_to_first, centre - dist_to_last)

    def apart(self, group_ids: np.ndarray) -> CompactWindows:
        """Put the group id in the upper 32 bits of each position so that groups never overlap."""
        offsets = group_ids << 32
        return CompactWindows(
            offsets + self.centre, offsets + self.first, offsets + self.last
        )

    def agreeing(self, min_windows: int, max_gap: int = 0) -> np.ndarray:
        """Return half-open ranges of start positions covered by at least ``min_windows`` windows.

        Ranges that are at most ``max_gap`` apart are merged.
        """
        starts = np.sort(self.first)[min_windows - 1 :]
        ends = np.sort(self.last)[: len(starts)] + 1
        ranges = np.column_stack([starts, ends])[starts < ends]
        is_boundary = np.ones(ranges.size, bool)
        is_boundary[1:-1] = np.repeat(ranges[1:, 0] - ranges[:-1, 1] > max_gap, 2)
        return ranges.ravel()[is_boundary].reshape(-1, 2)


def build_compact_windows(
    tokens: RaggedArray, hash_index: int, width: int
) -> tuple[np.ndarray, np.ndarray, CompactWindows]:
    """Return the document index, min-hash and window of each node of at least ``width`` tokens.

    All documents' trees are built together, one level of (doc_idx, left, right) nodes per pass.
    """
    hashes = mix64(
        tokens.values + np.uint64(int(GOLDEN_RATIO_64) * (hash_index + 1) % 2**64)
    )
    offsets = tokens.bounds[:-1]
    positions = (np.arange(len(hashes)) - np.repeat(offsets, tokens.sizes)).astype(
        np.uint32
    )
    keys = np.append(
        hashes & _HIGH_32_BITS_MASK | positions * _HASH_MULTIPLIER, np.uint64(0)
    )

    level = np.column_stack([np.arange(len(tokens)), offsets, tokens.bounds[1:]])
    nodes, centres = [level[:0]], [offsets[:0]]
    while len(level := level.compress(level[:, 2] - level[:, 1] >= width, axis=0)):
        min_keys = np.minimum.reduceat(keys[: level[-1, 2] + 1], level[:, 1:].ravel())[
            ::2
        ]
        centre = (
            offsets[level[:, 0]] + min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
        )
        nodes.append(level)
        centres.append(centre)
        level = level.repeat(2, axis=0)
        level[::2, 2], level[1::2, 1] = centre, centre + 1

    (doc_idx, left, right), centre = np.concatenate(nodes).T, np.concatenate(centres)
    first = np.maximum(left, centre - width + 1)
    last = np.minimum(centre, right - width)
    windows = CompactWindows(
        centre - offsets[doc_idx], first - offsets[doc_idx], last - offsets[doc_idx]
    )
    sort_order = np.argsort(centre)
    return doc_idx[sort_order], hashes[centre[sort_order]], windows[sort_order]


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a half-open (start, end) row for each run of consecutive true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2)

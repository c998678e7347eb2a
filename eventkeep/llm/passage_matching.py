"""Executor-side substring deduplication: MinHash vote counting and candidate verification."""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from eventkeep.llm.compact_windows import (
    MAX_FUNCTIONS,
    MAX_WIDTH,
    CompactWindows,
    find_true_runs,
)
from eventkeep.llm.text import RaggedArray, window_coverage_mask

# Match levels of a candidate passage: enough of its MinHashes occur in other documents; all do (as
# for the source of an exact duplicate); or all occur in earlier documents (as for the duplicate).
ENOUGH_SHARED, ALL_SHARED, ALL_EARLIER = 1, 2, 3

# Number of shingles ranked per batch, to bound memory usage on very long texts.
_RANKING_BATCH_SIZE = 1 << 20
# Pages per zone of uncovered words that share a probe set, and context pages on each side of it.
_ZONE_PAGES = 8
_CONTEXT_PAGES = 3


@dataclass(frozen=True)
class PassageMatchConfig:
    min_words: int = 50
    shingle_words: int = 5
    # Minimum Jaccard similarity of their shingles for two passages to count as duplicates.
    similarity: float = 0.75
    # Requiring 3 of 6 votes gives 96% recall on minimum-length passages at a similarity of 0.75.
    n_hashes: int = 6
    min_votes: int = 3

    def __post_init__(self):
        if not 1 <= self.width <= MAX_WIDTH:
            raise ValueError(
                f"the shortest passage must have 1 to {MAX_WIDTH} shingles"
            )
        if not 1 <= self.min_votes <= self.n_hashes <= MAX_FUNCTIONS:
            raise ValueError(f"it takes 1 <= min_votes <= n_hashes <= {MAX_FUNCTIONS}")

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage, which is also the document page size."""
        return self.min_words - self.shingle_words + 1

    @property
    def least_shared(self) -> int:
        """Number of shingles two minimum-length passages must share to reach ``similarity``."""
        return math.ceil(self.width * 2 * self.similarity / (1 + self.similarity))


def find_candidate_ranges(
    doc_ids: np.ndarray, windows: CompactWindows, min_votes: int
) -> tuple[np.ndarray, ...]:
    """Return the document ID, start and end of each range of passage starts reaching ``min_votes``.

    ``doc_ids`` must be sorted ascending. A start falls in one window per hash function, so each of
    the document's windows that covers it counts as one vote.
    """
    rows, positions = np.divmod(
        windows.apart(doc_ids.searchsorted(doc_ids)).agreeing(min_votes), 1 << 32
    )
    return doc_ids[rows[:, 0]], *positions.T


def find_source_ranges(
    doc_ids: np.ndarray,
    source_ids: np.ndarray,
    windows: CompactWindows,
    centres: np.ndarray,
    config: PassageMatchConfig,
) -> tuple:
    """Merge windows into candidate ranges for each (document, source) pair.

    Each window comes with the first document containing its MinHash and its centre in that source.
    Rows must be sorted by document ID and source ID. Returns the document ID, start, end, source ID
    and source pages of each range of passage starts with enough votes.
    """
    is_first = np.ones(len(doc_ids), bool)
    is_first[1:] = (doc_ids[1:] != doc_ids[:-1]) | (source_ids[1:] != source_ids[:-1])
    windows = windows.apart(np.flatnonzero(is_first)[is_first.cumsum() - 1])
    ranges = windows.agreeing(config.min_votes, config.width)
    # Ranges are more than one window width apart, so a window overlaps at most one.
    range_indices = np.searchsorted(ranges[:, 1], windows.first, "right")
    overlaps = range_indices < np.searchsorted(ranges[:, 0], windows.last, "right")
    nearby_pages = np.maximum(centres[overlaps, None] // config.width + [-1, 0, 1], 0)
    page_range_indices, pages = np.divmod(
        _distinct((range_indices[overlaps, None] << 32 | nearby_pages).ravel()), 1 << 32
    )
    pages = RaggedArray(
        pages, page_range_indices.searchsorted(np.arange(len(ranges) + 1))
    )
    rows, positions = np.divmod(ranges, 1 << 32)
    return doc_ids[rows[:, 0]], *positions.T, source_ids[rows[:, 0]], pages


def verify_document(
    shingles: np.ndarray, segments: list[dict], config: PassageMatchConfig
) -> tuple[list[tuple], list[tuple]]:
    """Return the verified duplicate word spans and the candidate segments with no exact match.

    Each returned segment holds its start, its shingles, the match level of each passage, and
    whether it is unresolved: it, or a segment linked to it through neighbours, has a word that no
    verified span covers.
    """
    keys = _sliding_sums(shingles, config.width)
    levels = np.zeros(len(keys), np.int8)
    has_exact_match = np.zeros(len(keys), bool)
    spans = []
    for segment in segments:
        start, end = segment["start"], min(segment["end"], len(keys))
        if segment["source_id"] is None:
            levels[start:end] = np.maximum(levels[start:end], segment["level"])
        elif start < end:
            query_shingles = shingles[start : end + config.width - 1]
            source_shingles = _build_source_shingles(segment["pages"], config.width)
            is_verbatim = _is_in(
                keys[start:end], np.sort(_sliding_sums(source_shingles, config.width))
            )
            has_exact_match[start:end] |= is_verbatim
            exact = _get_verbatim_ranges(is_verbatim, config.width)
            similar = (
                []
                if exact == [[0, len(query_shingles)]]
                else _find_similar_ranges(query_shingles, source_shingles, config)
            )
            for first, last in [*exact, *similar]:
                end_word = start + last + config.shingle_words - 1
                spans.append((start + first, end_word, segment["source_id"]))

    levels[has_exact_match] = 0
    remaining_ranges = find_true_runs(levels > 0).tolist()
    tail = config.width - 1
    return spans, [
        (
            start,
            shingles[start : end + tail].tobytes(),
            levels[start:end].tobytes(),
            is_unresolved,
        )
        for (start, end), is_unresolved in zip(
            remaining_ranges, _flag_unresolved_ranges(remaining_ranges, spans, config)
        )
    ]


def _get_verbatim_ranges(is_verbatim: np.ndarray, width: int) -> list[list[int]]:
    """Return the merged shingle ranges of the passages whose start is set in ``is_verbatim``."""
    ranges = []
    for start, end in find_true_runs(is_verbatim).tolist():
        if ranges and start <= ranges[-1][1]:
            start = ranges.pop()[0]
        ranges.append([start, end + width - 1])
    return ranges


def _flag_unresolved_ranges(
    ranges: list[list[int]], spans: list[tuple], config: PassageMatchConfig
) -> list[bool]:
    """Flag each range of starts if it, or a range passages can link it to, has an uncovered word."""
    if not spans or not ranges:
        return [True] * len(ranges)
    is_uncovered = np.ones(ranges[-1][1] + config.min_words, bool)
    for start, end, _ in spans:
        is_uncovered[start:end] = False
    groups = [[ranges[0]]]
    for previous, current in pairwise(ranges):
        if current[0] - previous[1] > 3 * config.width:
            groups.append([])
        groups[-1].append(current)
    flags = []
    for group in groups:
        flags += [
            bool(is_uncovered[group[0][0] : group[-1][1] + config.min_words - 1].any())
        ] * len(group)
    return flags


def compute_content_keys(segments: list[bytes], width: int) -> RaggedArray:
    """Compute a rolling hash for every ``width`` consecutive shingles of each segment.

    Each segment must contain at least ``width`` shingles.
    """
    shingles = np.frombuffer(b"".join(segments), np.uint64)
    sizes = (
        np.array([len(segment) for segment in segments]) // shingles.itemsize
        - width
        + 1
    )
    if width == 1:
        return RaggedArray.of_sizes(shingles.view(np.int64), sizes)
    starts = np.arange(sizes.sum()) + np.repeat(
        np.arange(len(sizes)) * (width - 1), sizes
    )
    return RaggedArray.of_sizes(
        _sliding_sums(shingles, width)[starts].view(np.int64), sizes
    )


def can_reach_threshold(positions: np.ndarray, config: PassageMatchConfig) -> bool:
    """Return whether a minimum-length passage has enough ``positions`` to reach the threshold.

    ``positions`` must be sorted ascending.
    """
    last_positions = positions[max(config.least_shared - 1, 0) :]
    return bool(
        np.any(last_positions - positions[: len(last_positions)] < config.width)
    )


def select_document_probes(
    positions: np.ndarray,
    doc_counts: np.ndarray,
    spans: list[dict],
    config: PassageMatchConfig,
) -> Iterator[tuple[int, int]]:
    """Select probe shingles, at least one of which a source must contain to extend ``spans``.

    ``positions`` locates the shingles that occur in an earlier document, and ``doc_counts`` gives
    their document frequencies. Yields (run_start, position); probes from overlapping passages have
    the same ``run_start``.
    """
    doc_freqs, is_uncovered = _get_doc_freqs_and_uncovered_mask(
        positions, doc_counts, spans, config
    )
    for starts in _find_candidate_runs(doc_freqs > 0, config):
        run_start = starts[0]
        run_freqs = doc_freqs[run_start : starts[-1] + config.width]
        if probe_sets := _get_candidate_probe_sets(
            run_freqs, starts - run_start, is_uncovered[run_start:], config
        ):
            probes = probe_sets[
                np.argmin([run_freqs[probe_set].sum() for probe_set in probe_sets])
            ]
            yield from (
                (run_start, run_start + offset)
                for offset in probes[run_freqs[probes] > 0]
            )


def select_minimal_probes(
    positions: np.ndarray,
    doc_counts: np.ndarray,
    segments: list[dict],
    spans: list[dict],
    config: PassageMatchConfig,
) -> Iterator[tuple[int, int, int, int]]:
    """Select probes like ``select_document_probes``, but prune redundant ones at extra cost.

    A repeated word fills most positions of a passage with one very frequent shingle. Jaccard
    similarity counts that shingle once, so documents containing it only need checking if they also
    contain a rarer one. Yields (zone, key, first, last), where ``first`` and ``last`` bound the
    positions to verify around.
    """
    doc_freqs, is_uncovered = _get_doc_freqs_and_uncovered_mask(
        positions, doc_counts, spans, config
    )
    keys = np.zeros(len(doc_freqs), np.int64)
    for segment in segments:
        segment_keys = np.frombuffer(segment["shingles"], np.int64)
        target = keys[segment["start"] :]
        target[: len(segment_keys)] = segment_keys[: len(target)]
    context = _CONTEXT_PAGES * config.width
    tail = config.shingle_words - 1
    for starts in _find_candidate_runs(doc_freqs > 0, config):
        run_start = starts[0]
        run_end = starts[-1] + config.width
        word_positions = run_start + np.flatnonzero(
            is_uncovered[run_start : run_end + tail]
        )
        is_boundary = (np.diff(word_positions) > config.width) | (
            np.diff(word_positions // (_ZONE_PAGES * config.width)) > 0
        )
        for zone in (
            np.split(word_positions, np.flatnonzero(is_boundary) + 1)
            if len(word_positions)
            else []
        ):
            start = max(zone[0] - context, run_start)
            end = min(zone[-1] + context, run_end)
            for position in start + _prune_probes(
                keys[start:end], doc_freqs[start:end], zone - start, config
            ):
                yield zone[0], keys[position], min(position, zone[0]), max(
                    position, zone[-1]
                )


def _get_doc_freqs_and_uncovered_mask(
    positions: np.ndarray,
    doc_counts: np.ndarray,
    spans: list[dict],
    config: PassageMatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document frequency at each position and a mask of the words outside ``spans``."""
    doc_freqs = np.zeros(positions.max() + config.width, np.int64)
    doc_freqs[positions] = doc_counts
    is_uncovered = np.ones(len(doc_freqs) + config.shingle_words - 1, bool)
    for span in spans:
        is_uncovered[span["start"] : span["end"]] = False
    return doc_freqs, is_uncovered


def _prune_probes(
    keys: np.ndarray,
    doc_freqs: np.ndarray,
    word_positions: np.ndarray,
    config: PassageMatchConfig,
) -> np.ndarray:
    """Return one position per required probe.

    Keys are pruned, most frequent first, as long as the pruned keys alone cannot cover a word.
    """
    _, first_positions, key_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    can_cover = _make_coverage_predicate(key_ids, word_positions, config)
    ids_by_freq = np.argsort(-doc_freqs[first_positions], kind="stable")[
        : np.count_nonzero(doc_freqs[first_positions])
    ]
    is_pruned = np.zeros(len(first_positions), bool)
    required_ids = []
    pending = [ids_by_freq]
    while pending:
        block = pending.pop()
        is_pruned[block] = True
        if can_cover(is_pruned[key_ids]):
            is_pruned[block] = False
            if mid := len(block) // 2:
                pending += [block[mid:], block[:mid]]
            else:
                required_ids += block.tolist()
    return first_positions[required_ids]


def _make_coverage_predicate(
    key_ids: np.ndarray, word_positions: np.ndarray, config: PassageMatchConfig
) -> Callable[[np.ndarray], bool]:
    """Build a predicate for whether a source's shared positions can cover any ``word_positions``.

    The predicate may return false positives, but never false negatives.

    A similar range starts and ends on shared shingles, spans only candidate passages, and shares
    the required fraction of its distinct shingles. These are counted exactly in its first passage.
    Beyond that, a possibly repeated shingle is counted only if it raises the source's score.
    """
    size, width = len(key_ids), config.width
    positions = np.arange(size)
    order = np.argsort(key_ids, kind="stable")
    repeats = np.flatnonzero(np.diff(key_ids[order]) == 0)
    prev_occurrence = np.full(size, -width - 1)
    prev_occurrence[order[repeats + 1]] = order[repeats]
    is_first = prev_occurrence < 0
    may_be_first = positions - prev_occurrence > width
    earliest_start = np.maximum(np.maximum(prev_occurrence, positions - width) + 1, 0)
    starts = positions[: min(size - width, word_positions[-1]) + 1]
    first_covering = (
        word_positions[np.searchsorted(word_positions, starts)]
        - config.shingle_words
        + 1
    )
    earliest_last = np.maximum(starts + width - 1, first_covering)

    def can_cover(is_shared: np.ndarray) -> bool:
        candidate_starts = np.flatnonzero(
            _sliding_sums(is_shared, width) >= config.least_shared
        )
        if not len(candidate_starts):
            return False
        gains = is_shared - config.similarity
        penalties = np.append(
            0, np.cumsum(size * ~window_coverage_mask(candidate_starts, width, size))
        )
        initial_scores = (
            np.cumsum(np.bincount(earliest_start, gains, size) - gains) + gains
        )
        prefix_scores = np.cumsum(gains * np.where(is_shared, may_be_first, is_first))
        suffix_max = np.maximum.accumulate(
            np.where(is_shared, prefix_scores - penalties[1:], -np.inf)[::-1]
        )[::-1]
        margins = (
            initial_scores[starts]
            + penalties[starts]
            - prefix_scores[starts + width - 1]
            + suffix_max[earliest_last]
        )
        return bool(np.any(is_shared[starts] & (margins > -1e-6)))

    return can_cover


def _get_candidate_probe_sets(
    doc_freqs: np.ndarray,
    starts: np.ndarray,
    is_uncovered: np.ndarray,
    config: PassageMatchConfig,
) -> list[np.ndarray]:
    """Return alternative sets of probe positions, each sufficient to find every source of a run.

    Returns an empty list if the run cannot cover any additional words.
    """
    shared_positions = np.flatnonzero(doc_freqs)
    start_word = shared_positions[np.searchsorted(shared_positions, starts)]
    end_word = (
        shared_positions[np.searchsorted(shared_positions, starts + config.width) - 1]
        + config.shingle_words
    )
    word_positions = start_word[0] + np.flatnonzero(
        is_uncovered[start_word[0] : end_word[-1]]
    )
    is_unresolved = np.searchsorted(word_positions, start_word) < np.searchsorted(
        word_positions, end_word
    )
    if not is_unresolved.any() or end_word[-1] - start_word[0] < config.min_words:
        return []
    return [
        _select_rarest_positions(doc_freqs, starts[is_unresolved], config),
        _select_adjacent_positions(doc_freqs, word_positions, config),
        shared_positions[0]
        + _exclude_most_frequent_window(
            doc_freqs[shared_positions[0] : shared_positions[-1] + 1], config.width - 1
        ),
    ]


def _select_rarest_positions(
    doc_freqs: np.ndarray, starts: np.ndarray, config: PassageMatchConfig
) -> np.ndarray:
    """Select each passage's rarest positions, one more than a match can lack (prefix filtering)."""
    prefix_length = config.width - config.least_shared + 1
    passages = sliding_window_view(doc_freqs, config.width)
    selected = [
        np.unique(
            batch[:, None]
            + np.argsort(passages[batch], kind="stable")[:, :prefix_length]
        )
        for batch in np.array_split(
            starts, math.ceil(len(starts) * config.width / _RANKING_BATCH_SIZE)
        )
    ]
    return np.unique(np.concatenate(selected))


def _select_adjacent_positions(
    doc_freqs: np.ndarray, word_positions: np.ndarray, config: PassageMatchConfig
) -> np.ndarray:
    """Select the positions on the side of each word with the lower total document frequency.

    One side is enough because a similar range shares a shingle on both sides.
    """
    length = max(2 * (config.width - config.least_shared) + 1, config.shingle_words)
    prefix_sums = np.append(0, np.cumsum(doc_freqs))
    side_starts = np.stack(
        [word_positions - length + 1, word_positions - config.shingle_words + 1]
    )
    left_cost, right_cost = prefix_sums.take(
        side_starts + length, mode="clip"
    ) - prefix_sums.take(side_starts, mode="clip")
    selected = np.unique(
        np.where(left_cost <= right_cost, *side_starts)[:, None] + np.arange(length)
    )
    return selected[(selected >= 0) & (selected < len(doc_freqs))]


def _exclude_most_frequent_window(doc_freqs: np.ndarray, length: int) -> np.ndarray:
    """Return all positions outside the ``length``-wide window with the highest total frequency.

    That window alone is too short to form a passage.
    """
    start = np.argmax(_sliding_sums(doc_freqs, length)) if length else 0
    return np.r_[:start, start + length : len(doc_freqs)]


def _find_candidate_runs(
    is_shared: np.ndarray, config: PassageMatchConfig
) -> list[np.ndarray]:
    """Return the starts of passages with enough shared shingles, grouped into overlapping runs."""
    candidate_starts = (
        _sliding_sums(is_shared, config.width) >= config.least_shared
    ).nonzero()[0]
    if not len(candidate_starts):
        return []
    boundaries = (
        candidate_starts[1:] - candidate_starts[:-1] > config.width
    ).nonzero()[0] + 1
    return [
        candidate_starts[start:end]
        for start, end in pairwise([0, *boundaries.tolist(), None])
    ]


def _build_source_shingles(pages: list[dict], width: int) -> np.ndarray:
    """Concatenate the pages in order, filling each gap with one page of non-matching padding."""
    padding = np.arange(1, width + 1, dtype=np.uint64).tobytes()
    parts = []
    for prev_page, page in zip([pages[0], *pages], pages):
        parts += [padding * (page["page"] > prev_page["page"] + 1), page["shingles"]]
    return np.frombuffer(b"".join(parts), np.uint64)


def _find_similar_ranges(
    query_shingles: np.ndarray, source_shingles: np.ndarray, config: PassageMatchConfig
) -> Iterator[tuple[int, int]]:
    """Yield the ranges of ``query_shingles`` that have a near-duplicate in ``source_shingles``.

    Each range starts and ends on a shared shingle. Overlapping minimum-length passages are verified
    as one range, which is bisected if verification fails.
    """
    source_positions = _find_first_positions(query_shingles, source_shingles)
    pending = _find_candidate_runs(source_positions >= 0, config)

    # Memoize because the halves of a range are often bounded by the same shared shingles.
    @cache
    def is_similar(first: int, length: int) -> bool:
        passage = query_shingles[first : first + length]
        match_positions = source_positions[first : first + length]
        shared_offsets = (match_positions >= 0).nonzero()[0]
        unique_query = _distinct(passage)
        n_shared = (
            len(shared_offsets)
            if len(unique_query) == length
            else len(_distinct(passage[shared_offsets]))
        )
        if n_shared / len(unique_query) < config.similarity:
            return False
        source_start = int(
            np.sort(match_positions[shared_offsets] - shared_offsets)[
                len(shared_offsets) // 2
            ]
        )
        source_context = source_shingles[
            max(source_start - length, 0) : source_start + 2 * length
        ]
        return (
            _best_similarity(unique_query, length, source_context) >= config.similarity
        )

    shared_positions = (source_positions >= 0).nonzero()[0].tolist() if pending else []
    while pending:
        starts = pending.pop()
        first = shared_positions[bisect_left(shared_positions, int(starts[0]))]
        length = (
            shared_positions[
                bisect_left(shared_positions, int(starts[-1]) + config.width) - 1
            ]
            + 1
            - first
        )
        if length < config.width:
            continue
        if is_similar(first, length):
            yield first, first + length
        elif len(starts) > 1:
            mid = (len(starts) + 1) // 2
            pending += [starts[:mid], starts[mid:]]


def _best_similarity(
    unique_query: np.ndarray, length: int, source_shingles: np.ndarray
) -> float:
    """Return the Jaccard similarity to the ``length``-wide source window with the most matches.

    ``unique_query`` must hold distinct shingles sorted ascending.
    """
    is_shared = _is_in(source_shingles, unique_query)
    best_start = _sliding_sums(is_shared, min(length, len(source_shingles))).argmax()
    shared_offsets = is_shared[best_start : best_start + length].nonzero()[0]
    unique_source = _distinct(
        source_shingles[
            best_start + shared_offsets[0] : best_start + shared_offsets[-1] + 1
        ]
    )
    n_shared = np.count_nonzero(_is_in(unique_source, unique_query))
    return n_shared / (len(unique_query) + len(unique_source) - n_shared)


def _sliding_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.add.accumulate(values, dtype=np.uint64, out=prefix_sums[1:])
    return prefix_sums[width:] - prefix_sums[:-width]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values, avoiding the overhead of ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    is_duplicate = sorted_values[1:] == sorted_values[:-1]
    if np.count_nonzero(is_duplicate):
        return np.concatenate([sorted_values[:1], sorted_values[1:][~is_duplicate]])
    return sorted_values


def _is_in(values: np.ndarray, sorted_reference: np.ndarray) -> np.ndarray:
    if len(sorted_reference) == 0:
        return np.zeros(len(values), bool)
    return (
        sorted_reference.take(sorted_reference.searchsorted(values), mode="clip")
        == values
    )


def _find_first_positions(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the position of each value's first occurrence in ``reference``, or -1 if absent."""
    if len(reference) == 0:
        return np.full(len(values), -1)
    order = reference.argsort(kind="stable")
    positions = order.take(reference[order].searchsorted(values), mode="clip")
    return np.where(reference[positions] == values, positions, -1)

"""Best-fit bin packing of documents into training sequences, with conflict constraints.

A document is split into chunks only if it exceeds the sequence capacity. Chunks are assigned,
longest first, to the fullest eligible sequence: one with enough capacity, no chunk from the same
duplicate cluster, and fewer chunks from the same source than the limit. Documents are distributed
round-robin into fixed-size groups that are packed independently, with the members of a cluster in
different groups. Chunks from a group's dominant sources are packed first if that saves sequences.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.llm.tokens import Tokenizer
from eventkeep.operators.joins import broadcast_if_small, lookup
from eventkeep.operators.ordering import number_rows
from eventkeep.sources.scratch import materialize

_LAYOUT_SCHEMA = """
    sequence_id bigint, sequence_offset bigint, doc_id bigint, source string, cluster bigint,
    item bigint, first_token bigint, n_tokens bigint
"""
# A source is dominant if the per-source limit spreads it over more than this fraction of the bins.
_DOMINANT_SHARE = 0.25


@dataclass(frozen=True)
class PackingConstraints:
    # Maximum number of tokens per sequence.
    capacity: int = 2048
    # Maximum number of chunks from one source per sequence. None disables the limit.
    max_per_source: int | None = 2
    # Number of documents packed together by one task. Larger groups waste slightly less capacity.
    group_size: int = 4096

    def __post_init__(self):
        limits = (self.capacity, self.max_per_source, self.group_size)
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError("every limit must be at least 1")


@dataclass
class _Bin:
    number: int
    used: int = 0
    # Bitmaps indexed by the group's dictionary-encoded cluster and source IDs.
    clusters: int = 0
    full_sources: int = 0
    # Layer i is a bitmap of the sources with more than i chunks in this bin.
    source_layers: list[int] = field(default_factory=list)

    def accepts(self, source_bit: int, cluster_bit: int) -> bool:
        return not (self.full_sources & source_bit or self.clusters & cluster_bit)

    def add(
        self, size: int, source_bit: int, cluster_bit: int, max_per_source: int | None
    ) -> None:
        self.used += size
        self.clusters |= cluster_bit
        if max_per_source is None:
            return
        n_chunks = sum(1 for layer in self.source_layers if layer & source_bit)
        if n_chunks == len(self.source_layers):
            self.source_layers.append(0)
        self.source_layers[n_chunks] |= source_bit
        if n_chunks + 1 == max_per_source:
            self.full_sources |= source_bit


class _OpenBins:
    """Partially filled bins, ordered by remaining capacity."""

    def __init__(self):
        self._rooms: list[int] = []
        self._bins: dict[int, list[_Bin]] = {}

    def put(self, open_bin: _Bin, remaining_capacity: int) -> None:
        if remaining_capacity not in self._bins:
            insort(self._rooms, remaining_capacity)
        self._bins.setdefault(remaining_capacity, []).append(open_bin)

    def take_tightest(
        self, size: int, source_bit: int, cluster_bit: int
    ) -> _Bin | None:
        """Remove and return the best-fitting bin without a conflict, or None if there is none."""
        for bucket_index in range(bisect_left(self._rooms, size), len(self._rooms)):
            bucket = self._bins[self._rooms[bucket_index]]
            for index, candidate in enumerate(bucket):
                if candidate.accepts(source_bit, cluster_bit):
                    del bucket[index]
                    if not bucket:
                        del self._bins[self._rooms.pop(bucket_index)]
                    return candidate
        return None


def pack(
    docs_df: DataFrame,
    n_tokens: Column,
    cluster: Column,
    constraints: PackingConstraints = PackingConstraints(),
) -> DataFrame:
    """Pack documents (``doc_id``, ``source``) of length ``n_tokens`` into sequences.

    Returns one row per chunk: the ``n_tokens`` document tokens starting at ``first_token`` are
    placed at ``sequence_offset`` in sequence ``sequence_id``. Sequence IDs are not contiguous.
    ``cluster`` is an integer shared by duplicates; a null cluster never conflicts, while all null
    sources count as one source. Duplicate rows are each packed and are distinguished by ``item``.
    Documents with a length of 0 or null produce no chunks. Other columns are ignored.
    """
    items_df = docs_df.select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        cluster.cast("bigint").alias("cluster"),
        n_tokens.cast("bigint").alias("n_tokens"),
    )
    items_df = materialize(items_df).where(F.col("n_tokens") > 0)
    n_groups = max(math.ceil(items_df.count() / constraints.group_size), 1)
    # Number cluster members consecutively so round-robin assignment spreads them across groups.
    numbered_df = number_rows(
        items_df, ["cluster", "doc_id", "source", "n_tokens"], "item"
    )
    groups = numbered_df.groupBy((F.col("item") % n_groups).alias("packing_group"))
    return groups.applyInArrow(
        lambda key, table: _pack_group(key[0].as_py(), table, constraints),
        _LAYOUT_SCHEMA,
    )


def pack_texts(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    constraints: PackingConstraints = PackingConstraints(),
) -> DataFrame:
    """Pack each text plus an end-of-text token, keeping identical texts in separate sequences.

    Null or empty texts consist of only that token and are not treated as duplicates of each other.
    """
    return pack(docs_df, tokenizer.count("text") + 1, _text_cluster(), constraints)


def pack_tokens(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    constraints: PackingConstraints = PackingConstraints(),
) -> DataFrame:
    """Return the ``pack_texts`` layout with each chunk's ``tokens``, so texts aren't needed later.

    To build a sequence, concatenate the tokens of its chunks in ``sequence_offset`` order. Each
    text is tokenized once, and rows with the same ID may have different texts.
    """
    token_ids = F.array_append(tokenizer.ids("text"), tokenizer.end_of_text)
    tokenized_df = docs_df.select(
        F.col("doc_id").cast("bigint"),
        "source",
        _text_cluster().alias("cluster"),
        token_ids.alias("ids"),
    )
    tokenized_df = materialize(
        tokenized_df.withColumns(
            {"length": F.size("ids"), "row": F.monotonically_increasing_id()}
        )
    )
    layout_df = pack(tokenized_df, F.col("length"), F.col("cluster"), constraints)
    join_keys = ["doc_id", "cluster"]
    row_ids_df = tokenized_df.groupBy(*join_keys).agg(F.min("row").alias("row"))
    # For the broadcast size estimate, each chunk counts as two narrow rows.
    chunks_df = broadcast_if_small(
        materialize(lookup(layout_df, row_ids_df, join_keys, "inner")), F.lit(2)
    )
    tokens = F.slice(
        "ids", (F.col("first_token") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    joined_df = tokenized_df.select("row", "ids").join(chunks_df, "row")
    return joined_df.select(*layout_df.columns, tokens.alias("tokens"))


def _text_cluster() -> Column:
    return F.when(F.col("text") != "", F.xxhash64("text"))


def fill_sequences(
    layout_df: DataFrame, docs_df: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Assemble the unpadded ``tokens`` of each ``sequence_id`` from a ``pack_texts`` layout.

    ``doc_ids`` and ``starts`` describe the chunks, for building attention masks. Rows of
    ``docs_df`` with the same ID must have the same text.
    """
    texts_df = docs_df.groupBy(F.col("doc_id").alias("text_id")).agg(
        F.any_value("text").alias("text")
    )
    token_ids = F.array_append(tokenizer.ids("text"), tokenizer.end_of_text)
    tokenized_df = texts_df.select("text_id", token_ids.alias("ids"))
    tokens = F.slice(
        "ids", (F.col("first_token") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    chunk = F.struct("sequence_offset", "doc_id", tokens.alias("tokens"))
    return (
        layout_df.join(tokenized_df, F.col("doc_id").eqNullSafe(F.col("text_id")))
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(chunk)).alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.tokens").alias("tokens"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.sequence_offset").alias("starts"),
        )
    )


def pack_best_fit(
    sizes: list[int],
    sources: list[int],
    clusters: list[int | None],
    constraints: PackingConstraints,
) -> Iterator[tuple[int, int]]:
    """Yield (bin, offset) for each chunk in order. Sources and clusters must be small integers."""
    open_bins, n_bins = _OpenBins(), 0
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit = 1 << source
        cluster_bit = 0 if cluster is None else 1 << cluster
        target_bin = open_bins.take_tightest(size, source_bit, cluster_bit)
        if target_bin is None:
            target_bin, n_bins = _Bin(n_bins), n_bins + 1
        yield target_bin.number, target_bin.used
        target_bin.add(size, source_bit, cluster_bit, constraints.max_per_source)
        if target_bin.used < constraints.capacity:
            open_bins.put(target_bin, constraints.capacity - target_bin.used)


def _pack_group(
    group_id: int, items: pa.Table, constraints: PackingConstraints
) -> pa.Table:
    items = items.sort_by("item")
    lengths = items["n_tokens"].to_numpy()
    n_chunks = -(-lengths // constraints.capacity)
    item_indices = np.repeat(np.arange(len(items)), n_chunks)
    first_token = (
        np.arange(len(item_indices)) - (np.cumsum(n_chunks) - n_chunks)[item_indices]
    ) * constraints.capacity
    sizes = np.minimum(lengths[item_indices] - first_token, constraints.capacity)

    sources, clusters = (
        pc.dictionary_encode(
            items[name].combine_chunks(), null_encoding=null_encoding
        ).indices.take(item_indices)
        for name, null_encoding in (("source", "encode"), ("cluster", "mask"))
    )
    packings = []
    for order in _iter_packing_orders(sizes, sources.to_numpy(), constraints):
        assignments = pack_best_fit(
            *(x.take(order).tolist() for x in (sizes, sources, clusters)), constraints
        )
        packings.append((*np.array(list(assignments), np.int64).T, order))
    bins, offsets, order = min(packings, key=lambda packing: packing[0].max())
    chunks = items.take(item_indices[order])
    return pa.table(
        {
            "sequence_id": (group_id << 32) + bins,
            "sequence_offset": offsets,
            **{name: chunks[name] for name in ("doc_id", "source", "cluster", "item")},
            "first_token": first_token[order],
            "n_tokens": sizes[order],
        }
    )


def _iter_packing_orders(
    sizes: np.ndarray, sources: np.ndarray, constraints: PackingConstraints
) -> Iterator[np.ndarray]:
    """Yield the longest-first order and, if applicable, a variant with dominant sources first.

    If packed last, a dominant source's short chunks find every bin full or in conflict, so they
    open new bins that no remaining chunks can fill.
    """
    yield np.argsort(-sizes, kind="stable")
    if constraints.max_per_source is not None:
        bins_needed = np.bincount(sources)[sources] / constraints.max_per_source
        is_dominant = bins_needed > _DOMINANT_SHARE * sizes.sum() / constraints.capacity
        if is_dominant.any() and not is_dominant.all():
            yield np.lexsort((-sizes, ~is_dominant))

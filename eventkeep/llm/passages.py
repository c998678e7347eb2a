"""Substring deduplication: remove passages that already occur in a document with a smaller id.

1. For each of several hash functions, ``build_compact_windows`` groups a text's passages by the
   min-hash of their word shingles. Each window is joined to the first document with its min-hash,
   so the row count is linear, not quadratic, in the number of documents sharing a passage.
2. An interval join finds the ranges where enough hash functions match the same earlier document.
3. These candidate ranges are verified against the few source pages that the windows reference.
4. The first document with a min-hash may not contain the passage. So wherever all hash functions
   found a shared min-hash but verification found no exact copy, passages are matched by content key.
5. Passages with enough shared min-hashes that still have unmatched words, although nearly all their
   shingles occur in earlier documents, are verified against the posting lists of their rarest
   shingles, until they are matched or the lists are exhausted. Beyond the first few postings, only
   the shingles required for a match are probed.

Every exact duplicate of the minimum length is therefore found. A near-duplicate is found if it
shares enough min-hashes with its source, regardless of which other documents also have them, and
nothing is removed without verification. Shingles ignore ASCII case and the type of whitespace.
Repeats within a single document are retained.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkeep.functions.json_values import prevent_filter_pushdown
from eventkeep.llm.compact_windows import CompactWindows, build_compact_windows
from eventkeep.llm.corpus import make_unique_column_name
from eventkeep.llm.first_holders import find_first_occurrences, pack_rows, unpack_rows
from eventkeep.llm.passage_matching import (
    ALL_EARLIER,
    ALL_SHARED,
    ENOUGH_SHARED,
    PassageMatchConfig,
    compute_content_keys,
    select_document_probes,
    can_reach_threshold,
    select_minimal_probes,
    find_candidate_ranges,
    find_source_ranges,
    verify_document,
)
from eventkeep.llm.text import (
    RaggedArray,
    iter_batch_slices,
    to_utf8_bytes,
    find_word_spans,
    hash_words,
)
from eventkeep.operators.joins import broadcast_if_small
from eventkeep.sources.scratch import Materializer, materialize, working_tables

Batches = Iterator[pa.RecordBatch]

_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "source_id": pa.int64()}
)
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, source_id: bigint>>"
_VERIFIED_SCHEMA = f"""
    doc_id bigint, text_hash bigint, spans {_SPANS_SCHEMA},
    unexplained array<struct<start: bigint, shingles: binary, levels: binary, is_open: boolean>>
"""
# ``held`` packs (place, key, n_holders) rows, because binary is much faster to write than arrays.
_PENDING_SCHEMA = "doc_id bigint, text_hash bigint, held binary"
_UNMATCHED_RANGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "shingles": pa.binary(),
        "levels": pa.binary(),
        "is_open": pa.bool_(),
    }
)
_PROBE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "run", "key", "first", "last"), pa.int64())
)
_CANDIDATE_RANGE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "end", "source_id"), pa.int64())
    | {"pages": pa.list_(pa.int64()), "level": pa.int32()}
)
_TEXT_KEY = ["doc_id", "text_hash"]
_POSITION_KEY = [*_TEXT_KEY, "place"]
# Each pass scans this many times deeper into a shingle's posting list. A cluster of duplicates is
# matched against its first few members, so it is never compared with the rest.
_POSTINGS_GROWTH_FACTOR = 8
# Approximate number of postings per probe in one verification row.
_POSTINGS_PER_ROW = 64
# A key of a broadcast hash table takes as much memory as this many list entries.
_KEY_ENTRIES = 4


def find_repeated_passages(
    docs: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``passages`` for documents that repeat an earlier one.

    ``passages`` lists sorted, non-overlapping, zero-based word ranges [``start``, ``end``), each
    with the ``source_id`` of an earlier document that contains its beginning. Null, empty and short
    texts have no passages, and rows with a null id are ignored. Rows that share an id are treated
    as one document and are not matched against each other.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    texts = texts.where(F.col("doc_id").isNotNull())
    with working_tables(docs.sparkSession) as checkpoint:
        candidate_ranges = _generate_candidate_ranges(texts, rules, checkpoint)
        candidate_texts = _semi_join(texts, candidate_ranges, "doc_id", checkpoint)
        verified = checkpoint(
            _verify_candidates(
                candidate_texts, texts, candidate_ranges, rules, checkpoint
            )
        )
        spans = _explode_spans(verified, "spans").union(
            _match_remaining_exact(verified, rules, checkpoint)
        )
        return materialize(
            _add_remaining_near_duplicates(
                texts,
                verified,
                checkpoint(_merge_spans_by_document(spans)),
                rules,
                checkpoint,
            )
        )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return every row of ``docs`` with repeated passages removed from its ``text``.

    Adds ``removed_words`` and ``passages``, overwriting any columns with these names. Texts without
    repeated passages, including nulls, are unchanged. A text with every word removed becomes empty.
    """
    match_col = make_unique_column_name(docs, "cut")
    matches = _broadcast_if_small(
        find_repeated_passages(docs, rules), _entries("passages", len(_SPAN_TYPE))
    )
    same_text = F.xxhash64(to_utf8_bytes("text")) == F.col(match_col)["text_hash"]
    join_condition = (F.col("doc_id") == F.col(match_col)["doc_id"]) & same_text
    passages = F.coalesce(F.col(match_col)["passages"], F.array().cast(_SPANS_SCHEMA))
    has_match = F.col(match_col).isNotNull()
    # Only the texts that change are sent to the Python worker.
    deduplicated = F.arrow_udf(_remove_spans_batch, "binary")(
        to_utf8_bytes(F.when(has_match, F.col("text"))), passages
    )
    text = F.when(has_match, deduplicated.cast("string")).otherwise(F.col("text"))
    removed_words = F.aggregate(
        passages,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        docs.join(
            matches.select(F.struct("*").alias(match_col)), join_condition, "left"
        )
        .withColumn("text", prevent_filter_pushdown(text))
        .withColumns({"removed_words": removed_words, "passages": passages})
        .drop(match_col)
    )


def _generate_candidate_ranges(
    texts: DataFrame, rules: PassageMatchConfig, checkpoint: Materializer
) -> DataFrame:
    """Return ranges of passage starts to match against ``source_id``, or by content if it is null."""
    windows = texts.mapInArrow(
        partial(_compute_minhash_windows, rules),
        "doc_id bigint, n_windows bigint, windows binary",
    )
    # The windows are read twice and expensive to compute, but too large to retain for later steps.
    with working_tables(texts.sparkSession) as temp_checkpoint:
        windows = temp_checkpoint(windows)
        n_windows = windows.agg(F.sum("n_windows")).first()[0] or 0
        first_occurrences = temp_checkpoint(
            find_first_occurrences(
                windows, _unpack_windows_with_centres, n_windows, placed=True
            )
        )
        window_rows = windows.mapInArrow(
            _unpack_windows, "key bigint, doc_id bigint, window bigint"
        )
        matches = window_rows.join(_hint_shuffle_hash_join(first_occurrences), "key")
        candidate_ranges = _partition_by_document(
            matches, "source_id", "window", "place"
        ).mapInArrow(
            partial(_join_intervals, rules),
            "doc_id bigint, start bigint, end bigint, source_id bigint, pages array<bigint>, "
            "level int",
        )
        return checkpoint(candidate_ranges)


def _verify_candidates(
    texts: DataFrame,
    sources: DataFrame,
    candidate_ranges: DataFrame,
    rules: PassageMatchConfig,
    checkpoint: Materializer,
    n_buckets: int = 1,
) -> DataFrame:
    """Return each document's verified ``spans`` and the passages left to match by content.

    ``texts`` is shuffled, so pre-filter it to documents in ``candidate_ranges``. Each document's
    sources are hashed into up to ``n_buckets`` rows to limit the row size.
    """
    range_cols = ["doc_id", "source_id", "start", "end"]
    requests = candidate_ranges.select(*range_cols, F.explode("pages").alias("page"))
    required_pages = requests.groupBy(F.col("source_id").alias("doc_id"))
    required_pages = checkpoint(
        required_pages.agg(F.collect_set("page").alias("pages"))
    )
    pages = sources.join(
        _broadcast_if_small(required_pages, _entries("pages")), "doc_id"
    ).mapInArrow(
        partial(_read_pages, rules), "source_id bigint, page bigint, shingles binary"
    )
    page_key = ["source_id", "page"]
    with_source = requests.join(
        _hint_shuffle_join(checkpoint(pages.dropDuplicates(page_key))), page_key
    )
    without_source = candidate_ranges.where(F.col("source_id").isNull()).select(
        *range_cols, "level"
    )
    row_key = ["doc_id", "part"] if n_buckets > 1 else ["doc_id"]
    grouped_ranges = (
        with_source.unionByName(without_source, allowMissingColumns=True)
        .withColumn("part", F.pmod(F.xxhash64("source_id"), F.lit(n_buckets)))
        # Repartition up front so that both aggregations share one shuffle of the pages.
        .repartition(*row_key)
        .groupBy(*row_key, *range_cols[1:], "level")
        .agg(F.sort_array(F.collect_list(F.struct("page", "shingles"))).alias("pages"))
        .groupBy(*row_key)
        .agg(
            F.collect_list(F.struct(*range_cols[1:], "pages", "level")).alias(
                "stretches"
            )
        )
    )
    hashed_texts = texts.withColumn("text_hash", F.xxhash64("text"))
    return (
        _hint_shuffle_join(grouped_ranges)
        .join(hashed_texts, "doc_id")
        .mapInArrow(partial(_verify_batches, rules), _VERIFIED_SCHEMA)
    )


def _match_remaining_exact(
    verified: DataFrame, rules: PassageMatchConfig, checkpoint: Materializer
) -> DataFrame:
    """Match the remaining passages by content key. They always include their first occurrences."""
    candidates = _explode_content_keys(
        verified, F.col("unexplained"), _POSITION_KEY, rules.width, ALL_EARLIER
    )
    duplicates = _filter_previously_seen(
        candidates,
        checkpoint(_find_shared_keys(verified, rules, rules.width, ALL_SHARED)),
    )
    return duplicates.select(
        *_TEXT_KEY, _span_struct(F.col("place"), F.col("place") + rules.min_words)
    )


def _add_remaining_near_duplicates(
    texts: DataFrame,
    verified: DataFrame,
    matches: DataFrame,
    rules: PassageMatchConfig,
    checkpoint: Materializer,
) -> DataFrame:
    """Add to ``matches`` the passages whose source is not the first document with their min-hashes."""
    shingles = _explode_content_keys(
        verified, F.col("unexplained"), ["doc_id", "place"]
    )
    unresolved_ranges = F.filter(
        "unexplained", lambda unmatched_range: unmatched_range["is_open"]
    )
    first_occurrences = checkpoint(_find_shared_keys(verified, rules))
    shared_shingles = _filter_previously_seen(
        _explode_content_keys(verified, unresolved_ranges, _POSITION_KEY),
        first_occurrences,
    )
    shared_shingles = _partition_by_document(
        shared_shingles, "text_hash", "place", "key", "n_holders"
    )
    pending = checkpoint(
        shared_shingles.mapInArrow(
            partial(_collect_shared_shingles, rules), _PENDING_SCHEMA
        )
    )
    page = F.floor(F.col("place") / rules.width).alias("page")
    postings = shingles.select("key", F.col("doc_id").alias("source_id"), page)
    pending_texts = texts
    select_probes = _select_initial_probes
    max_rank = _POSTINGS_GROWTH_FACTOR
    while True:
        probes = checkpoint(
            pending.join(_hint_shuffle_join(matches), _TEXT_KEY, "left").mapInArrow(
                partial(_emit_probes, select_probes, rules),
                "doc_id bigint, run bigint, key bigint, first bigint, last bigint",
            )
        )
        if probes.isEmpty():
            return matches
        probed_postings = _semi_join(postings, probes, "key", checkpoint).distinct()
        candidate_ranges = checkpoint(
            _expand_probes_to_ranges(probes, probed_postings, max_rank, rules)
        )
        pending_texts = checkpoint(
            _semi_join(pending_texts, candidate_ranges, "doc_id", checkpoint)
        )
        n_buckets = max(max_rank // _POSTINGS_PER_ROW, 1)
        new_spans = _explode_spans(
            _verify_candidates(
                pending_texts, texts, candidate_ranges, rules, checkpoint, n_buckets
            ),
            "spans",
        )
        matches = checkpoint(
            _merge_spans_by_document(
                _explode_spans(matches, "passages").union(new_spans)
            )
        )
        at_rank_limit = candidate_ranges.where(F.col("rank") == max_rank)
        if at_rank_limit.isEmpty():
            return matches
        pending = checkpoint(_semi_join(pending, at_rank_limit, "doc_id", checkpoint))
        if select_probes is _select_initial_probes:
            pending_ranges = verified.select(
                *_TEXT_KEY, unresolved_ranges.alias("stretches")
            )
            pending_ranges = _semi_join(
                pending_ranges, pending, "doc_id", checkpoint
            ).dropDuplicates(_TEXT_KEY)
            pending = checkpoint(
                pending.join(_hint_shuffle_join(pending_ranges), _TEXT_KEY)
            )
            keys = pending.select("held").mapInArrow(_unpack_shared_keys, "key bigint")
            postings = checkpoint(_semi_join(postings, keys, "key", checkpoint))
        # Probes are reselected for the words that are still unmatched, so each pass restarts at the
        # head of their posting lists.
        select_probes = _select_additional_probes
        max_rank = max_rank * _POSTINGS_GROWTH_FACTOR


def _expand_probes_to_ranges(
    probes: DataFrame, postings: DataFrame, max_rank: int, rules: PassageMatchConfig
) -> DataFrame:
    """Build candidate ranges around each probe for the first ``max_rank`` documents with its key."""
    rank = F.dense_rank().over(Window.partitionBy("key").orderBy("source_id"))
    ranked_postings = postings.withColumn("rank", rank).where(F.col("rank") <= max_rank)
    nearby_pages = F.sequence(
        F.greatest(F.col("page") - 2, F.lit(0)), F.col("page") + 2
    )
    return (
        probes.join(_hint_shuffle_join(ranked_postings), "key")
        .where(F.col("source_id") < F.col("doc_id"))
        .groupBy("doc_id", "source_id", "run")
        .agg(
            F.greatest(F.min("first") - 2 * rules.width, F.lit(0)).alias("start"),
            (F.max("last") + rules.width).alias("end"),
            F.array_distinct(F.flatten(F.collect_set(nearby_pages))).alias("pages"),
            F.max("rank").alias("rank"),
        )
        .withColumn("level", F.lit(ENOUGH_SHARED))
        .drop("run")
    )


def _explode_content_keys(
    verified: DataFrame,
    ranges_col: Column,
    columns: list[str],
    width: int = 1,
    level: int = 0,
) -> DataFrame:
    """Emit a ``key`` for every ``width`` consecutive shingles in each range of ``ranges_col``.

    Spark cannot prune columns returned by Python, so only the given ``columns`` of ``_POSITION_KEY``
    are included. Keys of whole passages can be filtered by a minimum ``level``.
    """
    ranges = verified.select(*_TEXT_KEY, F.inline(ranges_col))
    schema = ", ".join(f"{name} bigint" for name in ["key", *columns])
    return ranges.mapInArrow(partial(_emit_content_keys, columns, width, level), schema)


def _find_shared_keys(
    verified: DataFrame, rules: PassageMatchConfig, width: int = 1, level: int = 0
) -> DataFrame:
    """Run ``find_first_occurrences`` on the content keys of all unmatched ranges."""
    levels = verified.select(F.explode("unexplained.levels").alias("levels"))
    n_keys = levels.agg(F.sum(F.length("levels") + rules.width - width)).first()[0] or 0
    ranges = verified.select("doc_id", F.inline("unexplained"))
    return find_first_occurrences(
        ranges, partial(_emit_content_keys, ["doc_id"], width, level), n_keys
    )


def _filter_previously_seen(keys: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Keep rows whose key occurs in an earlier document, adding ``source_id`` and ``n_holders``."""
    return keys.join(_hint_shuffle_hash_join(first_occurrences), "key").where(
        F.col("doc_id") > F.col("source_id")
    )


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast through the driver.

    Spark estimates sizes from files, which can be a hundredth of the in-memory size.
    """
    return df.hint("merge")


def _hint_shuffle_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for one narrow row per key, to avoid sorting the much larger side."""
    return df.hint("shuffle_hash")


def _broadcast_if_small(df: DataFrame, entries: Column) -> DataFrame:
    """Broadcast a materialized table only if it has few ``entries``, regardless of its file size."""
    hinted = broadcast_if_small(df, entries)
    return _hint_shuffle_join(df) if hinted is df else hinted


def _entries(array_col: str, n_fields: int = 1) -> Column:
    return _KEY_ENTRIES + n_fields * F.size(array_col)


def _semi_join(
    left: DataFrame, right: DataFrame, key: str, checkpoint: Materializer
) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` exists in ``right``."""
    keys = right.select(key)
    entries = F.lit(_KEY_ENTRIES)
    if (hinted := broadcast_if_small(keys, entries)) is keys:
        hinted = _broadcast_if_small(checkpoint(keys.distinct()), entries)
    return left.join(hinted, key, "left_semi")


def _partition_by_document(df: DataFrame, *columns: str) -> DataFrame:
    """Partition and sort by ``doc_id`` for ``_iter_document_groups``. Cheaper than ``collect_set``."""
    return (
        df.select("doc_id", *columns)
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )


def _explode_spans(df: DataFrame, spans_col: str) -> DataFrame:
    return df.select(*_TEXT_KEY, F.explode(spans_col).alias("span"))


def _merge_spans_by_document(spans: DataFrame) -> DataFrame:
    sorted_spans = F.sort_array(F.collect_set("span"))
    by_document = spans.groupBy(*_TEXT_KEY).agg(sorted_spans.alias("passages"))
    return by_document.withColumn(
        "passages", F.arrow_udf(_merge_overlaps, _SPANS_SCHEMA)("passages")
    )


def _span_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), "source_id").alias("span")


def _hash_shingles(texts: pa.Array, rules: PassageMatchConfig) -> RaggedArray:
    return hash_words(texts, fold_case=True).ngrams(rules.shingle_words).scrambled()


def _slice_text_batches(batches: Batches) -> Batches:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    )


def _to_pylist(values: pa.Array) -> list:
    """Columnar ``to_pylist``, much faster for nested types. Null lists become empty lists."""
    if pa.types.is_struct(values.type):
        names = [field.name for field in values.type]
        return [
            dict(zip(names, row)) for row in zip(*map(_to_pylist, values.flatten()))
        ]
    if pa.types.is_list(values.type):
        items = _to_pylist(values.flatten())
        sizes = values.value_lengths().fill_null(0).to_numpy()
        return [
            items[start:end] for start, end in pairwise([0, *sizes.cumsum().tolist()])
        ]
    if values.null_count:
        return values.to_pylist()
    return values.to_numpy(zero_copy_only=False).tolist()


def _iter_document_groups(
    batches: Batches, n_key_columns: int
) -> Iterator[RaggedArray]:
    """Yield batches of complete documents, with rows sorted, deduplicated and grouped by key."""

    def group_rows(chunks: list[pa.RecordBatch]) -> Iterator[RaggedArray]:
        if sum(map(len, chunks)):
            table = pa.Table.from_batches(chunks).combine_chunks()
            table = table.sort_by([(name, "ascending") for name in table.column_names])
            columns = np.stack(table.columns)
            changed = np.ones(columns.shape, bool)
            changed[:, 1:] = columns[:, 1:] != columns[:, :-1]
            distinct = np.flatnonzero(changed.any(axis=0))
            group_starts = np.flatnonzero(changed[:n_key_columns].any(axis=0)[distinct])
            yield RaggedArray(
                columns.take(distinct, axis=1).T, np.append(group_starts, len(distinct))
            )

    buffered = []
    for batch in filter(len, batches):
        ids = batch["doc_id"].to_numpy()
        if last_doc_start := np.searchsorted(ids, ids[-1]):
            yield from group_rows([*buffered, batch[:last_doc_start]])
            buffered = []
        buffered.append(batch[last_doc_start:])
    yield from group_rows(buffered)


def _compute_minhash_windows(rules: PassageMatchConfig, batches: Batches) -> Batches:
    for batch in _slice_text_batches(batches):
        shingles = _hash_shingles(batch["text"], rules)
        ids = batch["doc_id"].to_numpy()
        chunks = []
        for hash_index in range(rules.n_hashes):
            text_index, min_hash, windows = build_compact_windows(
                shingles, hash_index, rules.width
            )
            chunks.append(
                np.column_stack(
                    [text_index, min_hash.view(np.int64), windows.pack(hash_index)]
                )
            )
        rows = np.concatenate(chunks)
        rows = rows.take(rows[:, 0].argsort(kind="stable"), axis=0)
        offsets = rows[:, 0].searchsorted(np.arange(len(ids) + 1))
        yield pa.record_batch(
            {
                "doc_id": ids,
                "n_windows": np.diff(offsets),
                "windows": pack_rows(rows[:, 1:], offsets),
            }
        )


def _unpack_windows(batches: Batches) -> Batches:
    for batch in (
        full_batch[row_slice]
        for full_batch in batches
        for row_slice in iter_batch_slices(full_batch["windows"])
    ):
        min_hashes, windows = unpack_rows(batch["windows"], 2).T.copy()
        ids = batch["doc_id"].to_numpy().repeat(batch["n_windows"].to_numpy())
        yield pa.record_batch({"key": min_hashes, "doc_id": ids, "window": windows})


def _unpack_windows_with_centres(batches: Batches) -> Batches:
    for batch in _unpack_windows(batches):
        yield batch.append_column("place", pa.array(batch["window"].to_numpy() >> 32))


def _join_intervals(rules: PassageMatchConfig, batches: Batches) -> Batches:
    def build_content_ranges(
        rows: np.ndarray, min_votes: int, level: int
    ) -> pa.RecordBatch:
        ids, starts, ends = find_candidate_ranges(
            rows[:, 0], CompactWindows.unpack(rows[:, 2]), min_votes
        )
        null_source_columns = [
            pa.nulls(len(ids), _CANDIDATE_RANGE_SCHEMA.field(name).type)
            for name in ("source_id", "pages")
        ]
        return pa.record_batch(
            [ids, starts, ends, *null_source_columns, [level] * len(ids)],
            schema=_CANDIDATE_RANGE_SCHEMA,
        )

    for documents in _iter_document_groups(batches, 1):
        rows = documents.values
        earlier_matches = rows[rows[:, 1] < rows[:, 0]]
        yield build_content_ranges(rows, rules.min_votes, ENOUGH_SHARED)
        yield build_content_ranges(rows, rules.n_hashes, ALL_SHARED)
        yield build_content_ranges(earlier_matches, rules.n_hashes, ALL_EARLIER)
        ids, source_ids, windows, centres = earlier_matches.T
        *range_columns, pages = find_source_ranges(
            ids, source_ids, CompactWindows.unpack(windows), centres, rules
        )
        columns = [*range_columns, pages.to_arrow(), [ENOUGH_SHARED] * len(pages)]
        yield pa.record_batch(columns, schema=_CANDIDATE_RANGE_SCHEMA)


def _read_pages(rules: PassageMatchConfig, batches: Batches) -> Batches:
    page_type = pa.struct(
        {"source_id": pa.int64(), "page": pa.int64(), "shingles": pa.binary()}
    )
    for batch in _slice_text_batches(batches):
        requests = zip(_to_pylist(batch["doc_id"]), _to_pylist(batch["pages"]))
        rows = [
            (
                doc_id,
                page,
                shingles[page * rules.width : (page + 1) * rules.width].tobytes(),
            )
            for (doc_id, pages), shingles in zip(
                requests, _hash_shingles(batch["text"], rules)
            )
            for page in pages
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, page_type))


def _verify_batches(rules: PassageMatchConfig, batches: Batches) -> Batches:
    for batch in _slice_text_batches(batches):
        documents = zip(
            _hash_shingles(batch["text"], rules), _to_pylist(batch["stretches"])
        )
        results = [
            verify_document(shingles, ranges, rules) for shingles, ranges in documents
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "spans": pa.array(
                    [spans for spans, _ in results], pa.list_(_SPAN_TYPE)
                ),
                "unexplained": pa.array(
                    [unmatched for _, unmatched in results],
                    pa.list_(_UNMATCHED_RANGE_TYPE),
                ),
            }
        )


def _emit_content_keys(
    columns: list[str], width: int, level: int, batches: Batches
) -> Batches:
    for batch in (
        full_batch[row_slice]
        for full_batch in batches
        for row_slice in iter_batch_slices(full_batch["shingles"])
    ):
        keys = compute_content_keys(_to_pylist(batch["shingles"]), width)
        output = {"key": keys.values}
        for name in columns:
            if name == "place":
                position_offsets = batch["start"].to_numpy() - keys.bounds[:-1]
                output[name] = position_offsets.repeat(keys.sizes) + np.arange(
                    len(keys.values)
                )
            else:
                output[name] = batch[name].to_numpy().repeat(keys.sizes)
        if level:
            level_mask = (
                np.frombuffer(b"".join(_to_pylist(batch["levels"])), np.int8) >= level
            )
            output = {name: values[level_mask] for name, values in output.items()}
        yield pa.record_batch(output)


def _collect_shared_shingles(rules: PassageMatchConfig, batches: Batches) -> Batches:
    """Emit one row per text with a passage that shares enough shingles with earlier documents."""
    columns = dict.fromkeys(_TEXT_KEY, pa.int64()) | {"held": pa.binary()}
    for texts in _iter_document_groups(batches, len(_TEXT_KEY)):
        candidates = (
            group for group in texts if can_reach_threshold(group[:, 2], rules)
        )
        rows = [(*group[0, :2], group[:, 2:].tobytes()) for group in candidates]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(columns)))


def _unpack_shared_keys(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch({"key": unpack_rows(batch["held"], 3)[:, 1]})


def _emit_probes(
    choose: Callable, rules: PassageMatchConfig, batches: Batches
) -> Batches:
    for batch in batches:
        rows = [
            (document["doc_id"], *probe)
            for document in _to_pylist(batch.to_struct_array())
            for probe in choose(
                np.frombuffer(document["held"], (np.int64, 3)), document, rules
            )
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _PROBE_TYPE))


def _select_initial_probes(
    held: np.ndarray, document: dict, rules: PassageMatchConfig
) -> Iterator[tuple]:
    """Return one probe per run and key, with the first and last position where it was selected."""
    positions, keys, doc_frequencies = held.T.copy()
    positions_by_probe = {}
    for run, position in select_document_probes(
        positions, doc_frequencies, document["passages"], rules
    ):
        positions_by_probe.setdefault(
            (run, keys[np.searchsorted(positions, position)]), []
        ).append(position)
    return (
        (*probe, min(probe_positions), max(probe_positions))
        for probe, probe_positions in positions_by_probe.items()
    )


def _select_additional_probes(
    held: np.ndarray, document: dict, rules: PassageMatchConfig
) -> Iterator[tuple]:
    positions, _, doc_frequencies = held.T
    return select_minimal_probes(
        positions, doc_frequencies, document["stretches"], document["passages"], rules
    )


def _merge_overlaps(span_lists: pa.Array) -> pa.Array:
    """Merge adjacent or overlapping spans in each sorted list, keeping the first span's source."""
    starts, ends, source_ids = (
        column.to_numpy() for column in span_lists.flatten().flatten()
    )
    lists = RaggedArray.of_sizes(starts, span_lists.value_lengths().to_numpy())
    list_prefixes = lists.owners() << 32
    max_previous_end = np.maximum.accumulate(np.append(-1, list_prefixes + ends))[:-1]
    group_starts = np.flatnonzero(list_prefixes + starts > max_previous_end)
    merged = [
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
        source_ids[group_starts],
    ]
    offsets = group_starts.searchsorted(lists.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(merged, fields=list(_SPAN_TYPE))
    )


def _remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    documents = zip(texts, _to_pylist(span_lists))
    deduplicated = [
        _remove_spans(text.as_py(), spans) if spans else None
        for text, spans in documents
    ]
    return pa.array(deduplicated, pa.binary())


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """Replace each span and its surrounding whitespace with a newline if it had one, else a space."""
    starts, ends = find_word_spans(np.frombuffer(text, np.uint8))
    parts, cursor = [], 0
    for span in spans:
        is_prefix = span["start"] == 0
        is_suffix = span["end"] == len(starts)
        byte_start = 0 if is_prefix else ends[span["start"] - 1]
        byte_end = len(text) if is_suffix else starts[span["end"]]
        parts.append(text[cursor:byte_start])
        if not (is_prefix or is_suffix):
            parts.append(b"\n" if b"\n" in text[byte_start:byte_end] else b" ")
        cursor = byte_end
    return b"".join([*parts, text[cursor:]])

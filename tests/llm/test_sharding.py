import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventkeep.llm import queries, sharding
from eventkeep.llm.sharding import SlotLoads, SlotMap, SlotMapStore
from tests.llm.corpora import (
    ODD_TEXTS,
    documents,
    with_clashing_columns,
    write_documents,
)
from tests.support import collect_rows

LOADS = SlotLoads(
    np.ones(4096, int), np.random.default_rng(0).integers(500, 1500, 4096)
)


@pytest.fixture
def maps(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


def shard_imbalance(slot_map: SlotMap, loads: SlotLoads) -> float:
    sizes = np.bincount(slot_map.shard_of_slot, loads.sizes, slot_map.n_shards)
    return np.ptp(sizes) / sizes.mean()


def get_slot_reassignments(old: SlotMap, new: SlotMap) -> list[tuple[int, int]]:
    return [
        pair for pair in zip(old.shard_of_slot, new.shard_of_slot) if pair[0] != pair[1]
    ]


def assert_contiguous_positions(assignments: list[tuple[int, int]]) -> None:
    positions_by_shard = defaultdict(list)
    for shard, position in assignments:
        positions_by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_sample_shards_are_balanced_with_contiguous_positions(spark, sample_dir):
    shards_df = queries.document_shards(spark, sample_dir)
    shard_ids, sizes = zip(*collect_rows(shards_df.groupBy("shard").sum("size")))
    assert shard_ids == tuple(range(24)) and np.ptp(sizes) < 0.01 * np.mean(sizes)
    assert_contiguous_positions(collect_rows(shards_df, "shard", "slot"))


@pytest.mark.parametrize("texts", [ODD_TEXTS, []], ids=["odd", "empty"])
def test_sizes_and_checksums_are_computed_from_utf8_bytes(spark, tmp_path, texts):
    shards_df = queries.document_shards(spark, write_documents(tmp_path, texts))
    encoded = [(text or "").encode() for text in texts]
    expected = [(n, len(data) + 8, zlib.crc32(data)) for n, data in enumerate(encoded)]
    assert collect_rows(shards_df, "doc_id", "size", "text_crc32") == expected


def test_adding_shard_moves_slots_only_to_new_shard(maps):
    old = maps.rebalance(LOADS, 24)
    new = maps.rebalance(LOADS, 25)
    assert shard_imbalance(new, LOADS) <= 0.01 and {
        target for _, target in get_slot_reassignments(old, new)
    } == {24}
    assert (maps.read(1), maps.latest()) == (old, new)


def test_removing_shard_moves_only_its_slots(maps):
    old = maps.rebalance(LOADS, 24)
    new = maps.rebalance(LOADS, 23)
    assert shard_imbalance(new, LOADS) <= 0.01 and {
        source for source, _ in get_slot_reassignments(old, new)
    } == {23}


def test_rebalance_fixes_skew_with_few_moves_and_is_noop_when_balanced(maps):
    old = maps.rebalance(LOADS, 24)
    assert maps.rebalance(LOADS, 24) == old
    skewed_loads = SlotLoads(
        LOADS.rows, LOADS.sizes * np.where(np.array(old.shard_of_slot) == 3, 2, 1)
    )
    new = maps.rebalance(skewed_loads, 24)
    assert (
        new.version == 2
        and shard_imbalance(new, skewed_loads) <= 0.01
        and len(get_slot_reassignments(old, new)) < 120
    )


def test_rebalance_rejects_changed_slot_count(maps):
    maps.rebalance(LOADS, 4)
    with pytest.raises(ValueError, match="cannot change"):
        maps.rebalance(SlotLoads(LOADS.rows[:8], LOADS.sizes[:8]), 4)


def test_write_shards_preserves_edge_case_and_duplicate_rows(spark, maps, tmp_path):
    docs_df = with_clashing_columns(documents(spark, ODD_TEXTS))
    docs_df = docs_df.union(docs_df).union(docs_df.withColumn("doc_id", F.lit(None)))
    loads = sharding.compute_slot_loads(docs_df, "n_chars")
    old = maps.rebalance(loads, 2)
    new = maps.rebalance(loads, 3)
    assigned_df = sharding.assign_shards(docs_df, new, loads)
    assert_contiguous_positions(collect_rows(assigned_df, "shard", "position"))

    sharding.write_shards(docs_df, new, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    columns = ("doc_id", "text", "shard")
    assert collect_rows(written_df, *columns) == collect_rows(assigned_df, *columns)
    moved_df = sharding.find_moved_records(written_df, old, new)
    assert (
        written_df.count()
        > moved_df.count()
        >= written_df.where("shard = 2").count()
        > 0
    )

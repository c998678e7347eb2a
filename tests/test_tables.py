import os
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from eventkeep.sources import scratch
from eventkeep.sources.tables import (
    ConcurrentWriteError,
    ReusedLabelError,
    Step,
    SummaryTable,
    build_idempotent_step,
)
from tests.support import collect_column, collect_rows, run_with_injected_failures

NO_GRACE_PERIOD = timedelta(0)


@pytest.fixture
def numbers(spark):
    return lambda start, end: spark.range(start, end, numPartitions=1)


def test_reading_missing_table_raises_unless_schema_is_given(table):
    assert not table("t").exists()
    assert collect_rows(table("t").read_or_empty("id long")) == []
    with pytest.raises(FileNotFoundError):
        table("t").read()


def test_reads_have_snapshot_isolation(table, numbers):
    target = table("t").append(numbers(0, 3))
    snapshot = target.read()
    target.rewrite(lambda df: df.where("id > 0"))
    assert collect_column(snapshot, "id") == [0, 1, 2]
    assert collect_column(table("t").read(), "id") == [1, 2]


def test_append_is_idempotent_per_step(table, numbers):
    for step in (Step("a", 0), Step("a", 1), Step("a", 1), Step("a", 0), Step("b", 0)):
        table("t").append(numbers(0, 1), step)
    assert table("t").read().count() == 3


def test_uncommitted_write_is_invisible_and_listed_as_retired(table, numbers):
    run_with_injected_failures(lambda: table("t").append(numbers(0, 2)))
    assert collect_column(table("t").read(), "id") == [0, 1]
    assert table("t").retired_files() == []
    (orphan_file,) = table("t").retired_files(NO_GRACE_PERIOD)
    assert Path(orphan_file).is_file()


def test_grace_period_starts_when_file_is_replaced(table, numbers, tmp_path):
    (old_file,) = (
        tmp_path / "t/data" / file for file in table("t").append(numbers(0, 2)).files()
    )
    os.utime(old_file, (0, 0))
    table("t").replace(numbers(2, 4))
    assert table("t").retired_files() == []
    assert table("t").retired_files(NO_GRACE_PERIOD) == [str(old_file)]


def test_cleanup_deletes_only_files_written_and_replaced_by_same_run(table, numbers):
    def make_batch(start):
        return numbers(start, start + 2).withColumn("odd", F.col("id") % 2)

    other_run_files = table("t", partition_by="odd").append(make_batch(0)).files()
    target = table("t").append(make_batch(2)).replace(make_batch(4))
    assert len(target.retired_files(NO_GRACE_PERIOD)) == 4
    target.free_own_files(NO_GRACE_PERIOD)
    remaining_files = target.retired_files(NO_GRACE_PERIOD)
    assert [path.partition("/data/")[2] for path in remaining_files] == other_run_files
    assert collect_column(target.read(), "id") == [4, 5]


def test_batches_are_deduplicated_by_content_and_label(table, numbers):
    def append_and_count(df, label=None):
        return table("t").append(df, build_idempotent_step(df, label)).read().count()

    assert (
        append_and_count(numbers(0, 3))
        == append_and_count(numbers(0, 3).orderBy(F.desc("id")))
        == 3
    )
    assert (
        append_and_count(numbers(0, 3), "again")
        == append_and_count(numbers(0, 3), "again")
        == 6
    )
    with pytest.raises(ReusedLabelError):
        append_and_count(numbers(0, 4), "again")


def test_batches_differing_only_in_null_position_are_both_appended(spark, table):
    for row in [("login", None), (None, "login"), ("login", None)]:
        df = spark.createDataFrame([row], "username string, `event.type` string")
        table("t").append(df, build_idempotent_step(df))
    assert table("t").read().count() == 2


def test_rewrite_skips_unaffected_files(spark, table):
    target = table("50% of a+table").append(spark.range(6, numPartitions=2))
    unaffected_file, affected_file = target.files()
    target.rewrite(
        lambda df: df.where("id != 4"), affected=lambda df: df.where("id = 4")
    )
    assert collect_column(target.read(), "id") == [0, 1, 2, 3, 5]
    assert unaffected_file in target.files() and affected_file not in target.files()


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table, numbers):
    target = (
        table("t")
        .append(numbers(0, 1))
        .append(numbers(1, 2).withColumn("x", F.lit("new")))
    )
    assert collect_rows(target.read()) == [(0, None), (1, "new")]
    with pytest.raises(TypeError, match="stored as bigint"):
        target.append(numbers(0, 1).withColumn("id", F.lit("text")))


def test_concurrent_replace_of_same_files_is_rejected(table, numbers):
    stale_writer = table("t").append(numbers(0, 3))
    snapshot_files = stale_writer.files()
    table("t").replace(numbers(5, 6))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(numbers(9, 10), snapshot_files)
    assert collect_column(stale_writer.read(), "id") == [5]


def test_compaction_preserves_rows_and_partitioning(table, numbers):
    for start in (0, 4):
        df = numbers(start, start + 4).withColumn("odd", F.col("id") % 2)
        table("t", partition_by="odd", sort_by=["id"]).append(df)
    reopened = table("t").compact()
    assert sorted(reopened.partitions().values()) == ["0", "1"]
    assert collect_rows(reopened.read()) == [(n, n % 2) for n in range(8)]


def test_compaction_merges_files_to_target_size_and_is_idempotent(spark, table):
    noise_col = F.sha2(F.col("id").cast("string"), 256).alias("noise")
    partition_col = (
        F.when(F.col("id") == 0, "alone")
        .when(F.col("id") % 9 > 0, "a/b %")
        .alias("part")
    )
    target = table("t", partition_by="part", sort_by=["id"])
    for start in range(0, 3000, 300):
        target.append(
            spark.range(start, start + 300).select("id", noise_col, partition_col)
        )
    (single_row_file,) = (
        file for file, value in target.partitions().items() if value == "alone"
    )

    file_sizes = run_with_injected_failures(
        lambda: target.compact(target_bytes=80_000)
    ).sizes()
    merged_sizes = [
        file_sizes[file]
        for file, value in target.partitions().items()
        if value == "a/b %"
    ]
    assert (
        1 < len(merged_sizes) <= 1 + sum(merged_sizes) / 40_000
        and len(file_sizes) == len(merged_sizes) + 2
    )
    assert (
        single_row_file in file_sizes
        and target.compact(target_bytes=80_000).sizes() == file_sizes
    )
    assert collect_column(target.read(), "id") == list(range(3000))


def test_compaction_sizes_files_with_aqe_rebalance(spark, table, numbers):
    target = table("t").append(numbers(0, 4)).append(numbers(4, 8))
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    original_value = spark.conf.get(conf_key)
    with mock.patch.object(target, "_write", wraps=target._write) as write_spy:
        target.compact()
    plan = write_spy.call_args.args[0]._jdf.queryExecution().executedPlan().toString()
    assert (
        "REBALANCE" in plan
        and "Join" not in plan
        and spark.conf.get(conf_key) == original_value
    )
    assert len(target.files()) == 1 and collect_rows(target.read()) == [
        (n,) for n in range(8)
    ]


def test_file_count_and_commit_log_stay_small_after_fifty_batches(
    table, numbers, tmp_path
):
    target = table("t", partition_by="odd")
    for batch_id in range(50):
        df = numbers(2 * batch_id, 2 * batch_id + 2).withColumn("odd", F.col("id") % 2)
        target.append(df, Step("stream", batch_id))
    reopened = table("t")
    assert reopened.files() == target.files() and len(target.files()) <= 2 * 16
    assert reopened.has_taken(Step("stream", 49))
    assert collect_column(reopened.read(), "id") == list(range(100))
    assert (
        sum(
            commit_file.stat().st_size
            for commit_file in (tmp_path / "t/commits").iterdir()
        )
        < 50 * 1200
    )
    assert all("odd=1" in file for file in reopened.read_partitions([1]).inputFiles())


def test_working_tables_are_deleted_on_context_exit(spark, numbers):
    with scratch.working_tables(spark) as materialise:
        (file,) = (
            Path(uri.removeprefix("file:"))
            for uri in materialise(numbers(0, 3)).inputFiles()
        )
        assert file.exists()
    assert not file.parent.parent.exists() and file.parent.parent.parent.exists()


def test_partitioned_table_can_be_emptied(table, numbers):
    target = table("t", partition_by="x").append(
        numbers(0, 2).withColumn("x", F.lit(1))
    )
    target.rewrite(lambda df: df.where("false"))
    assert target.read().columns == ["id", "x"] and target.read().isEmpty()


def test_summary_table_compacts_automatically(table, numbers):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("count").alias("count"))

    counts = SummaryTable(table("t", compact_after=2), sum_counts)
    for end in (1, 2, 3):
        counts.add(numbers(0, end).groupBy("id").count())
    assert (
        collect_rows(counts.partials.read())
        == collect_rows(counts.read())
        == [(0, 3), (1, 2), (2, 1)]
    )


def test_scratch_folder_requires_shared_storage_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(mock_spark)

"""Compare partitioned scans with window functions and loops when one key spans many partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventkeep.operators import ordering
from tests.support import collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice([7, 7, 7, None, rng.randrange(50)]),
            n,
            rng.choice([n] + [None] * 99),
        )
        for n in rng.sample(range(10_000), 1000)
    ]
    return spark.createDataFrame(rows, "key int, n int, rare int")


def test_ordered_scans_match_window_functions(skewed):
    scanned_df = ordering.scan_in_order(
        skewed,
        ["key"],
        ["n"],
        number=ordering.row_number(),
        before=ordering.previous_row("n", "rare"),
        after=ordering.next_row("rare"),
        latest=ordering.latest_value("rare"),
    )
    window = Window.partitionBy("key").orderBy("n")
    expected_df = skewed.withColumns(
        {
            "number": F.row_number().over(window),
            "before": F.lag(F.struct("n", "rare")).over(window),
            "after": F.lead(F.struct("rare")).over(window),
            "latest": F.last("rare", ignorenulls=True).over(window),
        }
    )
    assert collect_rows(scanned_df) == collect_rows(expected_df)


def test_hot_key_is_scanned_across_multiple_partitions(skewed):
    scanned_df = ordering.scan_in_order(
        skewed, ["key"], ["n"], number=ordering.row_number()
    )
    rows = collect_rows(scanned_df.select("key", "number", F.spark_partition_id()))
    assert len({partition_id for key, _, partition_id in rows if key == 7}) > 2


def test_rows_are_numbered_consecutively_across_partitions(skewed):
    numbered_rows = collect_rows(
        ordering.number_rows(skewed, ["n"], "id", after=2**40), "n", "id"
    )
    assert [row_number for _, row_number in numbered_rows] == list(
        range(2**40 + 1, 2**40 + 1001)
    )


def test_number_rows_handles_empty_input(skewed):
    assert collect_rows(ordering.number_rows(skewed.where("n < 0"), ["n"], "id")) == []


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(8)
    keys = [1] * 24 + list(range(9))
    history = [(rng.choice(keys), rng.randrange(30), n) for n in range(40)]
    probes = [(rng.choice(keys), rng.randrange(30), n) for n in range(400)]
    joined_df = ordering.as_of_join(
        spark.createDataFrame(probes, "key int, time int, probe int"),
        spark.createDataFrame(history, "key int, time int, entry int"),
        key="key",
        time="time",
        name="found",
    )

    def find_entry_as_of(key, time):
        candidates = [(t, entry) for k, t, entry in history if k == key and t <= time]
        return max(candidates)[1] if candidates else None

    assert collect_rows(joined_df, "probe", "found.entry") == [
        (n, find_entry_as_of(k, t)) for k, t, n in probes
    ]

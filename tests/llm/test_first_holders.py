import random

import pytest
from pyspark.sql import functions as F

from eventkeep.llm.first_holders import find_first_occurrences


@pytest.mark.parametrize("placed", [False, True])
@pytest.mark.parametrize("n_entries", [0, 10**7])
def test_first_occurrences_match_groupby_aggregation(spark, placed, n_entries):
    rng = random.Random(0)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(900)] + [
        0,
        -(2**63),
        2**63 - 1,
    ] * 90
    ids = [-(2**63), 0, 2**63 - 1]
    entries = [
        (rng.choice(keys), rng.choice(ids), position) for position in range(3000)
    ]
    df = spark.createDataFrame(
        entries, "key bigint, doc_id bigint, place bigint"
    ).repartition(5)
    expr = (
        F.min_by("place", F.struct("doc_id", -F.col("place")))
        if placed
        else F.count("*")
    )
    expected = df.groupBy("key").agg(
        F.min("doc_id"), expr, F.count_distinct("doc_id").alias("n")
    )
    actual = find_first_occurrences(df, iter, n_entries, placed)
    assert sorted(actual.collect()) == sorted(
        expected.where("n > 1").drop("n").collect()
    )

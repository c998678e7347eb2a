"""Compare sketch estimates with exact results on groups large enough to force approximation."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from eventkeep.operators import activity, retention, rollup
from eventkeep.queries import activity as activity_queries
from eventkeep.queries import relay
from eventkeep.queries.consumers_sql import VALID_MESSAGES
from tests.support import collect_rows, sql_rows


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate ten days of events with about 90,000 of 500,000 users active per day."""
    return spark.range(1_000_000).selectExpr(
        "pmod(xxhash64(id), 500000) * 4099 AS user_id",
        "'view' AS event_type",
        "1 + pmod(xxhash64(id, 1), 1000) * pmod(xxhash64(id, 2), 1000) AS points_spent",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 10)) AS event_time",
        "id % 7 AS insert_no",
    )


def assert_quantiles(
    sorted_values: list[int], count: int, *estimates_and_max: int
) -> None:
    *estimates, max_value = estimates_and_max
    assert (count, max_value) == (len(sorted_values), sorted_values[-1])
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert (
            lower_rank / count <= quantile + 0.005
            and upper_rank / count >= quantile - 0.005
        )


def test_merged_sketches_are_within_tolerance_and_merged_bitmasks_are_exact(crowd):
    group_cols = [F.col("insert_no")]
    expected_counts = collect_rows(
        crowd.groupBy("event_time").agg(F.count_distinct("user_id"))
    )
    exact = collect_rows(
        rollup.exact_daily_metrics(rollup.summarise_events_exactly(crowd, group_cols))
    )
    estimated = collect_rows(
        rollup.daily_metrics(rollup.summarise_events(crowd, group_cols))
    )
    assert [row[2] for row in exact] == [
        user_count for _, user_count in expected_counts
    ]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


def test_estimated_retention_is_within_tolerance(crowd):
    exact = collect_rows(retention.daily_retention(crowd))
    estimated = collect_rows(
        retention.estimated_retention(retention.sketch_daily_users(crowd))
    )
    for (day, user_count, returned_count, _), estimate in zip(
        exact, estimated, strict=True
    ):
        assert estimate[0] == day
        assert estimate[1:3] == pytest.approx(
            (user_count, returned_count), abs=0.02 * user_count
        )


def test_large_group_quantiles_are_within_tolerance(crowd):
    ((_, _, *stats),) = collect_rows(activity.compute_points_quantiles(crowd))
    assert_quantiles(
        sorted(crowd.select("points_spent").toArrow()[0].to_pylist()), *stats
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_points_quantiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = sql_rows(
        """SELECT date_trunc('month', event_time)::DATE, event_type, list_sort(list(points_spent))
           FROM user_events WHERE points_spent > 0 GROUP BY ALL""",
        data_dir,
    )
    result = collect_rows(activity_queries.points_quantiles(spark, data_dir))
    for (*key, values), row in zip(groups, result, strict=True):
        assert list(row[:2]) == key
        assert_quantiles(values, *row[2:])


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_delay_quantiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    daily_delays = sql_rows(
        f"""SELECT appended_at::DATE, list_sort(list(floor(epoch(appended_at)) - epoch(event_time)))
            FROM ({VALID_MESSAGES}) JOIN topic_messages USING (msg_partition, msg_offset)
            GROUP BY ALL""",
        data_dir,
    )
    result = collect_rows(relay.relay_delay_quantiles(spark, data_dir))
    for (day, delays), row in zip(daily_delays, result, strict=True):
        assert row[0] == day
        assert_quantiles(delays, *row[1:])

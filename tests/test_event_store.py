import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from eventkeep.operators import activity, retention, rollup
from eventkeep.plans import event_store
from eventkeep.queries.event_store import raw_events_compact
from eventkeep.schemas import USER_EVENTS
from eventkeep.sources.tables import ReusedLabelError, Step
from tests.support import (
    at,
    collect_column,
    collect_rows,
    run_with_injected_failures,
    sql_rows,
)

JAN = {day: date(2024, 1, day) for day in range(1, 10)}

METRICS = [
    (JAN[1], "login", 2, 0, 2),
    (JAN[1], "purchase", 2, 4294967370, 3),
    (JAN[2], "login", 1, 0, 1),
    (JAN[8], "login", 1, 0, 1),
    (JAN[9], "login", 1, 0, 1),
]


@pytest.fixture
def events(spark):
    first_insert = at("2024-01-02 01:00")
    second_insert = at("2024-01-09 01:00")
    rows = [
        (1, "login", 0, at("2024-01-01 09:00"), first_insert),
        (2, "purchase", 4294967295, at("2024-01-01 10:00"), first_insert),
        (3, "login", 0, at("2024-01-01 11:00"), first_insert),
        (1, "purchase", 50, at("2024-01-01 23:59:59"), first_insert),
        (1, "login", 0, at("2024-01-02 00:00"), first_insert),
        (1, "purchase", 25, at("2024-01-01 12:00"), second_insert),
        (2, "login", 0, at("2024-01-08 23:59:59"), second_insert),
        (3, "login", 0, at("2024-01-09 00:00"), second_insert),
    ]
    return spark.createDataFrame(rows, USER_EVENTS.schema)


@pytest.fixture
def raw(spark, tmp_path):
    return event_store.raw_event_table(spark, str(tmp_path / "raw"))


@pytest.fixture
def daily(spark, tmp_path):
    return event_store.rollup_table(spark, str(tmp_path / "rollup"))


@pytest.mark.parametrize("split", ["inserted_at", "event_time"])
def test_sorted_metrics_are_independent_of_partial_aggregate_grouping(events, split):
    group_cols = [F.col(split)]
    estimated_df = rollup.daily_metrics(rollup.summarise_events(events, group_cols))
    assert [tuple(row) for row in estimated_df.collect()] == METRICS
    exact_df = rollup.exact_daily_metrics(
        rollup.summarise_events_exactly(events, group_cols)
    )
    assert collect_rows(exact_df) == METRICS


def test_retention_window_includes_day_seven_and_excludes_day_eight(events):
    assert [tuple(row) for row in retention.daily_retention(events).collect()] == [
        (JAN[1], 3, 2, 67.0),
        (JAN[2], 1, 0, 0.0),
        (JAN[8], 1, 0, 0.0),
        (JAN[9], 1, 0, 0.0),
    ]


def test_session_spans_midnight_and_gap_of_exactly_thirty_minutes(spark):
    times = ["2024-01-01 23:45:00", "2024-01-02 00:15:00", "2024-01-02 00:45:01"]
    rows = [(1, "view", 1, at(time), at(time)) for time in times]
    sessions_df = activity.sessionize(spark.createDataFrame(rows, USER_EVENTS.schema))
    assert collect_rows(sessions_df, "session_start", "actions") == [
        (at(times[0]), 2),
        (at(times[2]), 1),
    ]


def test_raw_expiry_is_inclusive_and_rewrites_only_cutoff_partition(events, raw):
    event_store.store_raw_events(events, raw)
    files_after_cutoff = {
        file for file, day in raw.partitions().items() if day > "2024-01-01"
    }
    for _ in range(2):
        run_with_injected_failures(
            lambda: event_store.expire_raw_events(raw, at("2024-01-31 10:00"))
        )
        assert collect_column(raw.read(), "event_time")[0] == at("2024-01-01 11:00")
        assert raw.read().count() == 6
    assert files_after_cutoff < set(raw.files())


def test_rollup_expiry_drops_dates_at_180_days_old(events, daily):
    daily.add(rollup.summarise_events(events))
    run_with_injected_failures(
        lambda: event_store.expire_rollup(daily, date(2024, 6, 29))
    )
    assert collect_rows(rollup.daily_metrics(daily.read())) == METRICS[2:]
    files = daily.partials.files()
    event_store.expire_rollup(daily, date(2024, 6, 29))
    assert daily.partials.files() == files


def test_interrupted_compaction_does_not_lose_or_duplicate_data(events, daily):
    daily.add(rollup.summarise_events(events, [F.col("inserted_at")]))
    run_with_injected_failures(daily.compact)
    assert (
        collect_rows(
            daily.partials.read().select(*rollup.ROLLUP_KEYS, *rollup.metric_columns())
        )
        == METRICS
    )


def test_nightly_job_recovers_from_failures_and_raw_expiry_preserves_totals(
    events, raw, daily
):
    def run_nightly():
        return event_store.run_nightly(events, raw, daily, at("2024-02-01 00:00"))

    run_with_injected_failures(run_nightly)
    assert collect_rows(run_nightly(), "event_date", "total_actions", "raw_rows") == [
        (JAN[1], 5, 0),
        (JAN[2], 1, 0),
        (JAN[8], 1, 1),
        (JAN[9], 1, 1),
    ]


def test_layout_report_detects_unsorted_rows(events, table):
    user_sorted_table = table(
        "by_user", partition_by="event_date", sort_by=["user_id", "event_time"]
    )
    event_store.store_raw_events(events, user_sorted_table)
    report_df = event_store.build_layout_report(user_sorted_table)
    assert collect_rows(report_df, "event_date", "unsorted_rows")[0] == (JAN[1], 1)


def test_layout_report_does_not_shuffle_rows_of_sorted_files(spark, raw, capsys):
    events_df = spark.range(20_000).selectExpr(
        "id % 7 AS user_id",
        "1L AS points_spent",
        "timestampadd(SECOND, id div 20, TIMESTAMP_NTZ '2024-01-01') AS event_time",
    )
    event_store.store_raw_events(events_df, raw)
    report_df = event_store.build_layout_report(raw)
    sort_key_bounds = (at("2024-01-01"), 0, at("2024-01-01 00:16:39"), 6)
    assert list(map(tuple, report_df.collect())) == [
        (JAN[1], 20_000, 20_000, *sort_key_bounds, 0)
    ]
    report_df.explain("formatted")
    shuffle_row_counts = re.findall(r"rowCount=([\d.E+]+)", capsys.readouterr().out)
    assert 0 < max(map(float, shuffle_row_counts)) < 100


def test_layout_report_handles_arrow_batch_boundaries_and_nulls(
    spark, table, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    user_ids = [1, 2, 3, 4, 3, 5, None, 6, 6, 7, 9, 8, 8]
    rows = [
        (user_id, "login", 1, time, None)
        for time in (at("2024-01-01"), None)
        for user_id in user_ids
    ]
    events_df = spark.createDataFrame(rows, USER_EVENTS.schema)
    input_order_table = table("as_given", partition_by="event_date", sort_by=["place"])
    numbered_df = events_df.withColumn("place", F.monotonically_increasing_id())
    event_store.store_raw_events(numbered_df, input_order_table)
    assert collect_rows(event_store.build_layout_report(input_order_table)) == [
        (None, 13, 13, None, None, None, 9, 3),
        (JAN[1], 13, 13, at("2024-01-01"), None, at("2024-01-01"), 9, 3),
    ]


def test_nightly_job_loads_each_batch_once_regardless_of_run_date(events, raw, daily):
    logins_df, purchases_df = (
        events.where(f"event_type = '{event_type}'")
        for event_type in ("login", "purchase")
    )
    for batch_df, day in ((logins_df, 10), (purchases_df, 10), (logins_df, 11)):
        event_store.run_nightly(batch_df, raw, daily, at(f"2024-01-{day}"))
    assert collect_rows(rollup.daily_metrics(daily.read())) == METRICS
    assert raw.read().count() == events.count()


def test_backfill_with_different_input_requires_new_label(events, daily):
    event_store.backfill_rollup(events.where("user_id = 1"), daily, at("2024-02-01"))
    remaining_df = events.where("user_id > 1")
    with pytest.raises(ReusedLabelError):
        event_store.backfill_rollup(remaining_df, daily, at("2024-02-01"))
    event_store.backfill_rollup(
        remaining_df, daily, at("2024-02-01"), label="the others"
    )
    assert collect_rows(rollup.daily_metrics(daily.read())) == METRICS


def test_invalid_events_are_written_only_to_reject_table(spark, raw, daily, table):
    max_valid_time = at("2106-02-07 06:28:15.999")
    rows = [
        (2**32 - 1, "", 0, max_valid_time),
        (-1, None, 0, max_valid_time),
        (1, "a", 2**32, at("1969-12-31")),
        (2, "a", 0, at("1969-12-31 23:59:59.5")),
        (3, "a", 0, at("2106-02-07 06:28:16")),
    ]
    events_df = spark.createDataFrame(
        [(*row, None) for row in rows], USER_EVENTS.schema
    )
    run_with_injected_failures(
        lambda: event_store.store_events(
            events_df, raw, daily, Step("a"), table("unfit")
        )
    )
    assert collect_rows(raw.read(), "user_id", "event_time") == [
        (2**32 - 1, at("2106-02-07 06:28:15"))
    ]
    assert collect_column(daily.read(), "total_actions") == [1]
    reasons = ["null_field", "bad_number", "bad_time", "bad_time"]
    assert collect_rows(table("unfit").read()) == [
        (*row, None, reason) for row, reason in zip(rows[1:], reasons)
    ]


def test_repair_rebuilds_only_inconsistent_dates_with_complete_raw_data(
    events, raw, daily
):
    event_store.store_raw_events(events, raw)
    daily.add(rollup.summarise_events(events.where("day(event_time) <= 8")))
    daily.add(rollup.summarise_events(events.where("day(event_time) <= 2")))

    def repair():
        return event_store.repair_rollup(raw, daily, at("2024-01-31 12:00"))

    assert collect_column(run_with_injected_failures(repair), "event_date") == [
        JAN[2],
        JAN[9],
    ]
    metrics = collect_rows(rollup.daily_metrics(daily.read()))
    assert metrics[2:] == METRICS[2:] and [row[-1] for row in metrics[:2]] == [4, 6]
    assert repair().isEmpty()


def test_repair_skips_dates_expired_under_shorter_ttl(events, raw, daily):
    event_store.store_events(events, raw, daily, Step("load"))
    for run_time, expected_count in [("2024-01-08 10:00", 6), ("2024-01-08 12:00", 4)]:
        event_store.expire_raw_events(raw, at(run_time), days=7)
        assert raw.read().count() == expected_count
    assert event_store.repair_rollup(raw, daily, at("2024-01-10")).isEmpty()
    assert collect_rows(rollup.daily_metrics(daily.read())) == METRICS


def test_compacting_weekly_inserts_leaves_one_sorted_file_per_partition(
    spark, awkward_dir
):
    partition_stats = collect_rows(raw_events_compact(spark, awkward_dir))
    assert [row[:4] for row in partition_stats] == sql_rows(
        """SELECT event_time::DATE, count(*), count(DISTINCT user_id), sum(points_spent)
           FROM user_events GROUP BY ALL""",
        awkward_dir,
    )
    assert max(row[4] for row in partition_stats) > 1
    assert {(row[5], row[7]) for row in partition_stats} == {(1, 0)}

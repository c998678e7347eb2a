"""Run each streaming job on three randomly ordered batches, injecting failures around each commit.

Results must match the reference SQL over the full input, regardless of batching, order or replays.
"""

import math
import os
from collections import Counter

import pytest

from eventkeep import schemas
from eventkeep.operators import rollup
from eventkeep.operators.archival import ArchivalRule
from eventkeep.operators.audit import AUDIT_COLUMNS
from eventkeep.operators.messages import EVENT_KEY, POSITION_COLUMNS
from eventkeep.plans.event_store import raw_event_table, rollup_table
from eventkeep.queries import (
    archival_sql,
    audit,
    audit_sql,
    consumers,
    consumers_sql,
    event_store_sql,
    objects_sql,
    retention_sql,
    users_sql,
)
from eventkeep.queries.workspace import RUN_TIME, dataset_path, read
from eventkeep.sources.datasets import stream_parquet
from eventkeep.streaming import relay
from eventkeep.streaming.catalog import ObjectCatalog
from eventkeep.streaming.events import RetentionTracker, ingest_events
from eventkeep.streaming.runner import BatchLimit, StreamRunner
from eventkeep.streaming.users import ActivityTracker, UserReplica, audit_updates
from tests.support import (
    assert_matches_sql,
    at,
    collect_column,
    collect_rows,
    run_with_injected_failures,
    sql_rows,
)


@pytest.fixture
def runner(tmp_path):
    return StreamRunner(str(tmp_path / "progress"))


@pytest.fixture
def file_by_file(spark, awkward_dir):
    return lambda dataset: stream_parquet(
        spark, dataset_path(awkward_dir, dataset), dataset, 1
    )


@pytest.fixture
def messages(file_by_file):
    return file_by_file(schemas.TOPIC_MESSAGES)


def test_event_ingestion_matches_sql(
    spark, tmp_path, file_by_file, runner, awkward_dir
):
    raw_events = raw_event_table(spark, str(tmp_path / "raw"))
    daily_rollup = rollup_table(spark, str(tmp_path / "rollup"))
    run_with_injected_failures(
        lambda: ingest_events(
            file_by_file(schemas.USER_EVENTS), raw_events, daily_rollup, runner
        )
    )
    assert len(daily_rollup.partials.files()) == 3
    assert_matches_sql(
        raw_events.read().drop("event_date"), event_store_sql.ALL_EVENTS, awkward_dir
    )
    metrics = rollup.daily_metrics(daily_rollup.read())
    assert_matches_sql(metrics, event_store_sql.DAILY_METRICS, awkward_dir)


def test_retention_tracker_matches_sql(
    spark, tmp_path, file_by_file, runner, awkward_dir
):
    tracker = RetentionTracker(spark, str(tmp_path / "retention"))
    run_with_injected_failures(
        lambda: tracker.follow(file_by_file(schemas.USER_EVENTS), runner)
    )
    assert_matches_sql(tracker.report(), retention_sql.SEVEN_DAY_RETENTION, awkward_dir)


def test_activity_tracker_matches_sql(
    spark, tmp_path, file_by_file, runner, awkward_dir
):
    tracker = ActivityTracker(spark, str(tmp_path / "activity"))
    run_with_injected_failures(
        lambda: tracker.follow(file_by_file(schemas.USER_DOCS), runner)
    )
    users = tracker.users(ArchivalRule(RUN_TIME))
    assert_matches_sql(users, archival_sql.USER_ACTIVITY, awkward_dir)


def test_user_replica_matches_sql(spark, tmp_path, file_by_file, runner, awkward_dir):
    replica = UserReplica(spark, str(tmp_path / "replica"))

    def replicate():
        replica.seed(read(spark, awkward_dir, schemas.APP_USERS))
        replica.follow(file_by_file(schemas.USER_UPDATES), runner)

    run_with_injected_failures(replicate)
    assert_matches_sql(replica.read(), users_sql.USER_REPLICA, awkward_dir)


def test_object_catalog_matches_sql(spark, tmp_path, file_by_file, runner, awkward_dir):
    catalog = ObjectCatalog(spark, str(tmp_path / "catalog"))
    run_with_injected_failures(
        lambda: catalog.follow(file_by_file(schemas.BUCKET_OBJECTS), runner)
    )
    assert_matches_sql(catalog.listing(), objects_sql.CATALOG, awkward_dir)


def test_audit_log_matches_sql_and_has_sequential_ids(
    table, file_by_file, runner, awkward_dir
):
    audit_log = table("log")
    run_with_injected_failures(
        lambda: audit_updates(file_by_file(schemas.USER_UPDATES), audit_log, runner)
    )
    changes = audit_log.read().select("update_seq", *AUDIT_COLUMNS)
    assert_matches_sql(changes.drop("id"), audit_sql.FIELD_CHANGES, awkward_dir)
    ids = [
        audit_id
        for file in audit_log.files()
        for audit_id in collect_column(audit_log.read([file]), "id")
    ]
    assert ids == list(range(1, len(ids) + 1))


def test_streamed_audit_ids_continue_from_max_existing_id(spark, sample_dir):
    appended_df = audit.audit_stream(spark, sample_dir)
    assert_matches_sql(appended_df.drop("id"), audit_sql.FIELD_CHANGES, sample_dir)
    ((max_id,),) = sql_rows("SELECT max(id) FROM users_audit", sample_dir)
    assert collect_column(appended_df, "id") == list(
        range(max_id + 1, max_id + 1 + appended_df.count())
    )


def test_each_message_is_routed_to_exactly_one_table(
    table, messages, runner, awkward_dir
):
    logins = table("logins")
    rejects = table("rejects")
    run_with_injected_failures(
        lambda: relay.consume_logins(messages, logins, rejects, runner)
    )
    assert_matches_sql(logins.read(), consumers_sql.LANDED_LOGINS, awkward_dir)
    assert_matches_sql(rejects.read(), consumers_sql.REJECTED_MESSAGES, awkward_dir)


def test_login_events_are_deduplicated(
    spark, tmp_path, table, messages, runner, awkward_dir
):
    logins = relay.distinct_login_table(spark, str(tmp_path / "logins"))
    rejects = table("rejects")
    run_with_injected_failures(
        lambda: relay.consume_distinct_logins(messages, logins, rejects, runner)
    )
    deduplicated_df = logins.read().select(*EVENT_KEY, "event_time")
    assert_matches_sql(deduplicated_df, consumers_sql.DISTINCT_LOGINS, awkward_dir)


def test_hourly_metrics_match_sql(
    spark, tmp_path, table, messages, runner, awkward_dir
):
    hourly_rollup = relay.hourly_login_table(spark, str(tmp_path / "hourly"))
    run_with_injected_failures(
        lambda: relay.track_login_metrics(
            messages, hourly_rollup, table("rejects"), runner
        )
    )
    metrics = hourly_rollup.read().select(
        "hour_start", "event_type", rollup.unique_users(), "total_actions"
    )
    assert_matches_sql(metrics, consumers_sql.HOURLY_LOGIN_METRICS, awkward_dir)


def test_messages_are_reprocessed_only_with_new_checkpoint(
    table, tmp_path, messages, runner
):
    sink = table("store")
    relay.store_messages(messages, sink, runner)
    initial_count = sink.read().count()
    relay.store_messages(messages, sink, runner)
    assert sink.read().count() == initial_count
    relay.store_messages(messages, sink, StreamRunner(str(tmp_path / "other")))
    assert sink.read().count() == 2 * initial_count


def assert_within_horizon_limits(
    output_counts: dict[tuple, int], data_dir: str
) -> None:
    """Assert each event is written once, plus at most once per duplicate arriving over an hour late."""
    limits = sql_rows(
        f"""SELECT username, event_type, exact_time, 1 + count(*) FILTER (late)
            FROM (SELECT *, appended_at > INTERVAL 1 HOUR + min(appended_at)
                                OVER (PARTITION BY username, event_type, exact_time) AS late
                  FROM ({consumers_sql.VALID_MESSAGES})
                  JOIN topic_messages USING (msg_partition, msg_offset))
            GROUP BY ALL""",
        data_dir,
    )
    assert len(output_counts) == len(limits)
    assert all(1 <= output_counts[row[:3]] <= row[3] for row in limits)


def test_dedup_horizon_reports_input_and_output_counts(spark, sample_dir):
    result = collect_rows(consumers.stream_dedup_horizon(spark, sample_dir))
    assert_within_horizon_limits({row[:3]: row[4] for row in result}, sample_dir)
    assert [row[:4] for row in result] == sql_rows(
        f"""SELECT username, event_type, exact_time, count(*)
            FROM ({consumers_sql.VALID_MESSAGES}) GROUP BY ALL""",
        sample_dir,
    )


@pytest.mark.parametrize("partitions", [2, 16])
def test_backlog_is_drained_in_bounded_ordered_batches(
    spark, awkward_dir, configure, many_partitions, partitions
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    rows = collect_rows(consumers.stream_rate_limit(spark, awkward_dir))
    assert [row[:3] for row in rows] == sql_rows(
        "SELECT msg_partition, msg_offset, coalesce(octet_length(payload), 0) FROM topic_messages",
        awkward_dir,
    )
    batch_numbers = [batch_no for *_, batch_no in rows]
    assert batch_numbers == sorted(batch_numbers)
    assert max(Counter(batch_numbers).values()) <= math.ceil(len(rows) / 5)


def test_batch_limit_cannot_change_while_batch_is_incomplete(messages, runner):
    with pytest.raises(Exception, match="division by zero"):
        runner.run(messages, lambda batch, step: 1 / 0)
    with pytest.raises(ValueError, match="finish the stopped batch"):
        StreamRunner(runner.checkpoint, limit=BatchLimit(3, POSITION_COLUMNS)).run(
            messages, print
        )

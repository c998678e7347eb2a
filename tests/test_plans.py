"""Test physical plan properties that only matter at scale."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from eventkeep.operators import objects
from eventkeep.operators.archival import find_inactive_users
from eventkeep.operators.joins import lookup
from eventkeep.plans.event_store import raw_event_table, store_raw_events
from eventkeep.queries import activity, archival, audit, consumers, retention
from eventkeep.queries import objects as object_queries
from eventkeep.queries.workspace import read
from eventkeep.schemas import BUCKET_OBJECTS, USER_DOCS, USER_EVENTS
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_against_aggregate_uses_skew_join(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    join_key = F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id"))
    skewed_df = spark.range(100_000, numPartitions=8).withColumn("key", join_key)
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
    joined_df.toArrow()
    assert "skew=true" in get_physical_plan(joined_df)


def test_payload_is_parsed_once_regardless_of_filters(spark, sample_dir):
    assert (
        get_physical_plan(consumers.message_logins(spark, sample_dir)).count(
            "parseJson"
        )
        == 1
    )


def test_retention_avoids_joins_and_reads_only_two_columns(spark, sample_dir):
    plan = get_physical_plan(retention.retention_7d(spark, sample_dir))
    assert "Join" not in plan
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>" in plan


def test_top_spenders_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        activity.top_spenders(spark, sample_dir)
    )


def test_export_date_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(audit.audit_previous_day(spark, sample_dir))
    assert "GreaterThanOrEqual(changed_at," in plan and "LessThan(changed_at," in plan


def test_registration_cutoff_is_pushed_down_to_nested_column(spark, sample_dir, table):
    live_table = table("live").append(read(spark, sample_dir, USER_DOCS))
    plan = get_physical_plan(find_inactive_users(live_table.read(), archival.RULE))
    assert "LessThanOrEqual(user_info.registration_date," in plan
    assert "user_info:struct<registration_date:timestamp_ntz>" in plan


def test_listings_and_lookups_prune_content_column(spark, sample_dir):
    listing_plan = get_physical_plan(
        objects.list_keys(read(spark, sample_dir, BUCKET_OBJECTS), "reports/")
    )
    assert "StringStartsWith(object_key,reports/)" in listing_plan
    assert "content" not in listing_plan + get_physical_plan(
        object_queries.object_exists(spark, sample_dir)
    )


def test_event_date_filter_prunes_partitions(spark, awkward_dir, tmp_path):
    raw_table = raw_event_table(spark, str(tmp_path))
    store_raw_events(read(spark, awkward_dir, USER_EVENTS), raw_table)
    plan = get_physical_plan(
        raw_table.read().where(F.col("event_date") == date(2024, 7, 1))
    )
    assert (
        "2024-07-01"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )

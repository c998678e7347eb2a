import os
import uuid
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from eventkeep.operators.messages import decode
from eventkeep.operators.relay_health import find_offset_gaps
from eventkeep.schemas import LOGIN_OUTBOX
from eventkeep.sources.database import Database
from tests.support import at, collect_column, collect_rows

NOON = at("2024-07-01 12:00:00.000001")

OUTBOX = [
    ("", "login", NOON, None),
    ("no time", "login", None, False),
    ("sent", "login", NOON, True),
    ("twin", "login", NOON, None),
    ("twin", "login", NOON, False),
    ("twin", "login", NOON, False),
]
NULL_USERNAME_ROW = (None, "login", NOON, False)
MESSAGES = [
    (None, 1719835200.000001),
    ("twin", 1719835200.000001),
    ("twin", 1719835200.000001),
]
EXPECTED_SENT_FLAGS = [
    (None, True),
    ("", None),
    ("no time", False),
    ("sent", True),
    *[("twin", True)] * 3,
]


class BrokenTopic:
    def publish(self, messages):
        raise ConnectionError("the broker is down")


@pytest.fixture
def outbox(spark, table):
    return table("outbox").append(
        spark.createDataFrame([*OUTBOX, NULL_USERNAME_ROW], LOGIN_OUTBOX.schema)
    )


@pytest.fixture
def database(spark, tmp_path):
    """Create an in-memory Derby database with an empty outbox table."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    db = Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    db.execute(
        "CREATE TABLE outbox (username VARCHAR(50), event_type VARCHAR(50), "
        "event_time TIMESTAMP, sent_to_kafka BOOLEAN)"
    )
    return db


@pytest.mark.parametrize("slices", [1, 4, 9])
def test_jdbc_scan_reads_each_row_once_in_balanced_partitions(spark, database, slices):
    outliers = [None, at("1969-12-31 23:59:59.5"), at("2199-01-01")]
    event_times = outliers + [
        NOON + timedelta(seconds=20 * (n // 2)) for n in range(720)
    ]
    source_df = spark.createDataFrame(
        [("a", "b", ts, False) for ts in event_times], LOGIN_OUTBOX.schema
    )
    database.insert("outbox", source_df)
    scanned_df = database.scan("outbox", LOGIN_OUTBOX, "event_time", slices)
    assert collect_rows(scanned_df) == collect_rows(source_df)
    partition_sizes = collect_column(
        scanned_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        len(partition_sizes) == slices
        and partition_sizes[-1] < 1.2 * len(event_times) / slices
    )


def test_connection_properties_load_from_settings_and_are_hidden_from_repr(
    spark, configure
):
    # Dummy password used only in this test.
    configure({"spark.eventkeep.jdbc.password": "made-up"})
    database = Database.from_settings(spark, "jdbc:example")
    assert database.properties == {"password": "made-up"} and "made-up" not in repr(
        database
    )

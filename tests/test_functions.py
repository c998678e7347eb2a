from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventkeep.functions import times
from eventkeep.functions.numbers import percent
from eventkeep.functions.text import ascii_lower, file_name, safe_file_name
from tests.support import at


@pytest.fixture
def evaluate(spark):
    return lambda column: spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("part", "total", "expected"),
    [(1, 8, 12), (3, 8, 38), (2, 3, 67), (0, 0, 0), (29, 200, 14)],
)
def test_percent_rounds_half_to_even(evaluate, part, total, expected):
    assert evaluate(percent(F.lit(part), F.lit(total))) == expected


@pytest.mark.parametrize(
    ("moment", "seconds"),
    [
        ("1969-12-31 23:59:59.5", "-0.5"),
        ("2024-03-10 02:30:00.000001", "1710037800.000001"),
        ("2106-02-07 06:28:15.999999", "4294967295.999999"),
    ],
)
def test_epoch_seconds_preserves_microsecond_precision(evaluate, moment, seconds):
    assert evaluate(
        times.epoch_seconds(times.timestamp_literal(at(moment)))
    ) == Decimal(seconds)
    assert evaluate(times.from_epoch_seconds_rounded(F.lit(float(seconds)))) == at(
        moment
    )
    assert evaluate(times.from_epoch_seconds_truncated(F.lit(float(seconds)))) == at(
        moment
    ).replace(microsecond=0)


def test_floor_time_rounds_down_pre_epoch_timestamps(evaluate):
    timestamp = times.timestamp_literal(at("1969-12-31 23:59:59.5"))
    assert evaluate(times.floor_time(timestamp, timedelta(hours=1))) == at(
        "1969-12-31 23:00"
    )


def test_timezone_aware_timestamps_convert_to_utc_ntz(evaluate):
    instant = F.timestamp_seconds(F.lit(1710037800))
    assert evaluate(times.to_utc_ntz(instant)) == at("2024-03-10 02:30")


def test_timestamp_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_literal(datetime(2024, 1, 1, tzinfo=UTC))


@pytest.mark.parametrize(
    ("path", "name"), [("a/b/c.txt", "c.txt"), ("c", "c"), ("a/", "")]
)
def test_file_name(evaluate, path, name):
    assert evaluate(file_name(F.lit(path))) == name


def test_safe_file_names_are_length_limited_unique_and_prevent_path_traversal(spark):
    keys = [
        "a.txt",
        "A.txt",
        "a.txt\n",
        "",
        ".",
        "..",
        "../a",
        "/a",
        "a/b",
        "a-b",
        "ж" * 600,
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key string")
    names = dict(keys_df.select("key", safe_file_name(F.col("key"))).collect())
    assert names["a.txt"] == "a.txt"
    assert len({name.lower() for name in names.values()}) == len(keys)
    for name in names.values():
        assert "/" not in name and name[0] not in "._" and len(name.encode()) <= 255


def test_ascii_lower_preserves_non_ascii_characters(evaluate):
    assert evaluate(ascii_lower(F.lit("AÉЖz"))) == "aÉЖz"

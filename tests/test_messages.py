"""Compare the message codec with Python's JSON parser. The invalid payloads are synthetic."""

import json
import random
from collections import Counter

from eventkeep.operators.messages import decode, to_logins
from eventkeep.queries import relay, relay_sql
from tests.support import at, collect_column, collect_rows, sql_rows

VALID_PAYLOAD = b'{"user": "ann", "event": "login", "timestamp": 1704067207.9}'

EXPECTED_REJECT_REASONS = {
    VALID_PAYLOAD: None,
    b'{"user":"","event":"","timestamp":0}': None,
    b'{"user":"a: b}","event":"\xd0\xb6","timestamp":4294967295}': None,
    b' {"timestamp":1.7E+09, "x":{"user":1,"user":2}, "event": "\\u0436", "user": "\\""}\n': None,
    b'{"user": 1, "user": "last", "event": "e", "timestamp": 1}': None,
    None: "empty",
    b"": "empty",
    b" ": "malformed",
    b"null": "malformed",
    b"[" + VALID_PAYLOAD + b"]": "malformed",
    VALID_PAYLOAD + b" trailing": "malformed",
    VALID_PAYLOAD + b"]": "malformed",
    VALID_PAYLOAD + b", 1": "malformed",
    VALID_PAYLOAD + b", 1] and more": "malformed",
    b"\xef\xbb\xbf" + VALID_PAYLOAD: "malformed",
    VALID_PAYLOAD.replace(b'"', b"'"): "malformed",
    VALID_PAYLOAD.replace(b"}", b",}"): "malformed",
    VALID_PAYLOAD.replace(b"ann", b"\xff"): "malformed",
    VALID_PAYLOAD.replace(b"ann", b"a\tb"): "malformed",
    VALID_PAYLOAD.replace(b"1704067207.9", b"NaN"): "malformed",
    VALID_PAYLOAD.replace(b"1704067207.9", b"01"): "malformed",
    b"{}": "missing_field",
    VALID_PAYLOAD.replace(b"user", b"User"): "missing_field",
    b'{"user": 1, "event": null, "timestamp": -1}': "missing_field",
    b'{"user": 1, "event": "e", "timestamp": -1}': "wrong_type",
    VALID_PAYLOAD.replace(b"1704067207.9", b'"1"'): "wrong_type",
    VALID_PAYLOAD.replace(b"1704067207.9", b"true"): "wrong_type",
    VALID_PAYLOAD.replace(b"1704067207.9", b"-0.5"): "out_of_range",
    VALID_PAYLOAD.replace(b"1704067207.9", b"4294967296"): "out_of_range",
    VALID_PAYLOAD.replace(b"1704067207.9", b"1e999"): "out_of_range",
}


def decode_all(spark, payloads):
    payloads_df = spark.createDataFrame(
        list(enumerate(payloads)), "n int, payload binary"
    )
    rows = collect_rows(
        decode(payloads_df), "n", "reason", "user", "event", "timestamp"
    )
    return [reason or tuple(fields) for _, reason, *fields in rows]


def reference_decode(payload):
    if not payload:
        return "empty"
    try:
        body = json.loads(payload.decode(), parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(body, dict):
        return "malformed"
    user, event, timestamp = fields = tuple(
        map(body.get, ("user", "event", "timestamp"))
    )
    if None in fields:
        return "missing_field"
    if (
        type(user) is not str
        or type(event) is not str
        or type(timestamp) not in (int, float)
    ):
        return "wrong_type"
    return fields if 0 <= timestamp < 2**32 else "out_of_range"


def test_invalid_payloads_get_first_matching_reject_reason(spark):
    expected = [
        reason or reference_decode(payload)
        for payload, reason in EXPECTED_REJECT_REASONS.items()
    ]
    assert decode_all(spark, EXPECTED_REJECT_REASONS) == expected


def test_decode_matches_python_reference_on_fuzzed_payloads(spark):
    rng = random.Random(3)
    payloads = []
    for _ in range(20_000):
        payload = bytearray(VALID_PAYLOAD)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(payload) + 1)
            replacement = rng.choices(
                b'{}[]",:\\ \n\x00\x7f\xffe-+.019n/', k=rng.randint(0, 1)
            )
            payload[offset : offset + rng.randint(0, 1)] = replacement
        payloads.append(bytes(payload))
    assert decode_all(spark, payloads) == [
        reference_decode(payload) for payload in payloads
    ]


def test_payloads_are_standard_json_with_exactly_three_keys(spark, awkward_dir):
    bodies = [
        json.loads(row[0])
        for row in collect_rows(relay.outbox_payloads(spark, awkward_dir))
    ]
    assert {tuple(body) for body in bodies} == {("user", "event", "timestamp")}
    expected = sql_rows(relay_sql.OUTBOX_MESSAGES, awkward_dir)
    assert Counter(tuple(body.values()) for body in bodies) == Counter(expected)


def test_high_precision_timestamps_do_not_round_up_to_next_second(spark):
    timestamps = [
        b"1719835199.999999999",
        b"1719835199.99999999999999",
        b"4294967295.9999999",
    ]
    rows = [
        (VALID_PAYLOAD.replace(b"1704067207.9", timestamp),) for timestamp in timestamps
    ]
    valid_df = decode(spark.createDataFrame(rows, "payload binary")).where(
        "reason IS NULL"
    )
    expected_times = [
        "2024-07-01 11:59:59",
        "2024-07-01 11:59:59",
        "2106-02-07 06:28:15",
    ]
    assert collect_column(to_logins(valid_df), "event_time") == list(
        map(at, expected_times)
    )

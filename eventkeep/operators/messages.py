"""Encode, decode and validate relay messages, and convert them to login table rows.

A message is a UTF-8 JSON object: ``{"user": text, "event": text, "timestamp": epoch seconds}``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.json_values import (
    as_number,
    as_string,
    prevent_filter_pushdown,
    is_missing,
    get_json_field,
    with_json_object,
)
from eventkeep.functions.times import (
    epoch_seconds,
    floor_time,
    from_epoch_seconds_rounded,
    from_epoch_seconds_truncated,
)

POSITION_COLUMNS = ("msg_partition", "msg_offset")
EVENT_KEY = ("username", "event_type", "exact_time")

_FIELDS = ("user", "event", "timestamp")
# Fast path for the publishers' standard layout, without escapes. Nearly every message matches, and
# substring extraction is several times faster than parsing. Other payloads use the JSON parser.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*"'
_SIMPLE_MESSAGE_PATTERN = (
    rf'\A\{{"user": ?{_SIMPLE_STRING_PATTERN}, ?"event": ?{_SIMPLE_STRING_PATTERN}, ?'
    r'"timestamp": ?[1-9]\d{0,15}(\.\d{1,9})?\}\z'
)
# The login table stores timestamps as unsigned 32-bit epoch seconds.
_EPOCH_LIMIT = 2**32
_EXACT_SECONDS_TYPE = "decimal(38, 27)"
_SECOND = timedelta(seconds=1)


def to_messages(outbox: DataFrame) -> DataFrame:
    """Convert outbox rows to message fields. The timestamp is an exact decimal."""
    return outbox.select(
        F.col("username").alias("user"),
        F.col("event_type").alias("event"),
        epoch_seconds(F.col("event_time")).alias("timestamp"),
    )


def encode(messages: DataFrame) -> DataFrame:
    """Serialise message fields to a JSON ``payload``. Null fields are written as JSON null."""
    json_text = F.to_json(F.struct(*_FIELDS), {"ignoreNullFields": "false"})
    return messages.select(json_text.cast("binary").alias("payload"))


def decode(messages: DataFrame) -> DataFrame:
    """Parse each payload into ``user``, ``event`` and ``timestamp``, with a ``reason`` if invalid.

    Invalid payloads never raise. The reason is the first of 'empty', 'malformed', 'missing_field',
    'wrong_type' and 'out_of_range' that applies.
    """
    json_text = F.col("payload").cast("string")
    is_simple = F.col("_is_plain")
    flagged = messages.withColumn(
        "_is_plain",
        F.is_valid_utf8(json_text) & json_text.rlike(_SIMPLE_MESSAGE_PATTERN),
    )
    parsed = with_json_object(flagged, "_body", F.when(~is_simple, json_text))

    json_fields = {f"_{field}": get_json_field("_body", field) for field in _FIELDS}
    timestamp_text = F.btrim(F.substring_index(json_text, ":", -1), F.lit(" }"))
    rounded_seconds = F.when(is_simple, timestamp_text.cast("double")).otherwise(
        as_number(F.col("_timestamp"))
    )
    exact_seconds = F.when(
        is_simple, timestamp_text.try_cast(_EXACT_SECONDS_TYPE)
    ).otherwise(F.try_variant_get("_timestamp", "$", _EXACT_SECONDS_TYPE))
    typed_fields = {
        "user": F.when(is_simple, _extract_quoted_string(json_text, 3)).otherwise(
            as_string(F.col("_user"))
        ),
        "event": F.when(is_simple, _extract_quoted_string(json_text, 7)).otherwise(
            as_string(F.col("_event"))
        ),
        "timestamp": _clamp_to_second(F.col("_rounded"), exact_seconds),
    }
    parse_error = (
        F.when(payload_bytes() == 0, "empty")
        .when(F.isnull("_body"), "malformed")
        .when(
            F.greatest(*(is_missing(F.col(name)) for name in json_fields)),
            "missing_field",
        )
        .otherwise("wrong_type")
    )
    reason = F.when(_any_null(*_FIELDS), parse_error).when(
        ~_is_in_epoch_range(F.col("timestamp")), "out_of_range"
    )
    decoded = (
        parsed.withColumns(json_fields)
        .withColumn("_rounded", rounded_seconds)
        .withColumns(typed_fields)
    )
    return decoded.select(
        *messages.columns, *_FIELDS, prevent_filter_pushdown(reason).alias("reason")
    )


def payload_bytes() -> Column:
    """Return the size of ``payload`` in bytes, or 0 if it is null."""
    return F.zeroifnull(F.length("payload")).cast("bigint")


def to_logins(valid_messages: DataFrame) -> DataFrame:
    """Convert valid messages to login table rows, truncating timestamps to whole seconds."""
    return valid_messages.select(
        F.col("user").alias("username"),
        F.col("event").alias("event_type"),
        from_epoch_seconds_truncated(F.col("timestamp")).alias("event_time"),
    )


def event_key_columns() -> list[Column]:
    """Return a valid message's deduplication key, ignoring JSON whitespace and number notation."""
    seconds = F.col("timestamp")
    return [
        F.col("user").alias("username"),
        F.col("event").alias("event_type"),
        F.when(_is_in_epoch_range(seconds), from_epoch_seconds_rounded(seconds)).alias(
            "exact_time"
        ),
    ]


def with_login_time(events: DataFrame) -> DataFrame:
    """Add the login table's ``event_time`` by flooring ``exact_time`` to a whole second."""
    return events.withColumn("event_time", floor_time(F.col("exact_time"), _SECOND))


def validate_login_rows(outbox: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to outbox rows that violate the login table's constraints."""
    reason = F.when(
        _any_null("username", "event_type", "event_time"), "missing_field"
    ).when(~_is_in_epoch_range(epoch_seconds(F.col("event_time"))), "out_of_range")
    return outbox.withColumn("reason", reason)


def _clamp_to_second(rounded: Column, exact: Column) -> Column:
    """Return the nearest double, or the one below it if it rounded up to the next whole second."""
    is_rounded_up = (rounded == F.rint(rounded)) & (
        exact < rounded.try_cast(_EXACT_SECONDS_TYPE)
    )
    return F.when(is_rounded_up, rounded * (1 - 2.0**-53)).otherwise(rounded)


def _extract_quoted_string(text: Column, opening_quote: int) -> Column:
    return F.substring_index(F.substring_index(text, '"', opening_quote + 1), '"', -1)


def _any_null(*columns: str) -> Column:
    return F.greatest(*(F.isnull(column) for column in columns))


def _is_in_epoch_range(seconds: Column) -> Column:
    return (seconds >= 0) & (seconds < _EPOCH_LIMIT)

"""Validate and split rows. Validation adds a ``reason`` column, which is null for valid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeep.functions.times import epoch_seconds

_UINT32_LIMIT = 2**32


def validate_events(events: DataFrame) -> DataFrame:
    """Add a ``reason`` to events that violate the event store's declared types.

    The reason is the first match among 'null_field', 'bad_number' (``user_id`` or ``points_spent``
    outside the uint32 range) and 'bad_time' (epoch seconds outside the uint32 range).
    """

    def is_out_of_range(value: Column) -> Column:
        return (value < 0) | (value >= _UINT32_LIMIT)

    required_fields = ("user_id", "event_type", "points_spent", "event_time")
    reason = (
        F.when(F.greatest(*map(F.isnull, required_fields)), "null_field")
        .when(
            is_out_of_range(F.col("user_id")) | is_out_of_range(F.col("points_spent")),
            "bad_number",
        )
        .when(is_out_of_range(epoch_seconds(F.col("event_time"))), "bad_time")
    )
    return events.withColumn("reason", reason)


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return validated.where(F.isnull("reason")).drop("reason")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``reason``."""
    return validated.where(F.isnotnull("reason"))

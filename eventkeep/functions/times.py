"""Calendar and epoch arithmetic on UTC ``timestamp_ntz`` values.

Spark's ``date_trunc``, ``unix_micros`` and ``timestamp_seconds`` convert through the session time
zone, which shifts timestamps that fall in a daylight-saving gap. Interval arithmetic avoids this.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    """The current UTC wall-clock time, without a zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """A constant time. ``moment`` is a UTC wall-clock time without a zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"expected a UTC time without a zone, got {timestamp.isoformat()}"
        )
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def start_of_day(day: date) -> Column:
    """Build a timestamp literal for midnight at the start of ``day``."""
    return timestamp_literal(datetime.combine(day, time.min))


def truncate_to_day(column: str) -> Column:
    """Truncate a timestamp column to its date."""
    return F.col(column).cast("date")


def truncate_to_week(column: str) -> Column:
    """Truncate a timestamp or date column to the Monday of its week."""
    return F.trunc(truncate_to_day(column), "week")


def truncate_to_month(column: str) -> Column:
    """Truncate a timestamp or date column to the first day of its month."""
    return F.trunc(truncate_to_day(column), "month")


def add_days(timestamp: Column, days: int) -> Column:
    """Add whole days to a timestamp, preserving the time of day."""
    return timestamp + F.make_dt_interval(F.lit(days))


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal from a timedelta."""
    return F.expr(_MICROSECOND) * (duration // timedelta(microseconds=1))


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, negative for earlier timestamps."""
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch as an exact decimal with six fractional digits."""
    return (timestamp - F.expr(_EPOCH)).cast("decimal(18, 6)")


def from_epoch_seconds_rounded(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp, rounded to the nearest microsecond.

    The fractional part is scaled separately because scaling the full value would lose precision.
    """
    whole_seconds = F.floor(seconds)
    fractional_micros = F.floor((seconds - whole_seconds) * _MICROS_PER_SECOND + 0.5)
    return _from_epoch_micros(whole_seconds * _MICROS_PER_SECOND + fractional_micros)


def from_epoch_seconds_truncated(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp, rounded down to a whole second."""
    return _from_epoch_micros(F.floor(seconds) * _MICROS_PER_SECOND)


def floor_time(timestamp: Column, unit: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``unit`` since the Unix epoch."""
    remainder_micros = F.pmod(
        epoch_micros(timestamp), F.lit(unit // timedelta(microseconds=1))
    )
    return timestamp - F.expr(_MICROSECOND) * remainder_micros


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return _from_epoch_micros(F.unix_micros(timestamp))


def _from_epoch_micros(micros: Column) -> Column:
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros

"""Exact arithmetic on timezone-naive UTC timestamps.

``date_trunc``, ``unix_micros`` and casts interpret a ``TIMESTAMP_NTZ`` in the session time zone,
which shifts events near daylight saving transitions. These functions are independent of that setting.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    format_string,
    hour,
    lit,
    pmod,
    timestamp_micros,
    to_date,
    unix_micros,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_MICROSECOND = timedelta(microseconds=1)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // _MICROSECOND


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL {micros(duration)} MICROSECONDS")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide, rounding towards negative infinity, so pre-epoch timestamps are handled correctly."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def epoch_micros(ts: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", as_column(ts) - expr(_EPOCH), interval(_MICROSECOND))


def from_epoch_micros(time_micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`epoch_micros`."""
    return expr(_EPOCH) + interval(_MICROSECOND) * time_micros


def period_index(ts: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``ts``."""
    return floor_div(epoch_micros(ts), micros(period))


def period_start(ts: Column | str, period: timedelta) -> Column:
    """Truncate ``ts`` to the start of its minute, hour or other ``period``."""
    return from_epoch_micros(period_index(ts, period) * micros(period))


def format_hour_partition(ts: Column | str) -> Column:
    """The clock hour of ``ts`` as text that can name a folder, such as ``2025-03-30T02``."""
    return format_string("%sT%02d", to_date(ts).cast("string"), hour(ts))


def to_instant(ts: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to the ``TIMESTAMP`` type that watermarks require."""
    return timestamp_micros(epoch_micros(ts))


def from_instant(instant: Column | str) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``. Inverse of :func:`to_instant`."""
    return from_epoch_micros(unix_micros(instant))

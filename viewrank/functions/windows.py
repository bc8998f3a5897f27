"""Hopping event-time windows."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, window

from viewrank.functions.times import (
    DAY,
    MINUTE,
    as_column,
    floor_div,
    from_epoch_micros,
    interval,
    micros,
    period_index,
)


@dataclass(frozen=True)
class Hopping:
    """Half-open windows of a fixed ``size`` that start at every multiple of ``advance`` since the Unix epoch.

    The window with index ``n`` starts at ``n * advance``. The size need not be a multiple of the advance.
    """

    size: timedelta
    advance: timedelta

    def __post_init__(self) -> None:
        if self.advance <= timedelta(0):
            raise ValueError(f"the advance must be positive, not {self.advance}")
        if self.advance > self.size:
            raise ValueError(
                f"an advance of {self.advance} exceeds the window size of {self.size}"
            )

    @classmethod
    def tumbling(cls, size: timedelta) -> "Hopping":
        """Create contiguous, non-overlapping windows."""
        return cls(size, size)

    @property
    def overlap(self) -> int:
        """The maximum number of windows that a timestamp can fall into."""
        return -(-self.size // self.advance)

    def first_ending_after(self, time_micros: Column) -> Column:
        """Return the index of the first window that contains ``time_micros``."""
        return floor_div(time_micros - micros(self.size), micros(self.advance)) + 1

    def last_starting_by(self, time_micros: Column) -> Column:
        """Return the index of the last window that contains ``time_micros``."""
        return floor_div(time_micros, micros(self.advance))

    def start(self, index: Column | int) -> Column:
        """Return the start time of the window with the given index."""
        return from_epoch_micros(lit(index).cast("long") * micros(self.advance))

    def number(self, start: Column | str = "window_start") -> Column:
        """Return the index of the window with the given start time. Inverse of :meth:`start`."""
        return period_index(start, self.advance)

    def end(self, start: Column | str = "window_start") -> Column:
        """Return the end time of the window with the given start time."""
        return as_column(start) + interval(self.size)

    def grouping(self, event_time: str) -> Column:
        """Return the equivalent ``F.window`` grouping column for a streaming aggregation."""
        return window(
            event_time,
            f"{micros(self.size)} microseconds",
            f"{micros(self.advance)} microseconds",
        )


# The windows of the published ranking: one minute long, starting every ten seconds.
RANKING_WINDOWS = Hopping(MINUTE, timedelta(seconds=10))

# Allowed lateness: how long a window still accepts views after it ends.
GRACE_PERIOD = MINUTE

# How long a window's totals are retained, measured from its start, before they count towards the all-time peaks.
PEAK_RETENTION = DAY

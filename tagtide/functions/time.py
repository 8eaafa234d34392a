"""Time helpers that use epoch milliseconds, so results are independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, unix_millis

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

# Bounds beyond any real timestamp, with room to add a duration without 64-bit overflow.
MIN_TIMESTAMP_MS = -(2**62)
MAX_TIMESTAMP_MS = 2**62


def received_ms() -> Column:
    """Return a tweet's ingestion time in epoch milliseconds."""
    return unix_millis("received_at")


def created_ms() -> Column:
    """Return a tweet's creation time in epoch milliseconds."""
    return unix_millis("created_at")


def record_ms() -> Column:
    """Return a topic record's producer timestamp in epoch milliseconds."""
    return unix_millis("record_time")


def period_start(timestamp_ms: Column, width_ms: int) -> Column:
    """Return the start of the epoch-aligned period of `width_ms` containing `timestamp_ms`."""
    return timestamp_ms - pmod(timestamp_ms, lit(width_ms))


def period_end(timestamp_ms: Column, width_ms: int) -> Column:
    """Return the end of the period containing `timestamp_ms`, used to label batches and windows."""
    return period_start(timestamp_ms, width_ms) + width_ms


@dataclass(frozen=True)
class TimeRange:
    """A range of batch or window end times, from `after` (exclusive) to `until` (inclusive)."""

    after: int = MIN_TIMESTAMP_MS
    until: int = MAX_TIMESTAMP_MS

    def holds(self, end_col: str) -> Column:
        return (col(end_col) > self.after) & (col(end_col) <= self.until)


ALL_TIME = TimeRange()

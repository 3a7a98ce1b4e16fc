"""Time windows on a timestamp column, labelled by their end.

Batches are tumbling windows [k*d, k*d + d) counted from the Unix epoch, so a
timestamp on a boundary belongs to the window it starts.  Sliding windows of
length L every S put each row in L/S windows.  These are Spark's ``window``
expressions, which streaming aggregations also understand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH = "5 seconds"
SLIDING_LENGTH = "10 seconds"
SLIDING_STEP = "5 seconds"


def tumbling(ts: Column, interval: str = BATCH) -> Column:
    """Struct (start, end) of the tumbling window holding ``ts``."""
    return F.window(ts, interval)


def batch_end(ts: Column, interval: str = BATCH) -> Column:
    """End of the tumbling window holding ``ts``: the batch label."""
    return F.window(ts, interval).end


def sliding(ts: Column, length: str = SLIDING_LENGTH, step: str = SLIDING_STEP) -> Column:
    """Struct (start, end) of each sliding window holding ``ts``; one output row per window."""
    return F.window(ts, length, step)


def hour_end(ts: Column) -> Column:
    """End of the UTC clock hour holding ``ts``."""
    return F.window(ts, "1 hour").end


def minute_end(ts: Column) -> Column:
    """End of the UTC minute holding ``ts``."""
    return F.window(ts, "1 minute").end


def utc_date(ts: Column) -> Column:
    """Calendar day of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour 0..23 of ``ts`` in UTC, whatever the session time zone."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def interval_seconds(interval: str) -> int:
    """Seconds in a 'N unit' interval such as '5 seconds' or '1 hour'."""
    number, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(number) * scale

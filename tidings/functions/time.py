"""Time buckets in UTC (the session time zone must be UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = "10 minutes"


def window_bounds(ts: Column | str, width: str = WINDOW) -> tuple[Column, Column]:
    """Start and end of the epoch-aligned tumbling window holding ``ts``."""
    w = F.window(ts, width)
    return w.start, w.end


def hour_of(ts: Column | str) -> Column:
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def day_of(ts: Column | str) -> Column:
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

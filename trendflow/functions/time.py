"""Event-time columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Milliseconds at 10000-01-01T00:00:00Z; later instants have no timestamp.
MTIME_LIMIT_MS = 253402300800000


def valid_mtime(ms: Column | str = "mtime") -> Column:
    """True where a millisecond epoch time can become a timestamp."""
    col = F.col(ms) if isinstance(ms, str) else ms
    return col.isNotNull() & (col >= 0) & (col < F.lit(MTIME_LIMIT_MS))


def event_time(ms: Column | str = "mtime") -> Column:
    """The UTC instant ``floor(ms / 1000)`` seconds after the epoch.

    Milliseconds are dropped, never rounded, and there is no local-time
    round trip. Null, negative and year-10000-or-later values give null
    instead of failing.
    """
    col = F.col(ms) if isinstance(ms, str) else ms
    return F.when(valid_mtime(col), F.timestamp_seconds(F.floor(col / F.lit(1000))))


def floor_to_seconds(ts: Column | str, seconds: int = 1) -> Column:
    """A timestamp floored to a multiple of ``seconds`` since the epoch (UTC, whatever the session zone)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    if seconds == 1:
        return F.date_trunc("second", col)
    secs = F.floor(F.unix_micros(col) / F.lit(1_000_000 * seconds)) * F.lit(seconds)
    return F.timestamp_seconds(secs)

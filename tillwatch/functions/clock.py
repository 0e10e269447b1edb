"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# JSON options that preserve microsecond precision in timestamps.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def utc_date(timestamp: str) -> str:
    return (
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY // SECOND})))"
    )


def elapsed(start: str, end: str, unit: timedelta) -> str:
    """Return SQL for the signed, fractional duration from ``start`` to ``end`` in ``unit``."""
    return f"((unix_micros({end}) - unix_micros({start})) / {unit // MICROSECOND})"


def shift_timestamp(timestamp: str, offset: timedelta) -> str:
    """Return SQL that adds exactly ``offset``. Adding an interval would be affected by DST."""
    return f"timestamp_micros(unix_micros({timestamp}) + {offset // MICROSECOND})"


# Day index of a ledger step. Each step is one hour.
DAY_NO = f"int(floor(step / {DAY // HOUR}))"

# Milliseconds from sending a transaction to scoring it.
LATENCY_MS = elapsed("event_timestamp", "scored_at", MILLISECOND)

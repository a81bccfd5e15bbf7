"""Timestamp parsing and helpers for lookback windows, relative to either the poll time or a job's as-of time."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full date, optionally followed by a time with seconds, an optional fraction and an optional UTC offset.
ISO_TIME = r"\A *(?!0000)\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)? *\z"

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def read_time(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a timestamp; null if invalid. Values without a time zone are treated as UTC.

    The format is validated first because Spark's cast parses "2025" as January 1 and "10:00" as a time today.
    """
    return F.when(F.rlike(text, F.lit(ISO_TIME)), F.try_to_timestamp(text))


def duration_ms(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in milliseconds, truncated toward zero; negative if ``end`` precedes ``start``."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1000)
    )


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to a Spark interval literal."""
    return F.expr(f"INTERVAL {duration.total_seconds():f} SECONDS")


def in_lookback(
    timestamp: Column | str, hours: int, *, keep_missing: bool = False
) -> Column:
    """Return whether ``timestamp`` is at most ``hours`` older than the row's poll time (``fetched_at``)."""
    age_micros = F.unix_micros("fetched_at") - F.unix_micros(timestamp)
    return F.coalesce(
        age_micros <= hours * HOUR // timedelta(microseconds=1), F.lit(keep_missing)
    )

"""UTC calendar buckets that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_seconds(
        _units_since_epoch(timestamp, _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        _units_since_epoch(timestamp, _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    date = to_utc_date(timestamp)
    return F.date_sub(date, F.weekday(date))


def _units_since_epoch(timestamp: Column | str, unit_seconds: int) -> Column:
    return F.floor(F.unix_seconds(timestamp) / unit_seconds)

"""Event-time keys computed by epoch arithmetic, so results never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
#: First and last second of the years that timestamps can hold: 1 and 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole_seconds(epoch_seconds: Column | str) -> Column:
    """Floored seconds; null outside the years 1 to 9999, which includes times in finer units."""
    seconds = F.floor(_col(epoch_seconds))
    return F.when(_col(epoch_seconds).between(FIRST_SECOND, LAST_SECOND + 0.999999), seconds)


def event_time(epoch_seconds: Column | str) -> Column:
    """Whole-second UTC timestamp from fractional epoch seconds (floored); null if out of range."""
    return F.timestamp_seconds(_whole_seconds(epoch_seconds))


def epoch_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of floor(epoch seconds); null if out of range."""
    return F.date_from_unix_date(
        F.floor(_whole_seconds(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    )


def minute_of_day(ts: Column | str) -> Column:
    """Minutes since UTC midnight."""
    return (F.pmod(F.unix_seconds(_col(ts)), F.lit(SECONDS_PER_DAY)) / F.lit(60)).cast("int")


def windows_per_day(window_minutes: int) -> int:
    if window_minutes <= 0 or 1440 % window_minutes:
        raise ValueError("the window length must divide a day (1440 minutes)")
    return 1440 // window_minutes


def date_parts(prefix: str, ts: Column | str) -> list[Column]:
    """``{prefix}_year``, ``{prefix}_month``, ``{prefix}_day`` of a timestamp, in UTC."""
    day = utc_date(ts)
    return [
        F.year(day).alias(f"{prefix}_year"),
        F.month(day).alias(f"{prefix}_month"),
        F.dayofmonth(day).alias(f"{prefix}_day"),
    ]

"""Time arithmetic: instants, hour floors and report windows.

A report for ``as_of`` covers six whole hours that end one complete hour
before the hour of ``as_of``: at 18:30 it is 11:00 to 17:00. The clock is
never read here; ``as_of`` is always an argument.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_HOURS = 6
LAG_HOURS = 1


def utc_instant(value: str | datetime) -> datetime:
    """An aware UTC datetime from ISO text or a datetime; zone-less input is UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts(value: str | datetime) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the process time zone."""
    return F.lit(utc_instant(value))


def floor_hour_value(value: str | datetime) -> datetime:
    instant = utc_instant(value)
    return instant.replace(minute=0, second=0, microsecond=0)


def report_window(
    as_of: str | datetime, hours: int = REPORT_HOURS, lag_hours: int = LAG_HOURS
) -> tuple[datetime, datetime]:
    """``(H - lag - hours, H - lag)`` with ``H`` = ``as_of`` floored to the hour."""
    end = floor_hour_value(as_of) - timedelta(hours=lag_hours)
    return end - timedelta(hours=hours), end


def floor_hour(col: Column) -> Column:
    """The hour of a timestamp column (session time zone must be UTC)."""
    return F.date_trunc("hour", col)


def report_window_start(as_of: Column, hours: int = REPORT_HOURS, lag_hours: int = LAG_HOURS) -> Column:
    return floor_hour(as_of) - F.expr(f"INTERVAL {hours + lag_hours} HOURS")


def report_window_end(as_of: Column, lag_hours: int = LAG_HOURS) -> Column:
    return floor_hour(as_of) - F.expr(f"INTERVAL {lag_hours} HOURS")


def in_half_open(col: Column, start: str | datetime, end: str | datetime) -> Column:
    """``start <= col < end``; null fails."""
    return (col >= ts(start)) & (col < ts(end))


def in_closed(col: Column, start: str | datetime, end: str | datetime) -> Column:
    """``start <= col <= end``, both ends included; empty when ``start > end``."""
    return col.between(ts(start), ts(end))


def hour_label(col: Column) -> Column:
    """The ``HH:mm`` label the service shows for a window bound."""
    return F.date_format(col, "HH:mm")


def hours_between(start: str | datetime, end: str | datetime) -> list[datetime]:
    """The whole hours ``start, start+1h, ... < end``."""
    first, last = utc_instant(start), utc_instant(end)
    out = []
    while first < last:
        out.append(first)
        first += timedelta(hours=1)
    return out

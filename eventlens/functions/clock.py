"""Arithmetic on ``TIMESTAMP_NTZ`` values, which are treated as UTC throughout the library.

These functions do not depend on the session time zone, so results are the same in every session.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{duration // MICROSECOND} microseconds"


def elapsed(start: str, end: str, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, rounded toward negative infinity."""
    return expr(_elapsed_sql(start, end, unit))


def period_number(timestamp: str, width: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``, counting periods of ``width`` from the epoch."""
    return elapsed(EPOCH, timestamp, width)


def period_start(period_index: str, width: timedelta) -> Column:
    """Return the start timestamp of a period; the inverse of :func:`period_number`."""
    return expr(f"{EPOCH} + {_interval_sql(width)} * ({period_index})")


def floor_time(timestamp: str, width: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its period."""
    return period_start(_elapsed_sql(EPOCH, timestamp, width), width)


def to_instant(timestamp: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to the ``TIMESTAMP`` type that watermarks require."""
    return timestamp_micros(period_number(timestamp, MICROSECOND))


def from_instant(instant: str) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``; the inverse of :func:`to_instant`."""
    return period_start(f"unix_micros({instant})", MICROSECOND)


def _interval_sql(duration: timedelta) -> str:
    return f"INTERVAL '{duration // SECOND}.{duration.microseconds:06d}' SECOND"


def _elapsed_sql(start: str, end: str, unit: timedelta) -> str:
    micros = f"((({end}) - ({start})) div {_interval_sql(MICROSECOND)})"
    unit_micros = unit // MICROSECOND
    return (
        micros
        if unit_micros == 1
        else f"({micros} - pmod({micros}, {unit_micros})) div {unit_micros}"
    )

"""Time formatting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_micros(ts: Column) -> Column:
    """ISO text with six fractional digits: ``yyyy-MM-ddTHH:mm:ss.ffffff``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def iso_compact(ts: Column) -> Column:
    """ISO text that adds ``.ffffff`` only when the microseconds are not zero."""
    micros = F.unix_micros(ts) % 1_000_000
    return F.when(micros == 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(iso_micros(ts))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6

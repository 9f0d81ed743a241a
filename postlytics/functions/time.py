"""UTC calendar days and hours that do not depend on the session time zone.

Reports are defined on UTC days and hours. ``to_date`` and ``date_trunc``
follow the session's time zone, so these helpers work on epoch
microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its whole UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))

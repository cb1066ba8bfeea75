"""Days and hours in UTC, whatever the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
_EPOCH = dt.date(1970, 1, 1)


def utc_date(time: str) -> Column:
    """The UTC day of a timestamp column."""
    days = F.floor(F.unix_micros(time) / DAY_MICROS)
    return F.date_add(F.lit(_EPOCH), days.cast("int"))


def utc_hour(time: str) -> Column:
    """The start of the UTC hour of a timestamp column."""
    hours = F.floor(F.unix_micros(time) / HOUR_MICROS)
    return F.timestamp_micros(hours.cast("long") * HOUR_MICROS)

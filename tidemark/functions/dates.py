"""Calendar arithmetic."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECOND = datetime.timedelta(microseconds=1)
_MICROSECONDS_PER_DAY = datetime.timedelta(days=1) // _MICROSECOND


def local_date(timestamp: Column | str, utc_offset: datetime.timedelta) -> Column:
    """Return the date of ``timestamp`` at ``utc_offset``, regardless of the session time zone."""
    local_micros = F.unix_micros(timestamp) + utc_offset // _MICROSECOND
    midnight_micros = local_micros - F.pmod(local_micros, F.lit(_MICROSECONDS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROSECONDS_PER_DAY).cast("int"))


def local_midnight(
    date: datetime.date, utc_offset: datetime.timedelta, days: int = 0
) -> Column:
    """Return the start-of-day timestamp for ``date`` plus ``days`` at ``utc_offset``."""
    since_epoch = (
        date - datetime.date(1970, 1, 1) + datetime.timedelta(days) - utc_offset
    )
    return F.timestamp_micros(F.lit(since_epoch // _MICROSECOND))


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return the month, quarter and year of a date, keyed by column name."""
    return {"month": F.month(date), "quarter": F.quarter(date), "year": F.year(date)}

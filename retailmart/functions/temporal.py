"""Time expressions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailmart import settings

_ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp_text(c: str | Column) -> Column:
    """Text 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' naming a real calendar time
    becomes a TIMESTAMP_NTZ; any other text (other layouts, junk) is NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE_TIME), c.try_cast("timestamp_ntz"))


def epoch_seconds_to_ntz(c: str | Column, limit: int = settings.MAX_EPOCH_SECONDS) -> Column:
    """Unix seconds as a wall-clock TIMESTAMP_NTZ in UTC; NULL when the value is
    NULL or its magnitude exceeds ``limit`` (so milliseconds become NULL).

    Built by adding a day-time interval to the epoch, which involves no zone.
    """
    c = _col(c)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(c.between(-limit, limit), epoch + F.make_dt_interval(secs=c))


def floor_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, floored: 23:00 to 01:00 the next
    day is 0, 10:00 to 08:00 the same day is -1.  NULL if either is NULL."""
    secs = F.timestamp_diff("SECOND", _col(start), _col(end))
    return F.floor(secs / F.lit(86400)).cast("long")

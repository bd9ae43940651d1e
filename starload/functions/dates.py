"""Date expressions: calendar parts and the UTC day of a timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def date_parts(d: str | Column) -> list[Column]:
    """Month, Day and Year of a date, as BIGINT columns named like the calendar dimension."""
    d = F.col(d) if isinstance(d, str) else d
    return [
        F.month(d).cast("bigint").alias("Month"),
        F.dayofmonth(d).cast("bigint").alias("Day"),
        F.year(d).cast("bigint").alias("Year"),
    ]

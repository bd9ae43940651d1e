"""The calendar dimension, generated on the executors from a row range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import date_parts

DEFAULT_START = dt.date(2024, 12, 1)
DEFAULT_END = dt.date(2025, 12, 31)


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def date_dimension(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included: ``Date, Month, Day, Year``.

    ``start > end`` gives no rows (a bare ``sequence`` would count backwards).
    """
    s, e = _as_date(start), _as_date(end)
    days = max(0, (e - s).days + 1)
    d = F.date_add(F.lit(s), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("Date")).select("Date", *date_parts("Date"))

"""Set-number parsing: ``<LETTERS?><digits>-<digits>``, e.g. ``6080-1`` or ``SW31234-1``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case ASCII prefix (optional), the number, a dash, the version.
SET_NUMBER_PATTERN = r"^([A-Z]*)([0-9]+)-([0-9]+)$"


def normalized(raw: str | Column) -> Column:
    """The raw value with outer white space removed."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.regexp_replace(raw, r"^\s+|\s+$", "")


def is_valid(norm: Column) -> Column:
    return norm.rlike(SET_NUMBER_PATTERN)


def parts(norm: Column) -> list[Column]:
    """prefix, number (BIGINT) and version (INT) of a valid normalized set number; null otherwise,
    and where a number does not fit its type."""
    ok = is_valid(norm)
    return [
        F.when(ok, F.regexp_extract(norm, SET_NUMBER_PATTERN, 1)).alias("prefix"),
        F.when(ok, F.regexp_extract(norm, SET_NUMBER_PATTERN, 2).try_cast("bigint")).alias("number"),
        F.when(ok, F.regexp_extract(norm, SET_NUMBER_PATTERN, 3).try_cast("int")).alias("version"),
    ]

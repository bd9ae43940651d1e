"""Column expressions over landing paths ``<Source>/<Dataset>/<YYYY>/<MM>/<DD>/<file>[/<part>]``.

Landing directories are plain ``YYYY/MM/DD`` folders, not ``key=value`` partitions, so Spark cannot prune
them itself; these expressions turn a path into its parts so that the listing can be filtered as data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.schemas import SOURCE_FORMATS

# Dataset names containing this word get an underscore after their first nine characters.
INVENTORY_MARKER = "Inventory"
INVENTORY_SPLIT = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_first(path: str | Column, sep: str = "/") -> Column:
    """The text before the first ``sep``, or the whole value when it has none."""
    return F.substring_index(_col(path), sep, 1)


def segments(path: str | Column) -> Column:
    """The path split on ``/``."""
    return F.split(_col(path), "/")


def segment(path: str | Column, i: int) -> Column:
    """The ``i``-th segment (0-based), null when the path is shorter."""
    return F.get(segments(path), i)


# Segments 3 to 5 of a landing path: a four-digit year, then month and day with one or two digits.
_DATED = r"^[^/]*/[^/]*/([0-9]{4}/[0-9]{1,2}/[0-9]{1,2})(?:/|$)"
# Month and day segments of exactly two digits.
_PADDED = r"^[^/]*/[^/]*/[^/]*/[0-9]{2}/[0-9]{2}(?:/|$)"
# A last segment starting with an underscore or a dot.
_MARKER = r"(?:^|/)[_.][^/]*$"


def path_date(path: str | Column) -> Column:
    """The date of segments 3 to 5 read as year, month, day, padded or not; null when not a valid date."""
    ymd = F.regexp_extract(_col(path), _DATED, 1)
    return F.when(ymd != "", F.try_to_date(ymd, "yyyy/M/d"))


def is_padded(path: str | Column) -> Column:
    """True when the month and day segments have two digits each."""
    return _col(path).rlike(_PADDED)


def is_marker(path: str | Column) -> Column:
    """True when the last segment starts with ``_`` or ``.`` (``_SUCCESS``, ``.tmp`` files in flight)."""
    return _col(path).rlike(_MARKER)


def dated_prefix(day) -> Column:
    """``YYYY/MM/DD`` of a date, zero-padded, as the landing zone writes it."""
    return F.date_format(F.lit(day).cast("date") if not isinstance(day, Column) else day, "yyyy/MM/dd")


def derive_file_name(
    source: str | Column,
    dataset: str | Column,
    formats: Mapping[str, str] = SOURCE_FORMATS,
    overrides: Mapping[tuple[str, str], str] | None = None,
) -> Column:
    """The file name a dataset lands as.

    The name is lower-cased; a name containing ``Inventory`` (case-sensitive) gets an underscore after its
    ninth character (``InventoryParts`` -> ``inventory_parts``). The extension follows the source's format.
    An entry of ``overrides`` keyed by ``(source, dataset)`` replaces the rule for that dataset.
    """
    src, ds = _col(source), _col(dataset)
    base = F.when(
        ds.contains(INVENTORY_MARKER),
        F.concat(
            F.lower(F.substring(ds, 1, INVENTORY_SPLIT)),
            F.lit("_"),
            F.lower(F.substring(ds, INVENTORY_SPLIT + 1, 1 << 20)),
        ),
    ).otherwise(F.lower(ds))
    ext_map = F.create_map(*[x for k, v in formats.items() for x in (F.lit(k), F.lit("." + v))])
    name = F.concat(base, ext_map[src])
    for (o_src, o_ds), o_name in (overrides or {}).items():
        name = F.when((src == o_src) & (ds == o_ds), F.lit(o_name)).otherwise(name)
    return name


def file_name_for(source: str, dataset: str, formats: Mapping[str, str] = SOURCE_FORMATS,
                  overrides: Mapping[tuple[str, str], str] | None = None) -> str:
    """:func:`derive_file_name` for one (source, dataset) on the driver, to name a path to probe."""
    if overrides and (source, dataset) in overrides:
        return overrides[(source, dataset)]
    if INVENTORY_MARKER in dataset:
        base = dataset[:INVENTORY_SPLIT].lower() + "_" + dataset[INVENTORY_SPLIT:].lower()
    else:
        base = dataset.lower()
    return base + "." + formats.get(source, "")

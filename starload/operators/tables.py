"""Table maintenance on plain Parquet tables: create-only and checked writes, CTAS, added columns,
positional inserts, type-1 refreshes, insert-only merges and scalar updates.

Parquet has no transaction log, so whole-table replacements are *staged*: the new rows are written to
a fresh sibling directory and the catalog entry is then pointed at it with ``ALTER TABLE ... SET
LOCATION``. Readers see the old rows or the new ones, never an empty table, and a failed write leaves the
table as it was. Old directories are left in place for a retention job; nothing here deletes data that
another run wrote. One writer per table is assumed.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.workspace import delete_own_dir, has_data, move_dir


class TableExistsError(RuntimeError):
    """A create-only write found a table or data at its target."""


class SchemaChangeError(RuntimeError):
    """An overwrite would change the stored schema and the caller did not allow it."""


class AmbiguousMatchError(RuntimeError):
    """An update found several source rows for one key."""


class ScalarTooManyRowsError(RuntimeError):
    """A scalar query meant to return at most one row returned more."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def schema_changes(old: T.StructType, new: T.StructType) -> dict[str, list[str]]:
    """Columns added, removed or retyped between two schemas (names compare case-sensitively)."""
    o, n = dict(_shape(old)), dict(_shape(new))
    return {
        "added": sorted(set(n) - set(o)),
        "removed": sorted(set(o) - set(n)),
        "retyped": sorted(k for k in set(o) & set(n) if o[k] != n[k]),
    }


def write_create_only(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a new table at ``path``; fail, writing nothing, if anything is already there."""
    spark = df.sparkSession
    if has_data(spark, path):
        raise TableExistsError(f"a table already exists at {path}")
    df.write.format(fmt).mode("errorifexists").save(path)


def require_same_schema(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Fail when the table at ``path``, if there is one, has other columns than ``df``."""
    if has_data(spark, path):
        current = spark.read.format(fmt).load(path).schema
        changes = schema_changes(current, df.schema)
        if any(changes.values()) or _shape(current) != _shape(df.schema):
            raise SchemaChangeError(f"schema of {path} would change: {changes}")


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet", allow_schema_change: bool = False) -> None:
    """Replace the table at ``path`` with ``df``, refusing a changed schema unless allowed.

    The schemas are compared before anything is written, so a refused overwrite leaves the table intact.
    """
    if not allow_schema_change:
        require_same_schema(df.sparkSession, df, path, fmt)
    df.write.format(fmt).mode("overwrite").save(path)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def create_table_as(spark: SparkSession, df: DataFrame, table: str, location: str, fmt: str = "parquet") -> None:
    """Create the database if needed and an external table at ``location`` holding ``df``'s rows.

    Fails, changing nothing, when the table already exists or the location is not empty.
    """
    database = table.split(".")[0] if "." in table else None
    if database:
        ensure_database(spark, database)
    if spark.catalog.tableExists(table):
        raise TableExistsError(f"table {table} already exists")
    if has_data(spark, location):
        raise TableExistsError(f"location {location} is not empty")
    df.write.format(fmt).mode("errorifexists").option("path", location).saveAsTable(table)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"{table} has no location")
    return rows[0]["data_type"]


_TAGGED = re.compile(r"\.v(?P<tag>[0-9A-Za-z_-]+)~[0-9a-f]+$")


def _next_version(location: str, tag: str | None = None) -> str:
    base = _TAGGED.sub("", location.rstrip("/"))
    return f"{base}.v{tag or time.time_ns()}~{uuid.uuid4().hex[:8]}"


def version_tag(location: str) -> str | None:
    """The tag a staged directory was written under, or None for an untagged location."""
    m = _TAGGED.search(location.rstrip("/"))
    return m.group("tag") if m else None


def stage_rows(spark: SparkSession, table: str, df: DataFrame, fmt: str = "parquet", tag: str | None = None) -> str:
    """Write ``df``, shaped as ``table``, to a new directory beside the table's location; the table is
    not touched. A failed write removes its own partial directory."""
    target = spark.table(table)
    ordered = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    staged = _next_version(table_location(spark, table), tag)
    try:
        ordered.write.format(fmt).mode("errorifexists").save(staged)
    except Exception:
        delete_own_dir(spark, staged)
        raise
    return staged


def switch_location(spark: SparkSession, table: str, location: str) -> None:
    """Point ``table`` at a staged directory; the next read sees its rows."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {table}")


def switch_locations(spark: SparkSession, locations: Mapping[str, str]) -> None:
    """Point every table at its new directory, in order; if one cannot be switched, none is."""
    before = {table: table_location(spark, table) for table in locations}
    try:
        for table, location in locations.items():
            switch_location(spark, table, location)
    except Exception:
        for table, location in before.items():
            switch_location(spark, table, location)
        raise


@contextmanager
def replaced_directories(spark: SparkSession, new: Mapping[str, str], keep: Mapping[str, str]) -> Iterator[None]:
    """Move staged directories into the places of others, whose old contents move to ``keep``.

    Both mappings have the replaced paths as keys. Nothing is copied or deleted. If a move or the block fails,
    every directory returns to where it was.
    """
    moves: list[tuple[str, str]] = []

    def move(source: str, target: str) -> None:
        move_dir(spark, source, target)
        moves.append((source, target))

    try:
        for path, staged in new.items():
            if has_data(spark, path):
                move(path, keep[path])
            move(staged, path)
            spark.catalog.refreshByPath(path)
        yield
    except Exception:
        for source, target in reversed(moves):
            move_dir(spark, target, source)
        for path in new:
            spark.catalog.refreshByPath(path)
        raise


def replace_table_rows(spark: SparkSession, table: str, df: DataFrame, fmt: str = "parquet", tag: str | None = None) -> str:
    """Staged replacement: write ``df`` beside the table, then point the table at the new directory.

    ``df`` may read ``table`` itself: the old files stay untouched until the switch.
    """
    staged = stage_rows(spark, table, df, fmt, tag)
    switch_location(spark, table, staged)
    return staged


def add_columns(spark: SparkSession, table: str, columns: Sequence[tuple[str, str]]) -> None:
    """Add typed columns at the end; existing rows read null in them."""
    spec = ", ".join(f"`{n}` {t}" for n, t in columns)
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")


def insert_select(spark: SparkSession, table: str, df: DataFrame, columns: Sequence[str] | None = None) -> None:
    """Append ``df``'s rows by position, to all columns or to the listed ``columns`` (others get null)."""
    view = f"__insert_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    try:
        target = f"{table} ({', '.join(f'`{c}`' for c in columns)})" if columns else table
        spark.sql(f"INSERT INTO {target} SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def scd1_refresh(spark: SparkSession, table: str, df: DataFrame, fmt: str = "parquet") -> str:
    """Type-1 refresh: the table's rows become ``df``'s in one staged step; vanished keys disappear."""
    return replace_table_rows(spark, table, df, fmt)


def matching_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target's keys that also occur in ``source``.

    The semi join against the source's distinct non-null keys lets Spark broadcast them when they are
    small (a day against a long history), so the target's keys are filtered where they are read
    instead of being shuffled; otherwise both sides are shuffled as before.
    """
    wanted = source.select(*keys).where(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    ).distinct()
    return target.select(*keys).join(wanted, list(keys), "left_semi")


def new_rows_for_merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Column],
) -> DataFrame:
    """Source rows whose key matches no target row (plain ``=``: a null key never matches), shaped as
    the target with ``defaults`` for columns the source lacks. Only the target's key columns are read,
    and only those the source touches take part in the anti join.
    """
    existing = matching_keys(target, source, keys)
    fresh = source.join(existing, [source[k] == existing[k] for k in keys], "left_anti")
    cols = []
    for f in target.schema.fields:
        if f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        elif f.name in source.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return fresh.select(*cols)


def merge_insert_only(
    spark: SparkSession,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Column],
) -> None:
    """``MERGE ... WHEN NOT MATCHED THEN INSERT``: append unmatched source rows; matched rows stay as they are.

    The source is not de-duplicated: a new key seen twice is inserted twice.
    """
    rows = new_rows_for_merge(spark.table(table), source, keys, defaults)
    rows.write.insertInto(table)


def checked_scalar(scalar: DataFrame) -> Column:
    """A scalar-subquery column over a one-column query, after checking it returns at most one row.

    The check runs before any write; two rows raise even when they are equal.
    """
    if len(scalar.columns) != 1:
        raise ValueError("a scalar query must return exactly one column")
    n = scalar.limit(2).count()
    if n > 1:
        raise ScalarTooManyRowsError("scalar query returned more than one row")
    if n == 0:
        return F.lit(None).cast(scalar.schema.fields[0].dataType)
    return scalar.scalar()


def update_from_scalar(spark: SparkSession, table: str, column: str, scalar: DataFrame, fmt: str = "parquet") -> None:
    """``UPDATE t SET column = (SELECT ...)`` on every row, as a staged rewrite; fails on two rows."""
    value = checked_scalar(scalar)
    current = spark.table(table)
    replace_table_rows(spark, table, current.withColumn(column, value), fmt)


def matched_update(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``MERGE ... WHEN MATCHED THEN UPDATE``: ``target`` with ``columns`` taken from the source row of equal keys.

    A null key matches nothing, and a null in the source keeps the target's value. Rows are neither added nor
    lost: a source with two rows for one key fails before anything is written.
    """
    named = source.select(*[F.col(k) for k in keys], *[F.col(c).alias(f"__new_{c}") for c in columns])
    named = named.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    if not named.groupBy(*keys).count().where("count > 1").isEmpty():
        raise AmbiguousMatchError(f"several source rows for one {', '.join(keys)}")
    joined = target.join(named, list(keys), "left")
    types = dict(zip(target.columns, [f.dataType for f in target.schema.fields]))
    return joined.select(*[
        F.coalesce(F.col(f"__new_{c}").cast(types[c]), F.col(c)).alias(c) if c in columns else F.col(c) for c in target.columns])

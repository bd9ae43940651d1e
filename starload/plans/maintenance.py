"""Table-maintenance jobs over the stored snapshots: each writes real tables under a fresh scratch
directory of the shared checkpoint folder, and returns what the tables hold afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import tables as TB
from starload.operators.collections import latest_profile_rows
from starload.operators.catalogue import validate_set_rows
from starload.plans.dimensions import (
    FACT_NULL_COLUMNS,
    build_ownership_fact,
    item_dimension,
    ownership_rows,
)
from starload.sources.scans import scan_catalog_table, scan_path_table
from starload.sources.tables import read_day, read_table
from starload.workspace import new_name, new_scratch_dir

FIRST_DAY = "2025-01-02"
NEXT_DAY = "2025-01-03"


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def write_create_only(spark: SparkSession, folder: str) -> DataFrame:
    """Write day one's catalogue to a new path, then try day two's over it; the second attempt is refused."""
    path = new_scratch_dir(spark, "create-only")
    outcomes = []
    for attempt, day in enumerate([FIRST_DAY, NEXT_DAY], start=1):
        try:
            TB.write_create_only(read_day(spark, folder, "set_snapshots", day), path)
            outcome = "written"
        except TB.TableExistsError:
            outcome = "failed"
        outcomes.append((attempt, outcome, scan_path_table(spark, path).count()))
    return spark.createDataFrame(outcomes, "attempt int, outcome string, rows bigint")


def write_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace day one's catalogue with day two's, then refuse an overwrite carrying an extra column."""
    path = new_scratch_dir(spark, "overwrite")
    TB.write_create_only(read_day(spark, folder, "set_snapshots", FIRST_DAY), path)
    TB.write_overwrite(read_day(spark, folder, "set_snapshots", NEXT_DAY), path)
    drifted = read_day(spark, folder, "set_snapshots", FIRST_DAY).withColumn("set_url", F.lit("x"))
    try:
        TB.write_overwrite(drifted, path)
    except TB.SchemaChangeError:
        pass
    return scan_path_table(spark, path)


def scan_path_table_report(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue written as a curated table at a path, read back by that path."""
    path = new_scratch_dir(spark, "curated-sets")
    TB.write_create_only(read_table(spark, folder, "set_snapshots"), path)
    return scan_path_table(spark, path)


def scan_catalog_table_report(spark: SparkSession, folder: str) -> DataFrame:
    """Theme snapshots saved as an external warehouse table, read back by name in another letter case."""
    database = new_name("rebuild")
    TB.create_table_as(spark, read_table(spark, folder, "theme_snapshots"), f"{database}.Themes", new_scratch_dir(spark, "themes"))
    return scan_catalog_table(spark, f"{database.upper()}.themes")


def create_table_as(spark: SparkSession, folder: str, day=FIRST_DAY) -> DataFrame:
    """Create a database and the Sets table at an empty location; creating it again is refused."""
    database = new_name("rebuild")
    location = new_scratch_dir(spark, "sets")
    dim = item_dimension(spark, folder, day)
    TB.create_table_as(spark, dim, f"{database}.Sets", location)
    try:
        TB.create_table_as(spark, dim, f"{database}.Sets", location)
        raise AssertionError("a second create must fail")
    except TB.TableExistsError:
        pass
    return scan_catalog_table(spark, f"{database}.sets")


def _fact_table(spark: SparkSession, pages: DataFrame, with_user: bool = True) -> str:
    table = f"{new_name('warehouse')}.OwnedSets"
    fact = build_ownership_fact(pages)
    if not with_user:
        fact = fact.drop("user_id")
    TB.create_table_as(spark, fact, table, new_scratch_dir(spark, "owned-sets"))
    return table


def add_columns(spark: SparkSession, folder: str, day=FIRST_DAY) -> DataFrame:
    """OwnedSets created with user_id and set_num only, then widened by Profile_ID, Date and Price."""
    table = f"{new_name('warehouse')}.OwnedSets"
    rows = ownership_rows(read_day(spark, folder, "collection_pages", day))
    TB.create_table_as(spark, rows, table, new_scratch_dir(spark, "owned-sets"))
    TB.add_columns(spark, table, FACT_NULL_COLUMNS)
    return spark.table(table)


def ownership_fact_table(spark: SparkSession, folder: str, day=FIRST_DAY) -> DataFrame:
    """The initial OwnedSets fact of ``day`` as a warehouse table: created from the flattened pages,
    then widened by the typed Profile_ID, Date and Price columns, which read null."""
    return add_columns(spark, folder, day)


def _sets_table(spark: SparkSession, folder: str, day) -> str:
    table = f"{new_name('warehouse')}.Sets"
    TB.create_table_as(spark, item_dimension(spark, folder, day), table, new_scratch_dir(spark, "sets"))
    return table


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of day one, with day two's join query appended through a target column list."""
    table = _sets_table(spark, folder, FIRST_DAY)
    sets = read_day(spark, folder, "set_snapshots", NEXT_DAY)
    themes = read_day(spark, folder, "theme_snapshots", NEXT_DAY)
    query = sets.join(themes, sets["theme_id"] == themes["id"], "left").select(
        sets["set_num"], sets["name"], sets["year"], sets["num_parts"], themes["name"], sets["img_url"]
    )
    TB.insert_select(spark, table, query, ["SetNumber", "SetName", "CreationYear", "NumberOfParts", "Theme", "ImageURL"])
    return spark.table(table)


def scd1_refresh(spark: SparkSession, folder: str, day=NEXT_DAY) -> DataFrame:
    """Sets of day one replaced in one staged step by the dimension of ``day``."""
    table = _sets_table(spark, folder, FIRST_DAY)
    TB.scd1_refresh(spark, table, item_dimension(spark, folder, day))
    return spark.table(table)


def merge_insert_only(spark: SparkSession, folder: str, day=NEXT_DAY) -> DataFrame:
    """Day one's fact with day two's unseen (user_id, set_num) elements inserted as (null, day, 0.00)."""
    table = _fact_table(spark, read_day(spark, folder, "collection_pages", FIRST_DAY))
    source = ownership_rows(read_day(spark, folder, "collection_pages", day))
    defaults = {"Profile_ID": F.lit(None), "Date": F.lit(_date(day)), "Price": F.lit(0).cast("decimal(10,2)")}
    TB.merge_insert_only(spark, table, source, ["user_id", "set_num"], defaults)
    return spark.table(table)


def update_from_scalar(spark: SparkSession, folder: str, owner: int = 4242, day=NEXT_DAY) -> DataFrame:
    """One owner's first fact with Profile_ID set to the owner's single profile of ``day``.

    Two or more profile rows make the update fail and leave the table as it was.
    """
    pages = read_day(spark, folder, "collection_pages", FIRST_DAY).where(F.col("user_id") == owner)
    table = _fact_table(spark, pages)
    scalar = read_day(spark, folder, "profile_snapshots", day).where(F.col("user_id") == owner).select("user_id")
    try:
        TB.update_from_scalar(spark, table, "Profile_ID", scalar)
    except TB.ScalarTooManyRowsError:
        pass
    return spark.table(table)


def profile_upsert(spark: SparkSession, folder: str, day="2025-01-31", start=FIRST_DAY,
                   mode: str = "fold") -> DataFrame:
    """A profile dimension kept by upsert over the days ``start`` to ``day``, merged in date order:
    each day's best row per user updates a matched user or inserts a new one; users absent from a day
    keep their row.

    ``fold`` (the default) merges the days one at a time on DataFrames (checkpointed every few days) before
    one write; ``daily`` writes the table after every day, as separate daily runs would; ``backlog`` merges
    all days in one aggregation. All three give the same rows.
    """
    profiles = read_table(spark, folder, "profile_snapshots").where(
        F.col("load_date").between(F.lit(_date(start)), F.lit(_date(day)))
    )
    table = f"{new_name('warehouse')}.Profile"
    empty = latest_profile_rows(profiles).limit(0)
    TB.create_table_as(spark, empty, table, new_scratch_dir(spark, "profile"))
    if mode == "backlog":
        upsert_profiles(spark, table, profiles)
        return spark.table(table)
    if mode not in ("fold", "daily"):
        raise ValueError("mode must be 'backlog', 'fold' or 'daily'")
    days = [r["load_date"] for r in profiles.select("load_date").distinct().orderBy("load_date").collect()]
    if mode == "daily":
        for d in days:
            upsert_profiles(spark, table, profiles.where(F.col("load_date") == F.lit(d)))
        return spark.table(table)
    current = spark.table(table)
    for i, d in enumerate(days, start=1):
        current = merge_profiles(current, profiles.where(F.col("load_date") == F.lit(d)))
        if i % _FOLD_CHECKPOINT_EVERY == 0:
            current = current.checkpoint()
    TB.replace_table_rows(spark, table, current)
    return spark.table(table)


_FOLD_CHECKPOINT_EVERY = 7
_PROFILE_ROW = ["user_id", "username", "location", "last_activity", "load_date"]


def merge_profiles(current: DataFrame, rows: DataFrame) -> DataFrame:
    """The profile rows after merging ``rows`` into ``current`` (one row per user, ``last_load_date``).

    A user's row is replaced when ``rows`` hold a later day (or, on the same day, a later last_activity
    or a greater username); new users are inserted and users absent from ``rows`` keep theirs. Rows of
    an earlier day never overwrite a newer profile, so late days change nothing they should not.
    """
    before = current.select(*_PROFILE_ROW[:-1], F.col("last_load_date").alias("load_date"))
    return latest_profile_rows(before.unionByName(rows.select(*_PROFILE_ROW)))


def upsert_profiles(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Merge profile rows on user_id into the profile table (:func:`merge_profiles`) as one staged
    replacement."""
    TB.replace_table_rows(spark, table, merge_profiles(spark.table(table), rows))


def quarantine_set_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows judged one by one: valid rows go to a curated table, the rest to a quarantine
    table with their reasons; both are read back."""
    judged = validate_set_rows(read_table(spark, folder, "set_snapshots"), read_table(spark, folder, "theme_snapshots"))
    clean_path, quarantine_path = new_scratch_dir(spark, "sets-clean"), new_scratch_dir(spark, "sets-quarantine")
    written = judged.checkpoint()
    TB.write_create_only(written.where(F.col("valid")).drop("reasons", "valid"), clean_path)
    TB.write_create_only(written.where(~F.col("valid")).drop("valid"), quarantine_path)
    clean = scan_path_table(spark, clean_path).withColumn("reasons", F.array().cast("array<string>"))
    bad = scan_path_table(spark, quarantine_path)
    cols = ["set_num", "load_date", "file_path", "theme_id", "num_parts", "year", "reasons"]
    return clean.select(*cols).unionByName(bad.select(*cols)).withColumn("valid", F.size("reasons") == 0)


def single_owner_load(spark: SparkSession, folder: str, owner: int = 4242, day=NEXT_DAY) -> DataFrame:
    """The daily load for one owner: merge on set number alone, then stamp
    every row with the owner's single profile of ``day``; two profile rows stop it before any write."""
    scalar = read_day(spark, folder, "profile_snapshots", day).where(F.col("user_id") == owner).select("user_id")
    stamp = TB.checked_scalar(scalar)
    first = read_day(spark, folder, "collection_pages", FIRST_DAY).where(F.col("user_id") == owner)
    table = _fact_table(spark, first, with_user=False)
    source = ownership_rows(read_day(spark, folder, "collection_pages", day).where(F.col("user_id") == owner)).drop("user_id")
    defaults = {"Profile_ID": F.lit(None), "Date": F.lit(_date(day)), "Price": F.lit(0).cast("decimal(10,2)")}
    TB.merge_insert_only(spark, table, source, ["set_num"], defaults)
    TB.replace_table_rows(spark, table, spark.table(table).withColumn("Profile_ID", stamp))
    return spark.table(table)


# The results stated in SQL over the stored tables; the tests compare each job with its statement.

SCAN_PATH_TABLE_SQL = "SELECT * FROM set_snapshots"

SCAN_CATALOG_TABLE_SQL = "SELECT * FROM theme_snapshots"

WRITE_OVERWRITE_SQL = "SELECT * FROM set_snapshots WHERE load_date = DATE '2025-01-03'"

MERGE_INSERT_ONLY_SQL = """
WITH t AS (SELECT p.user_id, u.e.set.set_num AS set_num FROM collection_pages p, UNNEST(p.results) AS u(e)
           WHERE p.load_date = DATE '2025-01-02'),
s AS (SELECT p.user_id, u.e.set.set_num AS set_num FROM collection_pages p, UNNEST(p.results) AS u(e)
      WHERE p.load_date = DATE '2025-01-03')
SELECT user_id, set_num, CAST(NULL AS BIGINT), CAST(NULL AS DATE), CAST(NULL AS DECIMAL(10,2)) FROM t
UNION ALL
SELECT user_id, set_num, CAST(NULL AS BIGINT), DATE '2025-01-03', CAST(0 AS DECIMAL(10,2)) FROM s
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = s.user_id AND t.set_num = s.set_num)
"""

SCD1_REFRESH_SQL = """
SELECT s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear, s.num_parts AS NumberOfParts,
       t.name AS Theme, s.img_url AS ImageURL
FROM set_snapshots s LEFT JOIN theme_snapshots t ON t.load_date = s.load_date AND t.id = s.theme_id
WHERE s.load_date = DATE '2025-01-03'
"""

INSERT_SELECT_SQL = """
SELECT s.set_num, s.name, s.year, s.num_parts, t.name, s.img_url
FROM set_snapshots s LEFT JOIN theme_snapshots t ON t.load_date = s.load_date AND t.id = s.theme_id
WHERE s.load_date IN (DATE '2025-01-02', DATE '2025-01-03')
"""

ADD_COLUMNS_SQL = """
SELECT p.user_id, u.e.set.set_num AS set_num, CAST(NULL AS BIGINT) AS Profile_ID, CAST(NULL AS DATE) AS Date,
       CAST(NULL AS DECIMAL(10,2)) AS Price
FROM collection_pages p, UNNEST(p.results) AS u(e) WHERE p.load_date = DATE '2025-01-02'
"""

PROFILE_UPSERT_SQL = """
SELECT user_id, username, location, last_activity, load_date AS last_load_date
FROM profile_snapshots WHERE load_date BETWEEN DATE '2025-01-02' AND DATE '2025-01-31'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_date DESC, last_activity DESC NULLS LAST, username DESC) = 1
"""

QUARANTINE_SET_ROWS_SQL = """
WITH j AS (
  SELECT s.*, EXISTS (SELECT 1 FROM theme_snapshots t WHERE t.load_date = s.load_date AND t.id = s.theme_id) AS known,
         regexp_replace(s.set_num, '^\\s+|\\s+$', '', 'g') AS norm
  FROM set_snapshots s),
r AS (
  SELECT set_num, load_date, file_path, theme_id, num_parts, year,
         list_filter([
           CASE WHEN num_parts IS NULL OR num_parts < 0 THEN 'parts_invalid' END,
           CASE WHEN set_num <> norm THEN 'set_num_blank' END,
           CASE WHEN NOT regexp_full_match(norm, '[A-Z]*[0-9]+-[0-9]+') THEN 'set_num_format' END,
           CASE WHEN theme_id IS NULL THEN 'theme_missing' END,
           CASE WHEN theme_id IS NOT NULL AND NOT known THEN 'theme_unknown' END,
           CASE WHEN year IS NULL THEN 'year_missing' END], lambda x: x IS NOT NULL) AS reasons
  FROM j)
SELECT *, len(reasons) = 0 AS valid FROM r
"""

UPDATE_FROM_SCALAR_SQL = """
WITH t AS (SELECT p.user_id, u.e.set.set_num AS set_num FROM collection_pages p, UNNEST(p.results) AS u(e)
           WHERE p.load_date = DATE '2025-01-02' AND p.user_id = 4242),
c AS (SELECT count(*) AS n FROM profile_snapshots WHERE load_date = DATE '2025-01-03' AND user_id = 4242)
SELECT user_id, set_num, CASE WHEN (SELECT n FROM c) = 1 THEN CAST(4242 AS BIGINT) END,
       CAST(NULL AS DATE), CAST(NULL AS DECIMAL(10,2))
FROM t
"""

SINGLE_OWNER_LOAD_SQL = """
WITH old AS (SELECT u.e.set.set_num AS set_num FROM collection_pages p, UNNEST(p.results) AS u(e)
             WHERE p.load_date = DATE '2025-01-02' AND p.user_id = 4242),
src AS (SELECT u.e.set.set_num AS set_num FROM collection_pages p, UNNEST(p.results) AS u(e)
        WHERE p.load_date = DATE '2025-01-03' AND p.user_id = 4242),
f AS (SELECT set_num, CAST(NULL AS DATE) AS d, CAST(NULL AS DECIMAL(10,2)) AS price FROM old
      UNION ALL
      SELECT set_num, DATE '2025-01-03', CAST(0 AS DECIMAL(10,2)) FROM src s
      WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.set_num = s.set_num))
SELECT set_num,
       (SELECT user_id FROM profile_snapshots WHERE load_date = DATE '2025-01-03' AND user_id = 4242) AS Profile_ID,
       d, price
FROM f
"""

"""The star schema's dimensions and its fact, built from one day's catalogue, profiles and collection pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.calendar import DEFAULT_END, DEFAULT_START, date_dimension
from starload.operators.reshape import lookup_left_join, project_columns, rename_columns
from starload.sources.tables import read_day

# Catalogue column -> Sets dimension column.
SETS_RENAMES = {
    "set_num": "SetNumber",
    "name": "SetName",
    "year": "CreationYear",
    "num_parts": "NumberOfParts",
    "theme_id": "ThemeID",
    "img_url": "ImageURL",
}
SETS_COLUMNS = ["SetNumber", "SetName", "CreationYear", "NumberOfParts", "Theme", "ImageURL"]
FACT_NULL_COLUMNS = [("Profile_ID", "bigint"), ("Date", "date"), ("Price", "decimal(10,2)")]


def build_sets_dimension(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Catalogue rows renamed, with the direct theme's name looked up; repeats and duplicate theme ids kept."""
    renamed = rename_columns(sets, SETS_RENAMES)
    joined = lookup_left_join(renamed, themes, on=[("ThemeID", "id")], take={"name": "Theme"})
    return project_columns(joined, SETS_COLUMNS)


def build_profile_dimension(profiles: DataFrame) -> DataFrame:
    """One row per landed profile row, repeats kept."""
    return profiles.select(F.col("user_id").cast("bigint").alias("user_id"))


def ownership_rows(pages: DataFrame, keep=("user_id",)) -> DataFrame:
    """One (user_id, set_num) per element of every page's results; a null element or set gives a null set_num.

    The set numbers are read as the array ``results.set.set_num``, so the scan skips every other
    nested field of the elements.
    """
    return pages.select(*keep, F.explode(F.col("results.set.set_num")).alias("set_num"))


def build_ownership_fact(pages: DataFrame) -> DataFrame:
    """The first fact: ownership rows with Profile_ID, Date and Price typed and null."""
    return ownership_rows(pages).select(
        "user_id", "set_num", *[F.lit(None).cast(t).alias(n) for n, t in FACT_NULL_COLUMNS]
    )


def item_dimension(spark: SparkSession, folder: str, day="2025-01-02") -> DataFrame:
    """The Sets dimension for ``day`` from the stored catalogue and theme snapshots."""
    return build_sets_dimension(read_day(spark, folder, "set_snapshots", day), read_day(spark, folder, "theme_snapshots", day))


def profile_dimension(spark: SparkSession, folder: str, day="2025-01-02") -> DataFrame:
    """The Profile dimension for ``day`` from the stored profile snapshots."""
    return build_profile_dimension(read_day(spark, folder, "profile_snapshots", day))


def ownership_fact(spark: SparkSession, folder: str, day="2025-01-02") -> DataFrame:
    """The initial OwnedSets fact for ``day`` from the stored collection pages."""
    return build_ownership_fact(read_day(spark, folder, "collection_pages", day))


# The Sets dimension for 2025-01-02, as SQL over the stored snapshots.
SETS_DIMENSION_SQL = """
SELECT s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear, s.num_parts AS NumberOfParts,
       t.name AS Theme, s.img_url AS ImageURL
FROM set_snapshots s
LEFT JOIN theme_snapshots t ON t.load_date = s.load_date AND t.id = s.theme_id
WHERE s.load_date = DATE '2025-01-02'
"""

# The first OwnedSets fact for 2025-01-02, as SQL over the stored pages.
OWNERSHIP_FACT_SQL = """
SELECT p.user_id, e.set.set_num AS set_num, CAST(NULL AS BIGINT) AS Profile_ID, CAST(NULL AS DATE) AS Date,
       CAST(NULL AS DECIMAL(10,2)) AS Price
FROM collection_pages p, UNNEST(p.results) AS u(e)
WHERE p.load_date = DATE '2025-01-02'
"""

# The Profile dimension for 2025-01-02.
PROFILE_DIMENSION_SQL = "SELECT user_id FROM profile_snapshots WHERE load_date = DATE '2025-01-02'"


def calendar_for_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The Date dimension for the days a landing listing covers: from the first of the month before
    the first landed day to the end of the last landed day's year (2024-12-01 to 2025-12-31 for a
    January 2025 landing)."""
    from starload.functions.paths import path_date
    from starload.sources.tables import read_table

    days = read_table(spark, folder, "landed_files").select(path_date("path").alias("d")).where(F.col("d").isNotNull())
    bounds = days.agg(
        F.add_months(F.trunc(F.min("d"), "month"), -1).alias("start"),
        F.make_date(F.year(F.max("d")), F.lit(12), F.lit(31)).alias("end"),
    ).first()
    if bounds["start"] is None:
        return date_dimension(spark, DEFAULT_END, DEFAULT_START)
    return date_dimension(spark, bounds["start"], bounds["end"])


# The calendar for a landing of January 2025.
CALENDAR_SQL = """
SELECT CAST(d AS DATE) AS Date, month(d) AS Month, day(d) AS Day, year(d) AS Year
FROM generate_series(DATE '2024-12-01', DATE '2025-12-31', INTERVAL 1 DAY) AS g(d)
"""

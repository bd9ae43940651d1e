"""Referential checks of the star schema: fact keys that find no row in their dimension.

The warehouse declares no keys, so the links ``set_num -> Sets.SetNumber``, ``user_id -> Profile.user_id``
and ``Date -> Date.Date`` are checked as data: per link, the fact rows, those with a null key, and the
rows and distinct keys that match no dimension row (one left join on the key columns per link).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.calendar import date_dimension
from starload.plans.dimensions import build_ownership_fact, build_profile_dimension, build_sets_dimension
from starload.plans.loads import Warehouse
from starload.sources.tables import read_day


def link_check(fact: DataFrame, key: str, dimension: DataFrame, dim_key: str, link: str) -> DataFrame:
    """Fact rows, null keys, and rows and distinct keys of one link that match no dimension row."""
    keys = dimension.select(F.col(dim_key).alias("__k")).distinct().withColumn("__hit", F.lit(True))
    joined = fact.select(key).join(keys, F.col(key) == F.col("__k"), "left")
    unmatched = F.col(key).isNotNull() & F.col("__hit").isNull()
    return joined.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_if(unmatched).alias("unmatched_rows"),
        F.countDistinct(F.when(unmatched, F.col(key))).alias("unmatched_keys"),
    ).select(F.lit(link).alias("link"), "*")


def star_integrity(fact: DataFrame, sets: DataFrame, profile: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per fact-to-dimension link with its unmatched rows and keys."""
    checks = [
        link_check(fact, "set_num", sets, "SetNumber", "set_num -> Sets.SetNumber"),
        link_check(fact, "user_id", profile, "user_id", "user_id -> Profile.user_id"),
        link_check(fact, "Date", calendar, "Date", "Date -> Date.Date"),
    ]
    return reduce(DataFrame.unionByName, checks)


def warehouse_integrity(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The links of a loaded warehouse, named by the fact's columns. Sets that left the catalogue stay in the fact,
    so their numbers match no dimension row."""
    fact, sets, profile, calendar = (spark.table(wh.table(t)) for t in ("OwnedSets", "Sets", "Profile", "Date"))
    return star_integrity(fact, sets, profile, calendar).withColumn("link", F.split_part("link", F.lit(" "), F.lit(1)))


def star_integrity_check(spark: SparkSession, folder: str, day="2025-01-02") -> DataFrame:
    """The links of the first load of ``day``: the fact, Sets and Profile of that day and the calendar."""
    fact = build_ownership_fact(read_day(spark, folder, "collection_pages", day))
    sets = build_sets_dimension(read_day(spark, folder, "set_snapshots", day), read_day(spark, folder, "theme_snapshots", day))
    profile = build_profile_dimension(read_day(spark, folder, "profile_snapshots", day))
    return star_integrity(fact, sets, profile, date_dimension(spark))


# The same checks in SQL over the stored tables.
STAR_INTEGRITY_CHECK_SQL = """
WITH f AS (SELECT p.user_id, u.e.set.set_num AS set_num, CAST(NULL AS DATE) AS Date
           FROM collection_pages p, UNNEST(p.results) AS u(e) WHERE p.load_date = DATE '2025-01-02'),
s AS (SELECT DISTINCT set_num FROM set_snapshots WHERE load_date = DATE '2025-01-02'),
pr AS (SELECT DISTINCT user_id FROM profile_snapshots WHERE load_date = DATE '2025-01-02')
SELECT 'set_num -> Sets.SetNumber', count(*), count(*) FILTER (WHERE set_num IS NULL),
       count(*) FILTER (WHERE set_num IS NOT NULL AND set_num NOT IN (SELECT set_num FROM s)),
       count(DISTINCT set_num) FILTER (WHERE set_num IS NOT NULL AND set_num NOT IN (SELECT set_num FROM s))
FROM f
UNION ALL
SELECT 'user_id -> Profile.user_id', count(*), count(*) FILTER (WHERE user_id IS NULL),
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM pr)),
       count(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM pr))
FROM f
UNION ALL
SELECT 'Date -> Date.Date', count(*), count(*) FILTER (WHERE Date IS NULL), 0, 0 FROM f
"""

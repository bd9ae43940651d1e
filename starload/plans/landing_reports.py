"""Reports over a stored listing of the landing zone (``landed_files``: path, size_bytes, modified_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.functions.paths import split_first as head_of
from starload.sources import landing as L
from starload.sources.tables import read_table

FIRST_DAY = "2025-01-02"
LAST_DAY = "2025-01-31"


def _listing(spark, folder):
    return read_table(spark, folder, "landed_files")


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return L.landing_manifest(_listing(spark, folder)).drop("modified_at", "depth")


def discover_datasets(spark: SparkSession, folder: str) -> DataFrame:
    return L.discover_datasets(_listing(spark, folder))


def derive_file_name(spark: SparkSession, folder: str, overrides=None) -> DataFrame:
    return L.file_names(L.discover_datasets(_listing(spark, folder)), overrides=overrides)


def select_snapshot(spark: SparkSession, folder: str, day=FIRST_DAY) -> DataFrame:
    return L.select_snapshot(_listing(spark, folder), day)


def check_arrivals(spark: SparkSession, folder: str, day=FIRST_DAY, expected=None) -> DataFrame:
    return L.check_arrivals(_listing(spark, folder), day, expected)


def split_first(spark: SparkSession, folder: str) -> DataFrame:
    return _listing(spark, folder).select("path", head_of("path").alias("head"))


def late_files(spark: SparkSession, folder: str, min_delay: int = 1) -> DataFrame:
    return L.late_files(_listing(spark, folder), min_delay)


def arrival_gaps(spark: SparkSession, folder: str, start=FIRST_DAY, end=LAST_DAY) -> DataFrame:
    return L.arrival_gaps(_listing(spark, folder), start, end)


def landing_dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.landing_dataset_summary(_listing(spark, folder))


# The same results stated in SQL over the stored listing; the tests compare each report with its statement.

_MANIFEST_SQL = """
WITH s AS (SELECT path, size_bytes, modified_at, string_split(path, '/') AS g FROM landed_files),
m AS (
  SELECT path, g[1] AS source, g[2] AS dataset,
         CASE WHEN regexp_full_match(g[3], '[0-9]{4}') AND regexp_full_match(g[4], '[0-9]{1,2}')
                   AND regexp_full_match(g[5], '[0-9]{1,2}')
              THEN try_cast(try_strptime(g[3] || '-' || lpad(g[4], 2, '0') || '-' || lpad(g[5], 2, '0'), '%Y-%m-%d') AS DATE)
         END AS load_date,
         g[6] AS file_name, g[7] AS part,
         coalesce(regexp_full_match(g[4], '[0-9]{2}') AND regexp_full_match(g[5], '[0-9]{2}'), false) AS padded,
         g[-1][1] IN ('_', '.') AS marker, size_bytes = 0 AS empty, size_bytes,
         modified_at, len(g) AS depth
  FROM s)
"""

LANDING_MANIFEST_SQL = _MANIFEST_SQL + """
SELECT path, source, dataset, load_date, file_name, part, padded, marker, empty, size_bytes,
       CAST(date_diff('day', load_date, CAST(modified_at AT TIME ZONE 'UTC' AS DATE)) AS INT) AS delay_days
FROM m
"""

DISCOVER_DATASETS_SQL = """
SELECT DISTINCT split_part(path, '/', 1) AS source, split_part(path, '/', 2) AS dataset
FROM landed_files WHERE len(string_split(path, '/')) >= 3
"""

_NAMES_SQL = """
names AS (
  SELECT source, dataset,
         CASE WHEN contains(dataset, 'Inventory') THEN lower(dataset[1:9]) || '_' || lower(dataset[10:])
              ELSE lower(dataset) END
         || CASE source WHEN 'Catalog' THEN '.csv' WHEN 'Users' THEN '.json' END AS file_name
  FROM (""" + DISCOVER_DATASETS_SQL + """))
"""

DERIVE_FILE_NAME_SQL = "WITH " + _NAMES_SQL + " SELECT * FROM names"

_SELECTED_SQL = _MANIFEST_SQL + ", " + _NAMES_SQL + """,
sel AS (SELECT m.* FROM m JOIN names n USING (source, dataset, file_name)
        WHERE m.padded AND NOT m.marker AND m.load_date IS NOT NULL AND m.depth IN (6, 7))
"""

SELECT_SNAPSHOT_SQL = _SELECTED_SQL + """
SELECT source, dataset, path, size_bytes FROM sel WHERE load_date = DATE '2025-01-02'
"""

CHECK_ARRIVALS_SQL = _SELECTED_SQL + """
SELECT n.source, n.dataset, count(s.path) > 0 AS present, count(s.path) AS files, coalesce(sum(s.size_bytes), 0) AS bytes
FROM names n LEFT JOIN (SELECT * FROM sel WHERE load_date = DATE '2025-01-02') s USING (source, dataset)
GROUP BY n.source, n.dataset
"""

SPLIT_FIRST_SQL = "SELECT path, split_part(path, '/', 1) AS head FROM landed_files"

LATE_FILES_SQL = _MANIFEST_SQL + """
SELECT path, source, dataset, load_date, modified_at,
       CAST(date_diff('day', load_date, CAST(modified_at AT TIME ZONE 'UTC' AS DATE)) AS INT) AS delay_days
FROM m WHERE NOT marker AND load_date IS NOT NULL
  AND date_diff('day', load_date, CAST(modified_at AT TIME ZONE 'UTC' AS DATE)) >= 1
"""

ARRIVAL_GAPS_SQL = _SELECTED_SQL + """
SELECT n.source, n.dataset, CAST(d.d AS DATE) AS load_date
FROM names n, generate_series(DATE '2025-01-02', DATE '2025-01-31', INTERVAL 1 DAY) AS d(d)
WHERE NOT EXISTS (SELECT 1 FROM sel s WHERE s.source = n.source AND s.dataset = n.dataset AND s.load_date = CAST(d.d AS DATE))
"""

LANDING_DATASET_SUMMARY_SQL = _MANIFEST_SQL + """
SELECT source, dataset, min(load_date) AS first_day, max(load_date) AS last_day, count(DISTINCT load_date) AS days,
       count(*) AS files, sum(size_bytes) AS bytes, count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
       count(*) FILTER (WHERE date_diff('day', load_date, CAST(modified_at AT TIME ZONE 'UTC' AS DATE)) >= 1) AS late_files
FROM m WHERE NOT marker AND load_date IS NOT NULL GROUP BY source, dataset
"""

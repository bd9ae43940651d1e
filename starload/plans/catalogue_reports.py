"""Reports over the catalogue and theme snapshots, read from a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators import catalogue as K
from starload.operators import themes as TH
from starload.operators.reshape import lookup_left_join, project_columns, rename_columns, sql_over_views
from starload.plans.dimensions import SETS_RENAMES
from starload.sources.tables import read_day, read_table

LAST_DAY = "2025-01-31"


def _sets(spark, folder):
    return read_table(spark, folder, "set_snapshots")


def _themes(spark, folder):
    return read_table(spark, folder, "theme_snapshots")


def project_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """set_num, name and num_parts of every catalogue row."""
    return project_columns(_sets(spark, folder), ["set_num", "name", "num_parts"])


def rename_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows under warehouse column names; a mapped name the input lacks is ignored."""
    return rename_columns(_sets(spark, folder), {**SETS_RENAMES, "colour": "Colour"})


def lookup_left_join_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue row with the name of its theme on the same snapshot day."""
    sets = _sets(spark, folder).select("set_num", "load_date", "theme_id")
    joined = lookup_left_join(
        sets, _themes(spark, folder), on=[("load_date", "load_date"), ("theme_id", "id")], take={"name": "theme_name"}
    )
    return joined.select("set_num", "load_date", "theme_id", "theme_name")


SETS_FROM_VIEWS_SQL = """
SELECT s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear, s.num_parts AS NumberOfParts,
       t.name AS Theme, s.img_url AS ImageURL
FROM sets s LEFT JOIN themes t ON s.theme_id = t.id
"""


def sql_over_views_report(spark: SparkSession, folder: str, day="2025-01-03") -> DataFrame:
    """The day's snapshots as views ``sets`` and ``Themes``, and the Sets dimension built over them in SQL."""
    views = {"sets": read_day(spark, folder, "set_snapshots", day), "Themes": read_day(spark, folder, "theme_snapshots", day)}
    return sql_over_views(spark, views, SETS_FROM_VIEWS_SQL)


def catalogue_changes(spark: SparkSession, folder: str) -> DataFrame:
    return K.catalogue_changes(_sets(spark, folder))


def catalogue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return K.catalogue_growth(_sets(spark, folder))


def set_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return K.set_history_scd2(_sets(spark, folder))


def dedupe_set_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return K.dedupe_set_snapshot(_sets(spark, folder))


def sets_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return K.sets_key_check(_sets(spark, folder), _themes(spark, folder))


def sets_by_year_theme(spark: SparkSession, folder: str, day=LAST_DAY) -> DataFrame:
    return K.sets_by_year_theme(read_day(spark, folder, "set_snapshots", day))


def rank_sets_in_theme(spark: SparkSession, folder: str, day=LAST_DAY) -> DataFrame:
    return K.rank_sets_in_theme(read_day(spark, folder, "set_snapshots", day))


def approx_part_count_quantiles(spark: SparkSession, folder: str, day=LAST_DAY) -> DataFrame:
    return K.approx_part_count_quantiles(read_day(spark, folder, "set_snapshots", day))


def unmatched_theme_ids(spark: SparkSession, folder: str) -> DataFrame:
    return K.unmatched_theme_ids(_sets(spark, folder), _themes(spark, folder))


def set_versions(spark: SparkSession, folder: str) -> DataFrame:
    return K.set_versions(_sets(spark, folder))


def set_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return K.set_lifecycle(_sets(spark, folder))


def theme_ancestry(spark: SparkSession, folder: str, day=LAST_DAY) -> DataFrame:
    return TH.theme_ancestry(read_day(spark, folder, "theme_snapshots", day))


def theme_rollup(spark: SparkSession, folder: str, day=LAST_DAY) -> DataFrame:
    return TH.theme_rollup(read_day(spark, folder, "set_snapshots", day), read_day(spark, folder, "theme_snapshots", day))


def theme_renames(spark: SparkSession, folder: str) -> DataFrame:
    return TH.theme_renames(_themes(spark, folder))


# The same results stated in SQL over the stored tables; the tests compare each report with its statement.

PROJECT_COLUMNS_SQL = "SELECT set_num, name, num_parts FROM set_snapshots"

RENAME_COLUMNS_SQL = """
SELECT set_num AS SetNumber, name AS SetName, year AS CreationYear, theme_id AS ThemeID, num_parts AS NumberOfParts,
       img_url AS ImageURL, last_modified_dt, load_date, file_path FROM set_snapshots
"""

LOOKUP_LEFT_JOIN_SQL = """
SELECT s.set_num, s.load_date, s.theme_id, t.name AS theme_name
FROM set_snapshots s LEFT JOIN theme_snapshots t ON t.load_date = s.load_date AND t.id = s.theme_id
"""

SQL_OVER_VIEWS_SQL = """
SELECT s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear, s.num_parts AS NumberOfParts,
       t.name AS Theme, s.img_url AS ImageURL
FROM set_snapshots s LEFT JOIN theme_snapshots t ON t.load_date = s.load_date AND t.id = s.theme_id
WHERE s.load_date = DATE '2025-01-03'
"""

CATALOGUE_CHANGES_SQL = """
WITH days AS (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS prev FROM (SELECT DISTINCT load_date FROM set_snapshots)),
v AS (SELECT load_date, set_num,
             list_sort(list_distinct(list((name, year, theme_id, num_parts, img_url)))) AS value
      FROM set_snapshots GROUP BY load_date, set_num),
cur AS (SELECT d.prev AS from_day, d.load_date AS to_day, v.set_num, v.value FROM days d JOIN v ON v.load_date = d.load_date WHERE d.prev IS NOT NULL),
bef AS (SELECT d.prev AS from_day, d.load_date AS to_day, v.set_num, v.value FROM days d JOIN v ON v.load_date = d.prev WHERE d.prev IS NOT NULL),
ch AS (
  SELECT coalesce(c.from_day, b.from_day) AS from_day, coalesce(c.to_day, b.to_day) AS to_day,
         coalesce(c.set_num, b.set_num) AS set_num,
         CASE WHEN b.set_num IS NULL THEN 'added' WHEN c.set_num IS NULL THEN 'removed'
              WHEN c.value IS DISTINCT FROM b.value THEN 'changed' END AS change
  FROM cur c FULL JOIN bef b ON c.to_day = b.to_day AND c.set_num = b.set_num)
SELECT * FROM ch WHERE change IS NOT NULL
"""

CATALOGUE_GROWTH_SQL = CATALOGUE_CHANGES_SQL.replace(
    "SELECT * FROM ch WHERE change IS NOT NULL",
    """, chg AS (SELECT * FROM ch WHERE change IS NOT NULL),
first AS (SELECT min(load_date) AS d FROM set_snapshots)
SELECT s.load_date, count(*) AS rows, count(DISTINCT s.set_num) AS sets,
  CASE WHEN s.load_date = (SELECT d FROM first) THEN NULL ELSE (SELECT count(*) FROM chg WHERE to_day = s.load_date AND change = 'added') END,
  CASE WHEN s.load_date = (SELECT d FROM first) THEN NULL ELSE (SELECT count(*) FROM chg WHERE to_day = s.load_date AND change = 'removed') END,
  CASE WHEN s.load_date = (SELECT d FROM first) THEN NULL ELSE (SELECT count(*) FROM chg WHERE to_day = s.load_date AND change = 'changed') END
FROM set_snapshots s GROUP BY s.load_date""",
)

SET_HISTORY_SCD2_SQL = """
WITH days AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS ix FROM (SELECT DISTINCT load_date FROM set_snapshots)),
l AS (SELECT DISTINCT s.set_num, s.name, s.year, s.theme_id, s.num_parts, s.img_url, s.load_date, d.ix
      FROM set_snapshots s JOIN days d USING (load_date)),
r AS (SELECT *, ix - row_number() OVER (PARTITION BY set_num, name, year, theme_id, num_parts, img_url ORDER BY ix) AS run FROM l)
SELECT set_num, name, year, theme_id, num_parts, img_url, min(load_date) AS valid_from, max(load_date) AS valid_to,
       max(load_date) = (SELECT max(load_date) FROM set_snapshots) AS is_current
FROM r GROUP BY set_num, name, year, theme_id, num_parts, img_url, run
"""

DEDUPE_SET_SNAPSHOT_SQL = """
WITH d AS (SELECT set_num, name, year, theme_id, num_parts, img_url, last_modified_dt, load_date, file_path, count(*) AS copies
           FROM set_snapshots GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY load_date, set_num) > 1 AS conflict FROM d
"""

SETS_KEY_CHECK_SQL = """
WITH dim AS (SELECT s.load_date, s.set_num AS SetNumber, (s.set_num, s.name, s.year, s.num_parts, t.name, s.img_url) AS r
             FROM set_snapshots s LEFT JOIN theme_snapshots t ON t.load_date = s.load_date AND t.id = s.theme_id),
c AS (SELECT load_date, SetNumber, count(*) AS rows, count(DISTINCT r) AS distinct_rows FROM dim GROUP BY ALL HAVING count(*) >= 2),
k AS (SELECT load_date, set_num AS SetNumber, count(*) AS catalogue_rows FROM set_snapshots GROUP BY ALL)
SELECT c.load_date, c.SetNumber, c.rows, c.distinct_rows, k.catalogue_rows FROM c JOIN k USING (load_date, SetNumber)
"""

SETS_BY_YEAR_THEME_SQL = """
WITH d AS (SELECT * FROM set_snapshots WHERE load_date = DATE '2025-01-31'),
p AS (SELECT year, theme_id, avg(num_parts) AS avg_parts
      FROM (SELECT DISTINCT year, theme_id, set_num, num_parts FROM d WHERE num_parts >= 0) GROUP BY ALL)
SELECT c.year, c.theme_id, c.sets, p.avg_parts
FROM (SELECT year, theme_id, count(DISTINCT set_num) AS sets FROM d GROUP BY ALL) c
LEFT JOIN p ON c.year IS NOT DISTINCT FROM p.year AND c.theme_id IS NOT DISTINCT FROM p.theme_id
"""

RANK_SETS_IN_THEME_SQL = """
WITH t AS (SELECT DISTINCT theme_id, set_num, num_parts FROM set_snapshots
           WHERE load_date = DATE '2025-01-31' AND theme_id IS NOT NULL AND num_parts IS NOT NULL)
SELECT * FROM (SELECT theme_id, set_num, num_parts,
                      CAST(dense_rank() OVER (PARTITION BY theme_id ORDER BY num_parts DESC) AS INT) AS rank FROM t)
WHERE rank <= 3
"""

UNMATCHED_THEME_IDS_SQL = """
SELECT theme_id, count(DISTINCT set_num) AS sets, count(*) AS rows, min(load_date) AS first_day, max(load_date) AS last_day
FROM set_snapshots s
WHERE theme_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM theme_snapshots t WHERE t.load_date = s.load_date AND t.id = s.theme_id)
GROUP BY theme_id
"""

THEME_RENAMES_SQL = """
WITH days AS (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS prev FROM (SELECT DISTINCT load_date FROM theme_snapshots)),
n AS (SELECT id, load_date, list_sort(list_distinct(list(name))) AS names FROM theme_snapshots GROUP BY ALL),
cur AS (SELECT n.id, d.load_date, n.names FROM days d JOIN n ON n.load_date = d.load_date WHERE d.prev IS NOT NULL),
bef AS (SELECT n.id, d.load_date, n.names FROM days d JOIN n ON n.load_date = d.prev WHERE d.prev IS NOT NULL),
j AS (SELECT coalesce(c.id, b.id) AS id, coalesce(c.load_date, b.load_date) AS load_date,
             coalesce(b.names, []::VARCHAR[]) AS previous_names, coalesce(c.names, []::VARCHAR[]) AS names
      FROM cur c FULL JOIN bef b ON c.id = b.id AND c.load_date = b.load_date)
SELECT * FROM j WHERE previous_names IS DISTINCT FROM names
"""

SET_VERSIONS_SQL = """
WITH n AS (SELECT regexp_replace(set_num, '^\\s+|\\s+$', '', 'g') AS norm FROM set_snapshots),
v AS (SELECT norm, regexp_extract(norm, '^([A-Z]*)', 1) || CAST(CAST(regexp_extract(norm, '^[A-Z]*([0-9]+)-', 1) AS BIGINT) AS VARCHAR) AS base,
             CAST(regexp_extract(norm, '-([0-9]+)$', 1) AS INT) AS version
      FROM n WHERE regexp_full_match(norm, '[A-Z]*[0-9]+-[0-9]+'))
SELECT base, list_sort(list_distinct(list(version))) AS versions, count(DISTINCT norm) AS set_nums
FROM v GROUP BY base HAVING count(DISTINCT version) >= 2
"""

SET_LIFECYCLE_SQL = """
SELECT set_num, min(load_date) AS first_listed, max(load_date) AS last_listed, count(DISTINCT load_date) AS days_listed,
       count(DISTINCT (name, year, theme_id, num_parts, img_url)) AS versions,
       max(load_date) = (SELECT max(load_date) FROM set_snapshots) AS still_listed
FROM set_snapshots GROUP BY set_num
"""

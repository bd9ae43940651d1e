"""Reports over users' collections and profiles, read from a folder of stored tables.

Each function takes the session, the folder and its parameters and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import collections as C
from starload.plans.dimensions import item_dimension
from starload.sources.tables import read_day, read_table

CURRENT_DAY = "2025-01-31"


def _pages(spark, folder):
    return read_table(spark, folder, "collection_pages")


def _held(spark, folder, as_of=CURRENT_DAY):
    return C.holdings(_pages(spark, folder), as_of)


def explode_array(spark: SparkSession, folder: str) -> DataFrame:
    """One row per results element of every page: doc_id, pos and the element."""
    return C.elements(_pages(spark, folder), keep=("doc_id",))


def extract_nested_field(spark: SparkSession, folder: str) -> DataFrame:
    """The nested set number of every results element."""
    return C.set_numbers(_pages(spark, folder), keep=("doc_id",), position="pos")


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The UTC fetch date of every page with its month, day and year."""
    from starload.functions.dates import date_parts as parts, utc_date

    p = _pages(spark, folder).select("doc_id", utc_date("fetched_at").alias("fetch_date"))
    return p.select("doc_id", "fetch_date", *parts("fetch_date"))


def refetched_pages(spark: SparkSession, folder: str) -> DataFrame:
    return C.refetched_pages(_pages(spark, folder))


def page_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return C.page_completeness(_pages(spark, folder))


def latest_collection_snapshot(spark: SparkSession, folder: str, as_of=CURRENT_DAY) -> DataFrame:
    return C.latest_collection_snapshot(_pages(spark, folder), as_of).select(
        "user_id", "load_date", "doc_id", "pos", "set_num", "list_id", "quantity"
    )


def owned_sets_enriched(spark: SparkSession, folder: str, as_of=CURRENT_DAY) -> DataFrame:
    return C.owned_sets_enriched(_held(spark, folder, as_of), item_dimension(spark, folder, as_of))


def collection_by_theme(spark: SparkSession, folder: str, as_of=CURRENT_DAY) -> DataFrame:
    return C.collection_by_theme(_held(spark, folder, as_of))


def theme_popularity(spark: SparkSession, folder: str, as_of=CURRENT_DAY) -> DataFrame:
    return C.theme_popularity(_held(spark, folder, as_of))


def top_owned_sets(spark: SparkSession, folder: str, k: int = 20, as_of=CURRENT_DAY) -> DataFrame:
    return C.top_owned_sets(_held(spark, folder, as_of), k)


def user_collection_summary(spark: SparkSession, folder: str, as_of=CURRENT_DAY) -> DataFrame:
    return C.user_collection_summary(_held(spark, folder, as_of))


def favorite_theme_per_user(spark: SparkSession, folder: str, as_of=CURRENT_DAY) -> DataFrame:
    return C.favorite_theme_per_user(_held(spark, folder, as_of))


def first_seen_owned(spark: SparkSession, folder: str) -> DataFrame:
    return C.first_seen_owned(_pages(spark, folder))


def disposed_sets(spark: SparkSession, folder: str) -> DataFrame:
    return C.disposed_sets(_pages(spark, folder))


def collection_changes(spark: SparkSession, folder: str) -> DataFrame:
    return C.collection_changes(_pages(spark, folder))


def set_owner_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    return C.set_owner_counts_daily(_pages(spark, folder))


def approx_distinct_owners(spark: SparkSession, folder: str) -> DataFrame:
    return C.approx_distinct_owners(_pages(spark, folder))


def orphan_owned_sets(spark: SparkSession, folder: str, day="2025-01-02") -> DataFrame:
    return C.orphan_owned_sets(read_day(spark, folder, "collection_pages", day), read_day(spark, folder, "set_snapshots", day))


def retired_sets_still_owned(spark: SparkSession, folder: str, as_of=CURRENT_DAY) -> DataFrame:
    return C.retired_sets_still_owned(_held(spark, folder, as_of), read_table(spark, folder, "set_snapshots"))


def profile_day_check(spark: SparkSession, folder: str) -> DataFrame:
    return C.profile_day_check(read_table(spark, folder, "profile_snapshots"), _pages(spark, folder))


def set_number_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw set numbers of the catalogue and of the collections, parsed."""
    from starload.operators.catalogue import normalize_set_numbers

    raw = read_table(spark, folder, "set_snapshots").select(F.col("set_num").alias("raw")).unionByName(
        C.set_numbers(_pages(spark, folder), keep=()).select(F.col("set_num").alias("raw"))
    )
    return normalize_set_numbers(raw)


# The same results stated in SQL over the stored tables; the tests compare each report with its statement.

_CURRENT_PAGES_SQL = """
WITH upto AS (SELECT * FROM collection_pages WHERE load_date <= DATE '2025-01-31'),
latest AS (SELECT user_id, max(load_date) AS load_date FROM upto GROUP BY user_id),
day_pages AS (SELECT u.* FROM upto u JOIN latest l USING (user_id, load_date)),
kept AS (
  SELECT * FROM day_pages QUALIFY row_number() OVER (
    PARTITION BY user_id, list_id, load_date, page ORDER BY fetched_at DESC, doc_id DESC) = 1),
snap AS (
  SELECT k.user_id, k.load_date, k.doc_id, CAST(g.i - 1 AS INT) AS pos, k.results[g.i] AS e
  FROM kept k, generate_series(1, len(k.results)) AS g(i))
"""

LATEST_COLLECTION_SNAPSHOT_SQL = _CURRENT_PAGES_SQL + """
SELECT user_id, load_date, doc_id, pos, e.set.set_num AS set_num, e.list_id AS list_id, e.quantity AS quantity FROM snap
"""

_HELD_SQL = _CURRENT_PAGES_SQL + """,
held AS (SELECT user_id, load_date, e.set.set_num AS set_num, e.list_id AS list_id, e.quantity AS quantity,
                e.set.theme_id AS theme_id, e.set.num_parts AS num_parts
         FROM snap WHERE e.set.set_num IS NOT NULL)
"""

COLLECTION_BY_THEME_SQL = _HELD_SQL + """
SELECT user_id, theme_id, count(*) AS entries, count(DISTINCT set_num) AS sets,
       coalesce(sum(coalesce(quantity, 0)), 0) AS quantity,
       coalesce(sum(CASE WHEN quantity IS NOT NULL AND num_parts >= 0 THEN quantity * num_parts END), 0) AS parts
FROM held GROUP BY user_id, theme_id
"""

THEME_POPULARITY_SQL = _HELD_SQL + """
SELECT theme_id, count(DISTINCT user_id) AS owners, count(DISTINCT set_num) AS sets,
       coalesce(sum(coalesce(quantity, 0)), 0) AS quantity
FROM held GROUP BY theme_id
"""

TOP_OWNED_SETS_SQL = _HELD_SQL + """
SELECT CAST(row_number() OVER (ORDER BY owners DESC, set_num) AS INT) AS rank, set_num, owners
FROM (SELECT set_num, count(DISTINCT user_id) AS owners FROM held GROUP BY set_num)
ORDER BY owners DESC, set_num LIMIT 20
"""

USER_COLLECTION_SUMMARY_SQL = _HELD_SQL + """
SELECT user_id, max(load_date) AS as_of, count(*) AS entries, count(DISTINCT set_num) AS sets,
       coalesce(sum(coalesce(quantity, 0)), 0) AS quantity, count(DISTINCT list_id) AS lists,
       coalesce(sum(CASE WHEN quantity IS NOT NULL AND num_parts >= 0 THEN quantity * num_parts END), 0) AS parts
FROM held GROUP BY user_id
"""

FAVORITE_THEME_PER_USER_SQL = _HELD_SQL + """,
themed AS (SELECT * FROM held WHERE theme_id IS NOT NULL),
per_theme AS (SELECT user_id, theme_id, count(DISTINCT set_num) AS sets FROM themed GROUP BY ALL),
best AS (SELECT * FROM per_theme QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sets DESC, theme_id) = 1),
total AS (SELECT user_id, count(DISTINCT set_num) AS total FROM themed GROUP BY user_id)
SELECT b.user_id, b.theme_id, b.sets, b.sets / t.total AS share FROM best b JOIN total t USING (user_id)
"""

OWNED_SETS_ENRICHED_SQL = _HELD_SQL + """,
dim AS (SELECT s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear, s.num_parts AS NumberOfParts,
               t.name AS Theme
        FROM set_snapshots s LEFT JOIN theme_snapshots t ON t.load_date = s.load_date AND t.id = s.theme_id
        WHERE s.load_date = DATE '2025-01-31')
SELECT h.user_id, h.set_num, h.quantity, d.SetName, d.CreationYear, d.NumberOfParts, d.Theme
FROM held h LEFT JOIN dim d ON h.set_num = d.SetNumber
"""

_PAIRS_SQL = """
WITH el AS (SELECT p.user_id, p.load_date, u.e.set.set_num AS set_num
            FROM collection_pages p, UNNEST(p.results) AS u(e)),
pairs AS (SELECT * FROM el WHERE set_num IS NOT NULL)
"""

FIRST_SEEN_OWNED_SQL = _PAIRS_SQL + """
SELECT user_id, set_num, min(load_date) AS first_seen, max(load_date) AS last_seen,
       count(DISTINCT load_date) AS days_seen, count(*) AS entries
FROM pairs GROUP BY user_id, set_num
"""

DISPOSED_SETS_SQL = _PAIRS_SQL + """,
latest AS (SELECT user_id, max(load_date) AS latest_fetch FROM collection_pages GROUP BY user_id)
SELECT p.user_id, p.set_num, max(p.load_date) AS last_seen, l.latest_fetch
FROM pairs p JOIN latest l USING (user_id)
GROUP BY p.user_id, p.set_num, l.latest_fetch HAVING max(p.load_date) < l.latest_fetch
"""

SET_OWNER_COUNTS_DAILY_SQL = _PAIRS_SQL + """,
fetched AS (SELECT load_date, count(DISTINCT user_id) AS fetched_users FROM collection_pages GROUP BY load_date)
SELECT p.load_date, p.set_num, count(DISTINCT p.user_id) AS owners, f.fetched_users
FROM pairs p JOIN fetched f USING (load_date) GROUP BY p.load_date, p.set_num, f.fetched_users
"""

COLLECTION_CHANGES_SQL = _PAIRS_SQL + """,
days AS (SELECT DISTINCT user_id, load_date FROM collection_pages),
steps AS (SELECT user_id, load_date, lag(load_date) OVER (PARTITION BY user_id ORDER BY load_date) AS prev FROM days),
d AS (SELECT DISTINCT user_id, load_date, set_num FROM pairs),
entries AS (SELECT user_id, load_date, sum(coalesce(len(results), 0)) AS entries FROM collection_pages GROUP BY ALL)
SELECT s.user_id, s.load_date, s.prev AS previous_load_date,
  (SELECT count(*) FROM d a WHERE a.user_id = s.user_id AND a.load_date = s.load_date
     AND NOT EXISTS (SELECT 1 FROM d b WHERE b.user_id = s.user_id AND b.load_date = s.prev AND b.set_num = a.set_num)) AS added,
  (SELECT count(*) FROM d a WHERE a.user_id = s.user_id AND a.load_date = s.prev
     AND NOT EXISTS (SELECT 1 FROM d b WHERE b.user_id = s.user_id AND b.load_date = s.load_date AND b.set_num = a.set_num)) AS removed,
  e.entries
FROM steps s JOIN entries e USING (user_id, load_date) WHERE s.prev IS NOT NULL
"""

REFETCHED_PAGES_SQL = """
SELECT user_id, list_id, load_date, page, count(*) AS copies,
       arg_max(doc_id, (fetched_at, doc_id)) AS kept_doc_id,
       count(DISTINCT coalesce(to_json(results), 'null')) = 1 AS same_results
FROM collection_pages GROUP BY user_id, list_id, load_date, page HAVING count(*) >= 2
"""

PAGE_COMPLETENESS_SQL = """
WITH kept AS (
  SELECT * FROM collection_pages QUALIFY row_number() OVER (
    PARTITION BY user_id, list_id, load_date, page ORDER BY fetched_at DESC, doc_id DESC) = 1),
seen AS (SELECT user_id, list_id, load_date, sum(coalesce(len(results), 0)) AS entries_seen FROM kept GROUP BY ALL),
rep AS (SELECT user_id, list_id, load_date, max(count) AS reported, count(DISTINCT page) AS pages_seen
        FROM collection_pages GROUP BY ALL)
SELECT r.user_id, r.list_id, r.load_date, r.reported,
       CAST(greatest(ceil(r.reported / 100), 1) AS INT) AS pages_expected, CAST(r.pages_seen AS INT) AS pages_seen,
       s.entries_seen,
       r.pages_seen = greatest(ceil(r.reported / 100), 1) AND s.entries_seen = r.reported AS complete
FROM rep r JOIN seen s ON r.user_id = s.user_id AND r.list_id IS NOT DISTINCT FROM s.list_id AND r.load_date = s.load_date
"""

ORPHAN_OWNED_SETS_SQL = """
WITH el AS (SELECT p.user_id, u.e.set.set_num AS set_num FROM collection_pages p, UNNEST(p.results) AS u(e)
            WHERE p.load_date = DATE '2025-01-02')
SELECT set_num, count(DISTINCT user_id) AS owners, count(*) AS entries FROM el
WHERE set_num IS NOT NULL
  AND set_num NOT IN (SELECT set_num FROM set_snapshots WHERE load_date = DATE '2025-01-02')
GROUP BY set_num
"""

PROFILE_DAY_CHECK_SQL = """
WITH keys AS (SELECT user_id, load_date FROM collection_pages UNION SELECT user_id, load_date FROM profile_snapshots),
c AS (SELECT user_id, load_date, count(*) AS n,
             count(DISTINCT (user_id, username, location, last_activity, load_date, file_path)) AS d
      FROM profile_snapshots GROUP BY ALL)
SELECT k.user_id, k.load_date, coalesce(c.n, 0) AS profile_rows, coalesce(c.d, 0) AS distinct_rows,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'none' WHEN c.n = 1 THEN 'one' WHEN c.d = 1 THEN 'repeated' ELSE 'conflict' END
FROM keys k LEFT JOIN c USING (user_id, load_date)
"""

DATE_PARTS_SQL = """
SELECT doc_id, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
       month(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) AS Month, day(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) AS Day,
       year(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) AS Year
FROM collection_pages
"""

EXTRACT_NESTED_FIELD_SQL = """
SELECT p.doc_id, CAST(g.i - 1 AS INT) AS pos, p.results[g.i].set.set_num AS set_num
FROM collection_pages p, generate_series(1, len(p.results)) AS g(i)
"""

EXPLODE_ARRAY_SQL = """
SELECT p.doc_id, CAST(g.i - 1 AS INT) AS pos, p.results[g.i] AS element
FROM collection_pages p, generate_series(1, len(p.results)) AS g(i)
"""

RETIRED_SETS_STILL_OWNED_SQL = _HELD_SQL + """,
listed AS (SELECT set_num, max(load_date) AS last_listed FROM set_snapshots GROUP BY set_num)
SELECT h.set_num, l.last_listed, count(DISTINCT h.user_id) AS owners
FROM held h JOIN listed l USING (set_num)
WHERE l.last_listed < (SELECT max(load_date) FROM set_snapshots)
GROUP BY h.set_num, l.last_listed
"""

SET_NUMBER_NORMALIZE_SQL = """
WITH raw AS (SELECT set_num AS raw FROM set_snapshots
             UNION SELECT u.e.set.set_num FROM collection_pages p, UNNEST(p.results) AS u(e)),
n AS (SELECT raw, regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS norm FROM raw WHERE raw IS NOT NULL)
SELECT raw, norm, regexp_full_match(norm, '[A-Z]*[0-9]+-[0-9]+') AS valid,
       CASE WHEN regexp_full_match(norm, '[A-Z]*[0-9]+-[0-9]+') THEN regexp_extract(norm, '^([A-Z]*)', 1) END AS prefix,
       CASE WHEN regexp_full_match(norm, '[A-Z]*[0-9]+-[0-9]+') THEN CAST(regexp_extract(norm, '^[A-Z]*([0-9]+)-', 1) AS BIGINT) END AS number,
       CASE WHEN regexp_full_match(norm, '[A-Z]*[0-9]+-[0-9]+') THEN CAST(regexp_extract(norm, '-([0-9]+)$', 1) AS INT) END AS version
FROM n
"""

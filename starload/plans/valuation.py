"""Reports on what collections cost, are worth and still lack, from purchases and catalogue snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.collections import latest_collection_snapshot
from starload.operators.prices import estimate_prices, trimmed
from starload.plans.collection_reports import CURRENT_DAY
from starload.sources.tables import read_day, read_table


def spending_by_theme_month(spark: SparkSession, folder: str) -> DataFrame:
    """What collectors spent per month and theme: purchases, buyers and the sum of prices.

    A purchase is a distinct owner, set and day; its first record gives the price. The theme is the one that the
    catalogue gave the set when it last listed it. Purchases without a day or a theme form groups of their own.
    """
    bought = read_table(spark, folder, "purchases").withColumn("set_num", trimmed("set_num"))
    bought = bought.groupBy("user_id", "set_num", "purchased_on").agg(
        F.min_by("price", F.struct("load_date", "purchase_id")).alias("price"))
    listed = read_table(spark, folder, "set_snapshots").groupBy(trimmed("set_num").alias("set_num"), "load_date").agg(F.min("theme_id").alias("theme_id"))
    themes = listed.groupBy("set_num").agg(F.max_by("theme_id", "load_date").alias("theme_id"))
    return bought.join(themes, "set_num", "left").groupBy(F.trunc("purchased_on", "month").alias("month"), "theme_id").agg(
        F.count("*").alias("purchases"), F.countDistinct("user_id").alias("buyers"),
        F.sum(F.coalesce("price", F.lit(0))).cast("decimal(20,2)").alias("spent"))


def collection_value(spark: SparkSession, folder: str, as_of=CURRENT_DAY) -> DataFrame:
    """What each current collection is worth at the median price paid for each of its sets."""
    bought = read_table(spark, folder, "purchases").where((F.col("load_date") <= F.lit(as_of).cast("date")) & (F.col("price") > 0))
    prices = bought.groupBy(trimmed("set_num").alias("set_num")).agg(F.median(F.col("price").cast("double")).alias("price"))
    held = latest_collection_snapshot(read_table(spark, folder, "collection_pages"), as_of).where("set_num IS NOT NULL")
    # One row per owner and set first, so that a large collection is added up where it is read.
    held = held.groupBy("user_id", trimmed("set_num").alias("set_num")).agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("copies"))
    return held.join(prices, "set_num", "left").groupBy("user_id").agg(
        F.count("*").alias("sets"), F.count("price").alias("priced_sets"),
        F.coalesce(F.sum(F.col("copies") * F.col("price")), F.lit(0.0)).alias("value"))


def theme_completion(spark: SparkSession, folder: str, as_of=CURRENT_DAY) -> DataFrame:
    """How many of each theme's listed sets every user holds, for the themes of which they hold any."""
    listed = read_day(spark, folder, "set_snapshots", as_of).where("theme_id IS NOT NULL").select(trimmed("set_num").alias("set_num"), "theme_id").distinct()
    sizes = listed.groupBy("theme_id").agg(F.count("*").alias("listed"))
    held = latest_collection_snapshot(read_table(spark, folder, "collection_pages"), as_of).where("set_num IS NOT NULL")
    held = held.select("user_id", trimmed("set_num").alias("set_num")).distinct()
    counts = held.join(listed, "set_num").groupBy("user_id", "theme_id").agg(F.count("*").alias("held"))
    return counts.join(sizes, "theme_id").select(
        "user_id", "theme_id", "held", "listed", (F.col("listed") - F.col("held")).alias("missing"), (F.col("held") / F.col("listed")).alias("share"))


def set_price_estimates(spark: SparkSession, folder: str, before="2025-01-01", listed_on=CURRENT_DAY) -> DataFrame:
    """An estimated price for every listed set, learned from the purchases made ``before`` a day."""
    past = read_table(spark, folder, "purchases").where(F.col("purchased_on") < F.lit(before).cast("date"))
    return estimate_prices(past, read_day(spark, folder, "set_snapshots", listed_on))


# The exact reports in SQL over the stored tables.

SPENDING_BY_THEME_MONTH_SQL = """
WITH bought AS (
  SELECT user_id, trim(set_num) AS set_num, purchased_on, price FROM purchases
  QUALIFY row_number() OVER (PARTITION BY user_id, trim(set_num), purchased_on ORDER BY load_date, purchase_id) = 1),
themes AS (
  SELECT trim(set_num) AS set_num, min(theme_id) AS theme_id FROM set_snapshots s
  WHERE load_date = (SELECT max(load_date) FROM set_snapshots l WHERE trim(l.set_num) = trim(s.set_num))
  GROUP BY trim(set_num))
SELECT CAST(date_trunc('month', purchased_on) AS DATE) AS month, theme_id, count(*) AS purchases,
       count(DISTINCT user_id) AS buyers, CAST(sum(coalesce(price, 0)) AS DECIMAL(20,2)) AS spent
FROM bought LEFT JOIN themes USING (set_num) GROUP BY ALL
"""

_HELD_SQL = """
WITH latest AS (SELECT user_id, max(load_date) AS load_date FROM collection_pages WHERE load_date <= DATE '2025-01-31' GROUP BY user_id),
kept AS (
  SELECT p.* FROM collection_pages p JOIN latest USING (user_id, load_date)
  QUALIFY row_number() OVER (PARTITION BY user_id, list_id, load_date, page ORDER BY fetched_at DESC, doc_id DESC) = 1),
held AS (SELECT user_id, trim(u.e.set.set_num) AS set_num, u.e.quantity AS quantity
         FROM kept, UNNEST(kept.results) AS u(e) WHERE u.e.set.set_num IS NOT NULL)
"""

COLLECTION_VALUE_SQL = _HELD_SQL + """,
prices AS (SELECT trim(set_num) AS set_num, median(CAST(price AS DOUBLE)) AS price FROM purchases
           WHERE load_date <= DATE '2025-01-31' AND price > 0 GROUP BY trim(set_num))
SELECT user_id, count(DISTINCT set_num) AS sets, count(DISTINCT CASE WHEN price IS NOT NULL THEN set_num END) AS priced_sets,
       coalesce(sum(coalesce(quantity, 0) * price), 0) AS value
FROM held LEFT JOIN prices USING (set_num) GROUP BY user_id
"""

THEME_COMPLETION_SQL = _HELD_SQL + """,
listed AS (SELECT DISTINCT trim(set_num) AS set_num, theme_id FROM set_snapshots
           WHERE load_date = DATE '2025-01-31' AND theme_id IS NOT NULL),
sizes AS (SELECT theme_id, count(*) AS listed FROM listed GROUP BY theme_id),
counts AS (SELECT user_id, theme_id, count(DISTINCT set_num) AS held FROM held JOIN listed USING (set_num) GROUP BY ALL)
SELECT user_id, theme_id, held, listed, listed - held AS missing, held / listed AS share FROM counts JOIN sizes USING (theme_id)
"""

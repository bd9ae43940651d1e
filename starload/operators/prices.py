"""What sets cost: estimates from past purchases that single wrong records do not move."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OWN_WEIGHT = 2  # so many purchases of a set weigh as much as what its attributes tell
FARTHEST = 1.0  # a set's own records move its estimate by this much at most, in logarithms, for each purchase
FEATURES = ["size", "size_squared", "no_size", "age", "no_year"]


def trimmed(name: str) -> Column:
    """The text without outer white space."""
    return F.btrim(name, F.lit(" \t\n\r\f\x0b"))


def catalogue_attributes(sets: DataFrame) -> DataFrame:
    """One row per set number: the attributes that a price depends on, with marks for those missing."""
    rows = sets.select(trimmed("set_num").alias("set_num"), "num_parts", "year", "theme_id")
    rows = rows.groupBy("set_num").agg(F.max("num_parts").alias("parts"), F.max("year").alias("year"), F.min("theme_id").alias("theme_id"))
    known = F.col("parts") > 0
    size = F.when(known, F.log1p(F.col("parts").cast("double"))).otherwise(0.0)
    return rows.select(
        "set_num", "theme_id", size.alias("size"), (size * size).alias("size_squared"),
        F.when(known, 0.0).otherwise(1.0).alias("no_size"), F.coalesce((F.col("year") - 2000) / 10, F.lit(0.0)).alias("age"),
        F.when(F.col("year").isNull(), 1.0).otherwise(0.0).alias("no_year"))


def estimate_prices(purchases: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_num, price_estimate`` for every set of ``sets``; estimates are never null and above 0.

    A regression with Huber's loss gives the price that a set's size and year suggest: beyond a few deviations an
    error counts in proportion only, so a price noted a hundredfold too high pulls no harder than a slightly wrong
    one of its side. The set's own purchases then move the estimate by their median deviation, the more the more of
    them there are. Purchases without a price above 0 are left out; without any, all sets are estimated at 1.
    """
    sets = catalogue_attributes(sets)
    paid = purchases.where("price > 0").select(trimmed("set_num").alias("set_num"), F.log(F.col("price").cast("double")).alias("log_price"))
    known = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(paid.join(sets, "set_num"))
    if known.isEmpty():
        return sets.select("set_num", F.lit(1.0).alias("price_estimate"))
    model = LinearRegression(labelCol="log_price", loss="huber", regParam=1e-3, maxIter=100, predictionCol="suggested").fit(known)

    off = model.transform(known).groupBy("set_num").agg(
        F.median(F.col("log_price") - F.col("suggested")).alias("off"), F.count("*").alias("n"))
    own = F.greatest(F.least(F.col("off"), F.col("n") * FARTHEST), -F.col("n") * FARTHEST) * F.col("n") / (F.col("n") + OWN_WEIGHT)
    every = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sets)).join(off, "set_num", "left")
    return every.select("set_num", F.exp(F.col("suggested") + F.coalesce(own, F.lit(0.0))).alias("price_estimate"))

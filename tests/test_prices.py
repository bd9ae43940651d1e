"""Price estimates: accuracy on later purchases, and what may not influence them."""

from __future__ import annotations

import os
from statistics import median

from pyspark.sql import functions as F

from starload.operators.prices import estimate_prices, trimmed
from starload.plans.valuation import set_price_estimates
from starload.sources.tables import read_day, read_table


def test_estimates_fit_later_purchases(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    estimates = set_price_estimates(spark, folder)
    listed = read_day(spark, folder, "set_snapshots", "2025-01-31").select(trimmed("set_num").alias("set_num")).distinct()
    assert estimates.count() == listed.count() == estimates.join(listed, "set_num").where("price_estimate > 0").count()
    later = read_table(spark, folder, "purchases").where("purchased_on >= '2025-01-01' AND price > 0")
    rows = later.withColumn("set_num", trimmed("set_num")).join(estimates, "set_num").select("price", "price_estimate").collect()
    errors = [abs(r.price_estimate - float(r.price)) / float(r.price) for r in rows]
    assert len(errors) >= 50 and median(errors) <= 0.3


def test_hundredfold_prices_hardly_move_the_estimates(spark):
    sets = spark.createDataFrame([(f"{i}-1", 10 * i, 2020, 1) for i in range(1, 61)], "set_num string, num_parts int, year int, theme_id int")
    paid = [(f"{i}-1 ", 1.0 + i) for i in range(1, 61) for _ in range(3)]  # prices and errors made up for the test
    wrong = [(s, p * 100 if i % 20 == 0 else p) for i, (s, p) in enumerate(paid)]
    good, bad = (estimate_prices(spark.createDataFrame(rows, "set_num string, price double"), sets).withColumnRenamed("price_estimate", name)
                 for rows, name in ((paid, "good"), (wrong, "bad")))
    assert good.join(bad, "set_num").where(F.abs(F.log(F.col("bad") / F.col("good"))) > 0.2).count() == 0


def test_without_purchases_every_set_still_has_an_estimate(spark):
    sets = spark.createDataFrame([("1-1", None, None, None), ("1-1", 5, 2020, 1), ("2-1", -1, None, None)], "set_num string, num_parts int, year int, theme_id int")
    none = spark.createDataFrame([("1-1", 0.0), ("9-9", 5.0)], "set_num string, price double")
    assert sorted(tuple(r) for r in estimate_prices(none, sets).collect()) == [("1-1", 1.0), ("2-1", 1.0)]

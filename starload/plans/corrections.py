"""Corrections of a loaded warehouse: a day that arrived late, loads to undo, and prices from purchase records.

Each writes new table versions beside the current ones and switches to them at the end, so a failure
leaves the warehouse as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import tables as TB
from starload.operators.calendar import DEFAULT_START, date_dimension
from starload.plans.ingest import MissingInputError, curated_path, probe_arrivals
from starload.plans.loads import TABLES, Warehouse, fact_defaults, last_loaded_day, log_load, stage_landed, stamp_owners
from starload.schemas import LOAD_INPUTS
from starload.workspace import has_data


def _as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def load_log(spark: SparkSession, wh: Warehouse) -> list:
    """The load log in the order in which it was written: a row for each load, skipped day and roll-back."""
    return spark.table(wh.table("LoadLog")).orderBy("logged_at").collect()


def loaded_days(log: list) -> set[dt.date]:
    """The days whose last entry is a load."""
    return {day for day, status in {row.run_date: row.status for row in log}.items() if status == "loaded"}


def backfill_day(spark: SparkSession, wh: Warehouse, day) -> DataFrame:
    """Bring the fact to the state it would have if ``day``, skipped before, had been loaded in its turn.

    Sets first listed on the day get its date, with one row per element of the day's pages, in place of the rows
    that a later day added; its elements without a set number are added. Rows of all other sets stay. The
    dimensions keep the last loaded day's state. A day that is loaded already changes nothing; one before the
    first load or after the last is refused, as is one with inputs still missing.
    """
    day = _as_date(day)
    done = loaded_days(load_log(spark, wh))
    fact = spark.table(wh.table("OwnedSets"))
    if day in done:
        return fact
    if not min(done) < day < last_loaded_day(spark, wh):
        raise ValueError(f"{day} is not between the first and the last loaded day")
    found = probe_arrivals(spark, wh.raw_root, [day], LOAD_INPUTS)[day]
    missing = [f"{a.source}/{a.dataset}" for a in found if not a.present]
    if missing:
        raise MissingInputError(f"no file for {', '.join(missing)} on {day}")
    landed = stage_landed(spark, wh, day, LOAD_INPUTS, found)
    if wh.owner is not None:
        TB.checked_scalar(landed("Users", "Profile").select("user_id"))

    before = fact.where(F.col("Date").isNull() | (F.col("Date") < F.lit(day)))
    fresh = TB.new_rows_for_merge(before, landed.owned(), wh.fact_key, fact_defaults(day)).select(*fact.columns)
    restated = fresh.select(*wh.fact_key).where("set_num IS NOT NULL").distinct()
    kept = fact.join(restated, wh.fact_key, "left_anti").select(*fact.columns)
    merged = kept.unionByName(stamp_owners(wh, fresh, spark.table(wh.table("Profile"))))
    TB.replace_table_rows(spark, wh.table("OwnedSets"), merged, wh.fmt, last_loaded_day(spark, wh).isoformat())
    log_load(spark, wh, day, "loaded")
    return spark.table(wh.table("OwnedSets"))


def roll_back_loads(spark: SparkSession, wh: Warehouse, day) -> DataFrame:
    """Undo every load after ``day``: tables, curated copies and the last loaded day return to their state then.

    That is the state right after the last day loaded on or before ``day``. Corrections made since are undone
    too. A ``day`` before the first load is refused; one on or after the last loaded day changes nothing. Landed
    files stay, so catching up afterwards loads the undone days again.
    """
    day = _as_date(day)
    if day >= last_loaded_day(spark, wh):
        return spark.table(wh.table("OwnedSets"))
    log = load_log(spark, wh)
    fitting = [i for i, s in enumerate(log) if s.tables and TB.version_tag(s.tables["OwnedSets"]) <= day.isoformat()]
    if not fitting:
        raise ValueError(f"nothing was loaded by {day}")
    target, kept, undone = log[fitting[-1]], log[: fitting[-1] + 1], log[fitting[-1] + 1 :]
    lost = [path for path in target.tables.values() if not has_data(spark, path)]
    if lost:
        raise FileNotFoundError(f"the state of {target.run_date} is no longer stored: {', '.join(lost)}")

    # The copies that the target state had are those that the next load replaced.
    copies = next(s.replaced for s in undone if s.replaced)
    replaced = wh.new_folder("replaced", target.run_date)
    with TB.replaced_directories(spark, {wh.curated(*d): curated_path(copies, *d) for d in LOAD_INPUTS},
                                 {wh.curated(*d): curated_path(replaced, *d) for d in LOAD_INPUTS}):
        TB.switch_locations(spark, {wh.table(name): target.tables[name] for name in TABLES})
    for run_date in sorted(loaded_days(log) - loaded_days(kept)):
        log_load(spark, wh, run_date, "rolled back")
    log_load(spark, wh, target.run_date, "loaded", replaced=replaced)
    return spark.table(wh.table("OwnedSets"))


def first_records(purchases: DataFrame) -> DataFrame:
    """The first record of each owner and set: the earliest landed, then the lowest id; later corrections do not count."""
    return purchases.groupBy("user_id", "set_num").agg(
        F.min_by(F.struct("price", "purchased_on"), F.struct("load_date", "purchase_id")).alias("r")
    ).select("user_id", "set_num", F.col("r.price").alias("Price"), F.col("r.purchased_on").alias("Date"))


def price_from_purchases(spark: SparkSession, wh: Warehouse, purchases: DataFrame, calendar_start=DEFAULT_START) -> DataFrame:
    """Give every owned set the price and date of its first purchase record.

    A row keeps its price or date where there is no record or the record lacks it. The Date dimension grows to
    cover every date of the fact. Running it again with more purchases changes only rows without a record before.
    """
    last = last_loaded_day(spark, wh)
    fact = spark.table(wh.table("OwnedSets"))
    if wh.owner is not None:
        purchases = purchases.where(F.col("user_id") == wh.owner)
    priced = TB.matched_update(fact, first_records(purchases), wh.fact_key, ["Price", "Date"])
    staged = TB.stage_rows(spark, wh.table("OwnedSets"), priced, wh.fmt, last.isoformat())
    low, high = spark.read.format(wh.fmt).load(staged).agg(F.min("Date"), F.max("Date")).first()
    start, end = min(_as_date(calendar_start), low or last), max(last, high or last)
    calendar = TB.stage_rows(spark, wh.table("Date"), date_dimension(spark, start, end), wh.fmt, last.isoformat())
    TB.switch_locations(spark, {wh.table("Date"): calendar, wh.table("OwnedSets"): staged})
    log_load(spark, wh, last, "loaded")
    return spark.table(wh.table("OwnedSets"))

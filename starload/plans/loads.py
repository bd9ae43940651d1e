"""The warehouse loads: the first full load, the daily incremental load and catching up after a stop.

Layout of a warehouse (all paths are arguments):

* ``raw_root``      – the landing zone, ``<Source>/<Dataset>/<YYYY>/<MM>/<DD>/<file>``;
* ``root/curated``  – one typed copy per landed dataset, replaced by each daily load;
* ``root/cleansed`` – directories of the four warehouse tables, registered in the session catalog as
  ``<database>.Sets``, ``.Profile``, ``.Date`` and ``.OwnedSets``, plus the load log ``.LoadLog``.

* ``root/replaced`` – curated copies that later loads replaced, by load.

A daily load writes new versions of all four tables beside the current ones and only then points the
catalog at them, the fact last. The fact's directory is tagged with its run date, so the fact table's
own location records the last day applied; a restart reads it back and continues after it. The load log
keeps where each load left the tables, so that loads can be undone (see ``corrections``).

A warehouse may be kept for a single owner: it takes only that owner's profile and pages, its fact has no
``user_id``, and a day on which the owner has several profile rows is not loaded.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import tables as TB
from starload.operators.calendar import DEFAULT_END, DEFAULT_START, date_dimension
from starload.plans.dimensions import (
    FACT_NULL_COLUMNS,
    build_profile_dimension,
    build_sets_dimension,
    ownership_rows,
)
from starload.plans.ingest import MissingInputError, curated_path, ingest_datasets, probe_arrivals
from starload.schemas import LOAD_INPUTS, SOURCE_FORMATS
from starload.sources.landing import dataset_dirs
from starload.workspace import has_data

TABLES = ("Sets", "Profile", "Date", "OwnedSets")
FACT_KEY = ["user_id", "set_num"]
NEW_FACT_PRICE = 0
LOG_SCHEMA = ("run_date date, status string, missing array<string>, logged_at timestamp, "
              "tables map<string,string>, replaced string")


@dataclass(frozen=True)
class Warehouse:
    """Where a warehouse's landing zone, curated copies and tables live, its catalog database, and its only owner, if any."""

    raw_root: str
    root: str
    database: str
    fmt: str = "parquet"
    owner: int | None = None

    @property
    def fact_key(self) -> list[str]:
        """The columns by which a landed element is known to the fact already."""
        return FACT_KEY if self.owner is None else ["set_num"]

    @property
    def curated_root(self) -> str:
        return f"{self.root.rstrip('/')}/curated"

    def curated(self, source: str, dataset: str) -> str:
        return curated_path(self.curated_root, source, dataset)

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def new_folder(self, kind: str, day) -> str:
        """A folder that no other load uses, for what a load of ``day`` stages or replaces."""
        return f"{self.root.rstrip('/')}/{kind}/{_date(day).isoformat()}~{uuid.uuid4().hex[:8]}"

    def first_location(self, name: str, tag: str) -> str:
        return f"{self.root.rstrip('/')}/cleansed/{name}.v{tag}~{uuid.uuid4().hex[:8]}"


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _require(found, day) -> None:
    missing = [f"{a.source}/{a.dataset}" for a in found if not a.present]
    if missing:
        raise MissingInputError(f"no file for {', '.join(missing)} on {_date(day).isoformat()}")


def log_load(spark: SparkSession, wh: Warehouse, day, status: str, missing: list[str] = (), replaced: str | None = None) -> None:
    """Note what became of ``day``; for a load also where it left the tables and put the curated copies it replaced."""
    tables = {name: TB.table_location(spark, wh.table(name)) for name in TABLES} if status == "loaded" else None
    row = spark.createDataFrame([(_date(day), status, list(missing), dt.datetime.now(), tables, replaced)], LOG_SCHEMA)
    row.write.insertInto(wh.table("LoadLog"))


def load_report(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The load log: per run date its latest status and the datasets that were missing."""
    log = spark.table(wh.table("LoadLog"))
    return log.groupBy("run_date").agg(F.max_by(F.struct("status", "missing"), "logged_at").alias("l")).select(
        "run_date", F.col("l.status").alias("status"), F.col("l.missing").alias("missing")
    )


def full_load(spark: SparkSession, wh: Warehouse, run_date="2025-01-02",
              calendar_start=DEFAULT_START, calendar_end=DEFAULT_END) -> DataFrame:
    """First load: land every dataset of ``run_date`` in the curated zone and create the four tables.

    Refuses, writing nothing, when a warehouse table already exists or an expected file is missing.
    Facts of the first load have null Profile_ID, Date and Price.
    """
    day = _date(run_date)
    for name in (*TABLES, "LoadLog"):
        if spark.catalog.tableExists(wh.table(name)):
            raise TB.TableExistsError(f"table {wh.table(name)} already exists")
    expected = set(dataset_dirs(spark, wh.raw_root, SOURCE_FORMATS)) | set(LOAD_INPUTS)
    found = probe_arrivals(spark, wh.raw_root, [day], expected)[day]
    _require(found, day)
    for source, dataset in expected:
        if has_data(spark, wh.curated(source, dataset)):
            raise TB.TableExistsError(f"a table already exists at {wh.curated(source, dataset)}")
    landed = stage_landed(spark, wh, day, expected, found)
    created = []
    try:
        create_warehouse(spark, wh, landed, day, calendar_start, calendar_end, created)
        with TB.replaced_directories(spark, {wh.curated(*d): landed.path(*d) for d in sorted(expected)}, keep={}):
            pass
    except Exception:
        # Only what this run made is taken back, so that the load can be run again.
        for name in created:
            spark.sql(f"DROP TABLE IF EXISTS {wh.table(name)}")
        raise
    log_load(spark, wh, day, "loaded")
    return spark.table(wh.table("OwnedSets"))


def stage_landed(spark: SparkSession, wh: Warehouse, day, expected, found) -> StagedCopies:
    """Typed copies of the day's landed datasets in a folder of their own, as a function of source and dataset.

    A damaged input fails here, before any curated or warehouse table has changed.
    """
    staging = wh.new_folder("staged", day)
    ingest_datasets(spark, wh.raw_root, staging, day, expected, "fail", replace=False, fmt=wh.fmt,
                    found=found, count_rows=False)
    return StagedCopies(spark, staging, wh.fmt, wh.owner)


@dataclass(frozen=True)
class StagedCopies:
    spark: SparkSession
    root: str
    fmt: str
    owner: int | None = None

    def path(self, source: str, dataset: str) -> str:
        return curated_path(self.root, source, dataset)

    def __call__(self, source: str, dataset: str) -> DataFrame:
        rows = self.spark.read.format(self.fmt).load(self.path(source, dataset))
        return rows if self.owner is None or source != "Users" else rows.where(F.col("user_id") == self.owner)

    def owned(self) -> DataFrame:
        """The day's owned sets in the columns of the fact's key."""
        return ownership_rows(self("Users", "Sets"), keep=("user_id",) if self.owner is None else ())


def create_warehouse(spark: SparkSession, wh: Warehouse, landed: StagedCopies, day: dt.date,
                     calendar_start, calendar_end, created: list[str]) -> None:
    """Create the four tables and the load log from the day's datasets, noting each in ``created``."""
    tag = day.isoformat()
    sets = build_sets_dimension(landed("Catalog", "Sets"), landed("Catalog", "Themes"))
    log = spark.createDataFrame([], LOG_SCHEMA)
    tables = {
        "Sets": sets,
        "Profile": build_profile_dimension(landed("Users", "Profile")),
        "Date": date_dimension(spark, calendar_start, calendar_end),
        "OwnedSets": landed.owned(),
        "LoadLog": log,
    }
    for name, rows in tables.items():
        TB.create_table_as(spark, rows, wh.table(name), wh.first_location(name, tag), wh.fmt)
        created.append(name)
    TB.add_columns(spark, wh.table("OwnedSets"), FACT_NULL_COLUMNS)


def stamp_profiles(fact: DataFrame, profiles_day: DataFrame) -> DataFrame:
    """Every fact row gets Profile_ID = its user_id when that user has a profile row of the day, else null.

    A join with the day's distinct profile users, not a per-row lookup; Spark broadcasts that side only
    when its measured size is under the session threshold.
    """
    users = profiles_day.select("user_id").distinct().withColumn("__has_profile", F.lit(True))
    stamped = fact.join(users, "user_id", "left")
    return stamped.withColumn(
        "Profile_ID", F.when(F.col("__has_profile"), F.col("user_id")).cast("bigint")
    ).select(*fact.columns)


def stamp_owners(wh: Warehouse, fact: DataFrame, profiles_day: DataFrame) -> DataFrame:
    """``stamp_profiles``, or for a single owner's warehouse the owner's one profile row of the day on every row.

    Several profile rows of the owner fail here, before any table has changed.
    """
    if wh.owner is None:
        return stamp_profiles(fact, profiles_day)
    return fact.withColumn("Profile_ID", TB.checked_scalar(profiles_day.select("user_id")))


def fact_defaults(day) -> dict[str, Column]:
    return {
        "Profile_ID": F.lit(None).cast("bigint"),
        "Date": F.lit(_date(day)),
        "Price": F.lit(NEW_FACT_PRICE).cast("decimal(10,2)"),
    }


def incremental_load(spark: SparkSession, wh: Warehouse, run_date=None, calendar_start=DEFAULT_START,
                     found=None) -> DataFrame:
    """Daily load for ``run_date``, today by default.

    1. The four inputs must exist under the zero-padded path of the day, or nothing changes.
    2. The day's Sets, Themes, Profile and owned sets are staged as typed copies, schemas checked.
    3. New versions of Sets, Profile and Date (ending at the run date) are staged.
    4. The fact keeps every row; each element of the day whose (user_id, set_num) matches no fact row is
       added once per occurrence with Date = run date and Price 0.00 (a null set number never matches).
       Every row is then stamped with Profile_ID. The merge and the stamp are one staged rewrite.
    5. The staged copies move into the places of the curated ones, and the catalog is pointed at the staged
       versions, the fact last.

    A failure at any point leaves every curated and warehouse table as it was. Loading a day older
    than the last one does not move the recorded day back.
    """
    day = _date(run_date or dt.date.today())
    if found is None:
        found = probe_arrivals(spark, wh.raw_root, [day], LOAD_INPUTS)[day]
    _require(found, day)
    landed = stage_landed(spark, wh, day, LOAD_INPUTS, found)
    for source, dataset in LOAD_INPUTS:
        TB.require_same_schema(spark, landed(source, dataset), wh.curated(source, dataset), wh.fmt)

    sets = build_sets_dimension(landed("Catalog", "Sets"), landed("Catalog", "Themes"))
    profiles_day = landed("Users", "Profile")
    profile = build_profile_dimension(profiles_day)
    calendar = date_dimension(spark, calendar_start, day)

    fact = spark.table(wh.table("OwnedSets"))
    fresh = TB.new_rows_for_merge(fact, landed.owned(), wh.fact_key, fact_defaults(day))
    merged = stamp_owners(wh, fact.unionByName(fresh), profiles_day)

    tag = max(day, last_loaded_day(spark, wh)).isoformat()
    staged = {
        "Sets": TB.stage_rows(spark, wh.table("Sets"), sets, wh.fmt, tag),
        "Profile": TB.stage_rows(spark, wh.table("Profile"), profile, wh.fmt, tag),
        "Date": TB.stage_rows(spark, wh.table("Date"), calendar, wh.fmt, tag),
        "OwnedSets": TB.stage_rows(spark, wh.table("OwnedSets"), merged, wh.fmt, tag),
    }
    replaced = wh.new_folder("replaced", day)
    with TB.replaced_directories(spark, {wh.curated(*d): landed.path(*d) for d in LOAD_INPUTS},
                                 {wh.curated(*d): curated_path(replaced, *d) for d in LOAD_INPUTS}):
        TB.switch_locations(spark, {wh.table(name): staged[name] for name in TABLES})
    log_load(spark, wh, day, "loaded", replaced=replaced)
    return spark.table(wh.table("OwnedSets"))


def last_loaded_day(spark: SparkSession, wh: Warehouse) -> dt.date:
    """The run date the fact's current directory was written for."""
    tag = TB.version_tag(TB.table_location(spark, wh.table("OwnedSets")))
    if tag is None:
        raise ValueError("the fact table carries no run date")
    return dt.date.fromisoformat(tag)


def catch_up_loads(spark: SparkSession, wh: Warehouse, end="2025-01-31", stop_after=None,
                   ) -> DataFrame:
    """Apply the daily load for every day after the last loaded one through ``end``, in date order.

    A day whose four inputs are not all landed under zero-padded paths is skipped and logged with the
    missing datasets. ``stop_after`` ends the run after that day, as a stop part-way would; calling again
    resumes from the fact's recorded day, so a resumed run equals an uninterrupted one.
    A day whose inputs are damaged fails the run there, with every earlier day loaded. In a single owner's
    warehouse, a day with several profile rows of the owner is logged as ambiguous and left out.
    """
    first = last_loaded_day(spark, wh) + dt.timedelta(days=1)
    last = _date(end)
    if stop_after is not None:
        last = min(last, _date(stop_after))
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    found = probe_arrivals(spark, wh.raw_root, days, LOAD_INPUTS)
    for day in days:
        missing = [f"{a.source}/{a.dataset}" for a in found[day] if not a.present]
        if missing:
            log_load(spark, wh, day, "skipped", missing)
            continue
        try:
            incremental_load(spark, wh, day, found=found[day])
        except TB.ScalarTooManyRowsError:
            log_load(spark, wh, day, "ambiguous profile")
    return spark.table(wh.table("OwnedSets"))


def fact_growth_by_day(fact: DataFrame) -> DataFrame:
    """Per Date value of the fact (null for first-load rows): rows, null keys and distinct owners."""
    return fact.groupBy("Date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("set_num").isNull()).alias("null_keys"),
        F.countDistinct("user_id").alias("owners"),
    )


def rerun_comparison(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per (user_id, set_num), null set number its own group: fact rows after a first and a second run."""
    a = first.groupBy("user_id", "set_num").agg(F.count(F.lit(1)).alias("rows_first"))
    b = second.groupBy("user_id", "set_num").agg(F.count(F.lit(1)).alias("rows_second"))
    j = a.join(b, [a["user_id"].eqNullSafe(b["user_id"]), a["set_num"].eqNullSafe(b["set_num"])], "full_outer")
    return j.select(
        F.coalesce(a["user_id"], b["user_id"]).alias("user_id"),
        F.coalesce(a["set_num"], b["set_num"]).alias("set_num"),
        F.coalesce("rows_first", F.lit(0)).cast("bigint").alias("rows_first"),
        F.coalesce("rows_second", F.lit(0)).cast("bigint").alias("rows_second"),
    )

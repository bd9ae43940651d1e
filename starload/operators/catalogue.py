"""Operators over the daily catalogue snapshots: diffs, type-2 history, validation and statistics.

A set number's *value* on a day is the sorted set of its distinct
``(name, year, theme_id, num_parts, img_url)`` tuples, so repeated rows never look like changes and a
number listed twice with different values compares as a whole. Consecutive snapshot days are the
``load_date`` values present, in order, so a missing day is skipped rather than reported as an empty
catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from starload.functions import setnum

VALUE_COLUMNS = ["name", "year", "theme_id", "num_parts", "img_url"]
SNAPSHOT_COLUMNS = ["set_num", "name", "year", "theme_id", "num_parts", "img_url", "last_modified_dt", "load_date", "file_path"]


def snapshot_days(sets: DataFrame) -> DataFrame:
    """``(load_date, previous_day, day_index)`` for every snapshot day; one small row per day.

    The window has no partition key on purpose: it orders the few distinct days, not the rows.
    """
    days = sets.select("load_date").distinct()
    w = Window.orderBy("load_date")
    return days.select(
        "load_date",
        F.lag("load_date").over(w).alias("previous_day"),
        F.row_number().over(w).alias("day_index"),
    )


def daily_values(sets: DataFrame) -> DataFrame:
    """``(load_date, set_num, value)`` with value the sorted distinct attribute tuples of that day."""
    return sets.groupBy("load_date", "set_num").agg(
        F.array_sort(F.collect_set(F.struct(*VALUE_COLUMNS))).alias("value")
    )


def catalogue_changes(sets: DataFrame) -> DataFrame:
    """Sets added, removed or changed between each snapshot day and the previous one."""
    days = snapshot_days(sets).where(F.col("previous_day").isNotNull())
    values = daily_values(sets)
    now = values.join(days.select("load_date", "previous_day"), "load_date").select(
        F.col("previous_day").alias("from_day"), F.col("load_date").alias("to_day"), "set_num", F.col("value").alias("v_to")
    )
    before = values.join(
        days.select(F.col("previous_day").alias("load_date"), F.col("load_date").alias("to_day")), "load_date"
    ).select(F.col("load_date").alias("from_day"), "to_day", "set_num", F.col("value").alias("v_from"))
    both = now.join(before, ["from_day", "to_day", "set_num"], "full_outer")
    change = (
        F.when(F.col("v_from").isNull(), "added")
        .when(F.col("v_to").isNull(), "removed")
        .when(~F.col("v_from").eqNullSafe(F.col("v_to")), "changed")
    )
    return both.select("from_day", "to_day", "set_num", change.alias("change")).where(F.col("change").isNotNull())


def catalogue_growth(sets: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Per snapshot day: rows, distinct sets and the counts of added, removed and changed sets."""
    changes = catalogue_changes(sets) if changes is None else changes
    size = sets.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("set_num").alias("sets"))
    per_day = changes.groupBy(F.col("to_day").alias("load_date")).agg(
        *[F.count_if(F.col("change") == c).alias(c) for c in ("added", "removed", "changed")]
    )
    days = snapshot_days(sets).select("load_date", F.col("previous_day").isNull().alias("first"))
    out = size.join(days, "load_date").join(per_day, "load_date", "left")
    return out.select(
        "load_date",
        "rows",
        "sets",
        *[F.when(~F.col("first"), F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in ("added", "removed", "changed")],
    )


def set_history_scd2(sets: DataFrame) -> DataFrame:
    """Type-2 history: one row per set number and attribute tuple per run of consecutive snapshot days.

    Runs are found with gaps-and-islands over the snapshot-day index: within one (set, tuple) the index
    minus the row number is constant along a run. Conflicting tuples on a day give overlapping versions.
    """
    days = snapshot_days(sets)
    last_day = days.agg(F.max("load_date")).scalar()
    listed = sets.select("set_num", *VALUE_COLUMNS, "load_date").distinct().join(
        days.select("load_date", "day_index"), "load_date"
    )
    w = Window.partitionBy("set_num", *VALUE_COLUMNS).orderBy("day_index")
    runs = listed.withColumn("run", F.col("day_index") - F.row_number().over(w))
    return (
        runs.groupBy("set_num", *VALUE_COLUMNS, "run")
        .agg(F.min("load_date").alias("valid_from"), F.max("load_date").alias("valid_to"))
        .select("set_num", *VALUE_COLUMNS, "valid_from", "valid_to", (F.col("valid_to") == last_day).alias("is_current"))
    )


def dedupe_set_snapshot(sets: DataFrame) -> DataFrame:
    """Distinct catalogue rows with their number of copies, flagged when the same day lists the number
    with other values."""
    distinct = sets.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct.groupBy("load_date", "set_num").agg(F.count(F.lit(1)).alias("_variants"))
    return distinct.join(per_key, ["load_date", "set_num"]).select(
        *SNAPSHOT_COLUMNS, "copies", (F.col("_variants") > 1).alias("conflict")
    )


QUARANTINE_REASONS = ["parts_invalid", "set_num_blank", "set_num_format", "theme_missing", "theme_unknown", "year_missing"]


def validate_set_rows(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Every catalogue row with the sorted reasons it is unfit for the dimension, and ``valid``."""
    known = themes.select("load_date", F.col("id").alias("theme_id")).distinct().withColumn("_known", F.lit(True))
    j = sets.join(known, ["load_date", "theme_id"], "left")
    norm = setnum.normalized("set_num")
    checks: dict[str, Column] = {
        "parts_invalid": F.col("num_parts").isNull() | (F.col("num_parts") < 0),
        "set_num_blank": F.col("set_num") != norm,
        "set_num_format": ~setnum.is_valid(norm),
        "theme_missing": F.col("theme_id").isNull(),
        "theme_unknown": F.col("theme_id").isNotNull() & F.col("_known").isNull(),
        "year_missing": F.col("year").isNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS]), lambda x: x.isNotNull()
    )
    return j.select(*sets.columns, reasons.alias("reasons")).withColumn("valid", F.size("reasons") == 0)


def sets_key_check(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Per snapshot day, Sets-dimension numbers occurring on two or more rows, with distinct rows and
    catalogue rows behind them."""
    t = themes.select("load_date", F.col("id").alias("theme_id"), F.col("name").alias("Theme"))
    dim = sets.join(t, ["load_date", "theme_id"], "left").select(
        "load_date",
        F.col("set_num").alias("SetNumber"),
        F.struct(
            F.col("set_num"), F.col("name"), F.col("year"), F.col("num_parts"), F.col("Theme"), F.col("img_url")
        ).alias("row"),
    )
    counted = dim.groupBy("load_date", "SetNumber").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("row").alias("distinct_rows")
    ).where(F.col("rows") >= 2)
    catalogue = sets.groupBy("load_date", F.col("set_num").alias("SetNumber")).agg(
        F.count(F.lit(1)).alias("catalogue_rows")
    )
    return counted.join(catalogue, ["load_date", "SetNumber"]).select(
        "load_date", "SetNumber", "rows", "distinct_rows", "catalogue_rows"
    )


def sets_by_year_theme(sets_day: DataFrame) -> DataFrame:
    """Per (year, theme_id) of one day: distinct sets, and the mean part count over distinct (set, parts)."""
    counts = sets_day.groupBy("year", "theme_id").agg(F.countDistinct("set_num").alias("sets"))
    parts = (
        sets_day.where(F.col("num_parts") >= 0)
        .select("year", "theme_id", "set_num", "num_parts")
        .distinct()
        .groupBy("year", "theme_id")
        .agg(F.avg("num_parts").alias("avg_parts"))
    )
    keys = [counts[c].eqNullSafe(parts[c]) for c in ("year", "theme_id")]
    return counts.join(parts, keys, "left").select(
        counts["year"], counts["theme_id"], "sets", F.col("avg_parts").cast("double").alias("avg_parts")
    )


def rank_sets_in_theme(sets_day: DataFrame, top: int = 3) -> DataFrame:
    """Sets holding one of the ``top`` largest part counts of their theme (equal counts share a rank).

    Ranks are computed over the distinct part counts of each theme, not over its sets, so a theme with
    very many sets still ranks a small number of values in one task.
    """
    triples = sets_day.where(F.col("theme_id").isNotNull() & F.col("num_parts").isNotNull()).select(
        "theme_id", "set_num", "num_parts"
    ).distinct()
    values = triples.select("theme_id", "num_parts").distinct()
    w = Window.partitionBy("theme_id").orderBy(F.col("num_parts").desc())
    ranked = values.withColumn("rank", F.dense_rank().over(w).cast("int")).where(F.col("rank") <= top)
    return triples.join(ranked, ["theme_id", "num_parts"]).select("theme_id", "set_num", "num_parts", "rank")


def approx_part_count_quantiles(sets_day: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per theme, approximate median, 90th and 99th percentile of part counts over distinct sets.

    ``accuracy`` 1000 bounds the rank error by 0.1% of each theme's count, well inside 1%, with a
    summary of about a thousand entries per theme.
    """
    values = sets_day.where(F.col("num_parts") >= 0).select("theme_id", "set_num", "num_parts").distinct()
    q = F.percentile_approx("num_parts", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("theme_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "theme_id", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def unmatched_theme_ids(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Theme ids used by catalogue rows that match no theme of the same day."""
    known = themes.select("load_date", F.col("id").alias("theme_id")).distinct()
    orphans = sets.where(F.col("theme_id").isNotNull()).join(known, ["load_date", "theme_id"], "left_anti")
    return orphans.groupBy("theme_id").agg(
        F.countDistinct("set_num").alias("sets"),
        F.count(F.lit(1)).alias("rows"),
        F.min("load_date").alias("first_day"),
        F.max("load_date").alias("last_day"),
    )


def normalize_set_numbers(raw_numbers: DataFrame) -> DataFrame:
    """Per distinct raw set number: trimmed form, validity, and prefix, number and version when valid."""
    raw = raw_numbers.select(F.col("raw")).where(F.col("raw").isNotNull()).distinct()
    norm = setnum.normalized("raw")
    return raw.select("raw", norm.alias("norm")).select(
        "raw", "norm", setnum.is_valid(F.col("norm")).alias("valid"), *setnum.parts(F.col("norm"))
    )


def set_versions(sets: DataFrame) -> DataFrame:
    """Catalogue numbers sharing prefix and number with two or more distinct versions."""
    norm = normalize_set_numbers(sets.select(F.col("set_num").alias("raw"))).where(F.col("valid"))
    based = norm.select(F.concat(F.col("prefix"), F.col("number").cast("string")).alias("base"), "version", "norm")
    return (
        based.groupBy("base")
        .agg(F.array_sort(F.collect_set("version")).alias("versions"), F.countDistinct("norm").alias("set_nums"))
        .where(F.size("versions") >= 2)
    )


def set_lifecycle(sets: DataFrame) -> DataFrame:
    """Per set number over all snapshots: first and last day listed, days listed, distinct attribute
    tuples seen, and whether the latest snapshot still lists it."""
    latest = sets.agg(F.max("load_date")).scalar()
    return sets.groupBy("set_num").agg(
        F.min("load_date").alias("first_listed"),
        F.max("load_date").alias("last_listed"),
        F.countDistinct("load_date").alias("days_listed"),
        F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("versions"),
        (F.max("load_date") == latest).alias("still_listed"),
    )

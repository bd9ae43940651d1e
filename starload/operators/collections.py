"""Operators over users' collection pages and profiles.

A *fetch* is every page of one ``(user_id, list_id, load_date)``; a page landed twice is a *refetch*, and
the copy kept is the one fetched last (ties to the larger ``doc_id``). A user's *current collection* is
their latest fetch day on or before a date, with one copy of every page.

One account may hold a large share of all pages, so nothing here partitions work by user alone: copies
are chosen with partial aggregates keyed by page, and per-user results come from ``groupBy`` with
map-side combining rather than from per-user windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from starload.operators.reshape import explode_array

PAGE_KEY = ["user_id", "list_id", "load_date", "page"]
PAGE_SIZE = 100


def elements(pages: DataFrame, keep=("doc_id", "user_id", "load_date")) -> DataFrame:
    """One row per results element (null elements included), with its 0-based ``pos`` as ``element``."""
    return explode_array(pages, "results", keep=list(keep), element="element", position="pos")


def set_numbers(pages: DataFrame, keep=("user_id", "load_date"), position: str | None = None) -> DataFrame:
    """One row per results element with its nested set number (null for a null element or set).

    ``results.set.set_num`` is read as an array straight from the scan, so no other nested field is read.
    """
    arr = F.col("results.set.set_num")
    if position:
        return pages.select(*keep, F.posexplode(arr).alias(position, "set_num"))
    return pages.select(*keep, F.explode(arr).alias("set_num"))


def owned_pairs(pages: DataFrame) -> DataFrame:
    """(user_id, load_date, set_num) of every element with a non-null set number, copies included."""
    return set_numbers(pages).where(F.col("set_num").isNotNull())


def _kept_order() -> Column:
    return F.struct(F.col("fetched_at"), F.col("doc_id"))


def entries_on_page() -> Column:
    """How many entries a page lists; reads one small field of them, and a null array counts as none."""
    return F.when(F.col("results").isNull(), 0).otherwise(F.size("results.quantity"))


def _dealt(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt by ``columns`` over all shuffle partitions of the session, which are not merged: grouping needs memory."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def results_digest() -> Column:
    """A SHA-256 digest that pages share when their results are equal, element by element, with nulls equal; null for null."""
    text = F.to_json("results", {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.unhex(F.sha2(text, 256))


def refetched_pages(pages: DataFrame) -> DataFrame:
    """Pages landed more than once: copies, the doc_id kept, and whether all copies hold equal results.

    Results are compared by digests made where the pages are read, so no results array is shuffled.
    """
    g = pages.select("doc_id", "fetched_at", *PAGE_KEY, results_digest().alias("_digest")).groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max_by("doc_id", _kept_order()).alias("kept_doc_id"),
        F.count("_digest").alias("_filled"),
        F.min("_digest").alias("_lo"),
        F.max("_digest").alias("_hi"),
    )
    same = (F.col("_filled") == 0) | ((F.col("_filled") == F.col("copies")) & (F.col("_lo") == F.col("_hi")))
    return g.where(F.col("copies") >= 2).select(*PAGE_KEY, "copies", "kept_doc_id", same.alias("same_results"))


def kept_copies(pages: DataFrame) -> DataFrame:
    """One page per (user_id, list_id, load_date, page): the copy fetched last.

    The choice is a partial aggregate over the page key (only keys and two scalars are shuffled); the
    full pages are then kept with a semi join on their unique doc_id.
    """
    kept = pages.groupBy(*PAGE_KEY).agg(F.max_by("doc_id", _kept_order()).alias("doc_id"))
    return pages.join(kept.select("doc_id"), "doc_id", "left_semi")


def page_completeness(pages: DataFrame) -> DataFrame:
    """Per fetch: reported entries, pages expected and seen, entries seen on one copy of each page."""
    # Entries are counted before the grouping, which so never holds the results themselves.
    slim = pages.select("doc_id", "fetched_at", "count", *PAGE_KEY, entries_on_page().alias("n"))
    one = slim.groupBy(*PAGE_KEY).agg(F.max_by("n", _kept_order()).alias("n"), F.max("count").alias("count"))
    out = one.groupBy("user_id", "list_id", "load_date").agg(
        F.max("count").alias("reported"),
        F.count("page").alias("pages_seen"),
        F.sum("n").cast("bigint").alias("entries_seen"),
    )
    expected = F.greatest(F.ceil(F.col("reported") / F.lit(PAGE_SIZE)), F.lit(1)).cast("int")
    return out.select(
        "user_id",
        "list_id",
        "load_date",
        F.col("reported").cast("int").alias("reported"),
        expected.alias("pages_expected"),
        F.col("pages_seen").cast("int").alias("pages_seen"),
        "entries_seen",
        ((F.col("pages_seen") == expected) & (F.col("entries_seen") == F.col("reported"))).alias("complete"),
    )


def latest_fetch_pages(pages: DataFrame, as_of) -> DataFrame:
    """Each user's pages of their greatest load_date on or before ``as_of``, one copy per page."""
    upto = pages.where(F.col("load_date") <= F.lit(as_of).cast("date"))
    latest = upto.groupBy("user_id").agg(F.max("load_date").alias("load_date"))
    # The pages to keep are chosen from their keys alone; the arrays then move once.
    kept = upto.select("doc_id", "fetched_at", *PAGE_KEY).join(latest, ["user_id", "load_date"], "left_semi")
    kept = kept.groupBy(*PAGE_KEY).agg(F.max_by("doc_id", _kept_order()).alias("doc_id"))
    return upto.join(kept.select("doc_id"), "doc_id", "left_semi")


# Element fields the collection reports use, taken from the results array as parallel arrays right at
# the scan, so the Parquet reader skips every other nested field (names, image links, timestamps).
ELEMENT_FIELDS = {
    "set_num": "results.set.set_num",
    "list_id": "results.list_id",
    "quantity": "results.quantity",
    "theme_id": "results.set.theme_id",
    "num_parts": "results.set.num_parts",
}


def latest_collection_snapshot(pages: DataFrame, as_of) -> DataFrame:
    """One row per element of each user's current collection, null elements included.

    Besides the listed columns the rows carry the element's own ``theme_id`` and ``num_parts``.
    """
    slim = pages.select(
        "doc_id", "user_id", "list_id", "load_date", "page", "fetched_at",
        *[F.col(path).alias(f"__{name}") for name, path in ELEMENT_FIELDS.items()],
    )
    current = latest_fetch_pages(slim, as_of)
    zipped = F.arrays_zip(*[F.col(f"__{name}") for name in ELEMENT_FIELDS])
    ex = current.select("user_id", "load_date", "doc_id", F.posexplode(zipped).alias("pos", "e"))
    return ex.select(
        "user_id", "load_date", "doc_id", "pos",
        *[F.col("e").getField(f"__{name}").alias(name) for name in ELEMENT_FIELDS],
    )


def holdings(pages: DataFrame, as_of) -> DataFrame:
    """Elements of the current collections with a non-null set number."""
    return latest_collection_snapshot(pages, as_of).where(F.col("set_num").isNotNull())


def _parts() -> Column:
    ok = F.col("quantity").isNotNull() & F.col("num_parts").isNotNull() & (F.col("num_parts") >= 0)
    return F.coalesce(F.sum(F.when(ok, F.col("quantity").cast("bigint") * F.col("num_parts"))), F.lit(0)).cast("bigint")


def _quantity() -> Column:
    return F.coalesce(F.sum(F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")), F.lit(0)).cast("bigint")


def collection_by_theme(held: DataFrame) -> DataFrame:
    """Per (user_id, theme_id): entries, distinct sets, copies and pieces, from the entries' own set attributes."""
    return held.groupBy("user_id", "theme_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("set_num").alias("sets"),
        _quantity().alias("quantity"),
        _parts().alias("parts"),
    )


def theme_popularity(held: DataFrame) -> DataFrame:
    """Per theme_id: distinct owners, distinct sets and copies held."""
    return held.groupBy("theme_id").agg(
        F.countDistinct("user_id").alias("owners"),
        F.countDistinct("set_num").alias("sets"),
        _quantity().alias("quantity"),
    )


def owners_per_set(held: DataFrame) -> DataFrame:
    return held.groupBy("set_num").agg(F.countDistinct("user_id").alias("owners"))


def top_owned_sets(held: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sets with most owners (ties by set number, binary order), ranked 1 to k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a merge of ``k`` rows per partition.
    """
    top = owners_per_set(held).orderBy(F.col("owners").desc(), F.col("set_num").asc()).limit(k)
    w = Window.orderBy(F.col("owners").desc(), F.col("set_num").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "set_num", "owners")


def user_collection_summary(held: DataFrame) -> DataFrame:
    """Per user: fetch day used, entries, distinct sets, copies, distinct lists and pieces."""
    return held.groupBy("user_id").agg(
        F.max("load_date").alias("as_of"),
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("set_num").alias("sets"),
        _quantity().alias("quantity"),
        F.countDistinct("list_id").alias("lists"),
        _parts().alias("parts"),
    )


def favorite_theme_per_user(held: DataFrame) -> DataFrame:
    """Each user's theme with most distinct sets (ties to the smallest theme_id) and its share of their sets."""
    themed = held.where(F.col("theme_id").isNotNull())
    per_theme = themed.groupBy("user_id", "theme_id").agg(F.countDistinct("set_num").alias("sets"))
    best = per_theme.groupBy("user_id").agg(
        F.max_by(F.struct("theme_id", "sets"), F.struct(F.col("sets"), -F.col("theme_id"))).alias("b")
    )
    total = themed.groupBy("user_id").agg(F.countDistinct("set_num").alias("total"))
    return best.join(total, "user_id").select(
        "user_id",
        F.col("b.theme_id").alias("theme_id"),
        F.col("b.sets").alias("sets"),
        (F.col("b.sets") / F.col("total")).cast("double").alias("share"),
    )


def first_seen_owned(pages: DataFrame) -> DataFrame:
    """Per (user_id, set_num) over all fetches: first and last day, distinct days, entries.

    Pairs are dealt out before they are grouped: hardly any repeat within a part of the pages, and each
    task then groups its share of the pairs only.
    """
    pairs = _dealt(owned_pairs(pages), "user_id", "set_num")
    days = pairs.groupBy("user_id", "set_num", "load_date").agg(F.count(F.lit(1)).alias("entries"))
    return days.groupBy("user_id", "set_num").agg(
        F.min("load_date").alias("first_seen"),
        F.max("load_date").alias("last_seen"),
        F.count("load_date").alias("days_seen"),
        F.sum("entries").alias("entries"),
    )


def disposed_sets(pages: DataFrame) -> DataFrame:
    """Sets a user listed on an earlier fetch day but not on their latest one."""
    latest = pages.groupBy("user_id").agg(F.max("load_date").alias("latest_fetch"))
    seen = owned_pairs(pages).groupBy("user_id", "set_num").agg(F.max("load_date").alias("last_seen"))
    return seen.join(latest, "user_id").where(F.col("last_seen") < F.col("latest_fetch")).select(
        "user_id", "set_num", "last_seen", "latest_fetch"
    )


def collection_changes(pages: DataFrame) -> DataFrame:
    """Per user and fetch day after their first: sets gained and lost since the previous fetch day."""
    days = pages.select("user_id", "load_date").distinct()
    w = Window.partitionBy("user_id").orderBy("load_date")
    steps = days.withColumn("previous_load_date", F.lag("load_date").over(w)).where(
        F.col("previous_load_date").isNotNull()
    )
    pairs = owned_pairs(pages).select("user_id", "load_date", "set_num").distinct()
    shifted = pairs.join(
        steps.select("user_id", F.col("previous_load_date").alias("load_date"), F.col("load_date").alias("to_day")),
        ["user_id", "load_date"],
    ).select("user_id", F.col("to_day").alias("load_date"), "set_num", F.lit(True).alias("before"))
    current = pairs.join(steps.select("user_id", "load_date"), ["user_id", "load_date"], "left_semi").withColumn(
        "now", F.lit(True)
    )
    both = current.join(shifted, ["user_id", "load_date", "set_num"], "full_outer")
    counts = both.groupBy("user_id", "load_date").agg(
        F.count_if(F.col("now") & F.col("before").isNull()).alias("added"),
        F.count_if(F.col("before") & F.col("now").isNull()).alias("removed"),
    )
    entries = (
        pages.select("user_id", "load_date", entries_on_page().alias("n"))
        .groupBy("user_id", "load_date")
        .agg(F.sum("n").cast("bigint").alias("entries"))
    )
    return (
        steps.join(counts, ["user_id", "load_date"], "left")
        .join(entries, ["user_id", "load_date"], "left")
        .select(
            "user_id",
            "load_date",
            "previous_load_date",
            F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
            F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
            F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        )
    )


def set_owner_counts_daily(pages: DataFrame) -> DataFrame:
    """Per (load_date, set_num): distinct owners that day, and distinct users fetched that day."""
    # A user's pages of a day come together, so each task finds the distinct sets of its share of the users.
    fetches = _dealt(pages.select("user_id", "load_date", F.col("results.set.set_num").alias("nums")), "user_id", "load_date")
    listed = fetches.select("user_id", "load_date", F.explode("nums").alias("set_num")).where("set_num IS NOT NULL").distinct()
    owners = listed.groupBy("load_date", "set_num").agg(F.count("user_id").alias("owners"))
    fetched = pages.groupBy("load_date").agg(F.countDistinct("user_id").alias("fetched_users"))
    return owners.join(fetched, "load_date").select("load_date", "set_num", "owners", "fetched_users")


def approx_distinct_owners(pages: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per set number, an HyperLogLog++ estimate of the distinct users that ever listed it.

    At ``rsd`` 0.02 each group's sketch holds 4,096 registers (about 3 KB), so the aggregation buffer
    stays small per set number; 95% of estimates fall within about 4% of the exact count.
    """
    return (
        owned_pairs(pages)
        .groupBy("set_num")
        .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("owners_approx"))
    )


def orphan_owned_sets(pages_day: DataFrame, sets_day: DataFrame) -> DataFrame:
    """Owned set numbers of one day that match no catalogue set number of that day, compared exactly."""
    catalogue = sets_day.select("set_num").distinct()
    return (
        owned_pairs(pages_day)
        .join(catalogue, "set_num", "left_anti")
        .groupBy("set_num")
        .agg(F.countDistinct("user_id").alias("owners"), F.count(F.lit(1)).alias("entries"))
    )


def retired_sets_still_owned(held: DataFrame, sets: DataFrame) -> DataFrame:
    """Held set numbers that left the latest catalogue snapshot: last day listed and distinct owners."""
    latest_day = sets.agg(F.max("load_date")).scalar()
    listed = sets.groupBy("set_num").agg(F.max("load_date").alias("last_listed")).where(
        F.col("last_listed") < latest_day
    )
    owners = held.groupBy("set_num").agg(F.countDistinct("user_id").alias("owners"))
    return owners.join(listed, "set_num").select("set_num", "last_listed", "owners")


def owned_sets_enriched(held: DataFrame, sets_dimension: DataFrame) -> DataFrame:
    """Holdings with the Sets dimension's attributes; repeats in the dimension multiply rows."""
    dim = sets_dimension.select(
        F.col("SetNumber").alias("__set"), "SetName", "CreationYear", "NumberOfParts", "Theme"
    )
    return held.join(dim, held["set_num"] == dim["__set"], "left").select(
        "user_id", "set_num", "quantity", "SetName", "CreationYear", "NumberOfParts", "Theme"
    )


def profile_day_check(profiles: DataFrame, pages: DataFrame) -> DataFrame:
    """Per (user_id, load_date) seen in pages or profiles: profile rows, distinct ones and a status."""
    keys = pages.select("user_id", "load_date").union(profiles.select("user_id", "load_date")).distinct()
    counted = profiles.groupBy("user_id", "load_date").agg(
        F.count(F.lit(1)).alias("profile_rows"),
        F.countDistinct(F.struct(*[F.col(c) for c in profiles.columns])).alias("distinct_rows"),
    )
    out = keys.join(counted, ["user_id", "load_date"], "left").select(
        "user_id",
        "load_date",
        F.coalesce("profile_rows", F.lit(0)).cast("bigint").alias("profile_rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
    )
    status = (
        F.when(F.col("profile_rows") == 0, "none")
        .when(F.col("profile_rows") == 1, "one")
        .when(F.col("distinct_rows") == 1, "repeated")
        .otherwise("conflict")
    )
    return out.withColumn("status", status)


PROFILE_COLUMNS = ["user_id", "username", "location", "last_activity"]


def latest_profile_rows(profiles: DataFrame) -> DataFrame:
    """Per user, the row of their last day; within it the latest last_activity (null lowest), then the
    greatest username. Order-independent, so days can be merged in any grouping with the same result."""
    order = F.struct(F.col("load_date"), F.col("last_activity"), F.col("username"))
    best = profiles.groupBy("user_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in PROFILE_COLUMNS[1:]], F.col("load_date")), order).alias("b")
    )
    return best.select(
        "user_id",
        F.col("b.username").alias("username"),
        F.col("b.location").alias("location"),
        F.col("b.last_activity").alias("last_activity"),
        F.col("b.load_date").alias("last_load_date"),
    )

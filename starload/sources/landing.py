"""The landing zone as data: a listing of files becomes a manifest that every later step filters.

A listing is any DataFrame with ``path`` (relative to the landing root), ``size_bytes`` and ``modified_at``.
It comes either from a stored listing table or from :func:`list_landed_files`, which asks Spark's file
index for one day's directories only (the history may be long; listing starts on the driver).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions import dates, paths
from starload.schemas import SOURCE_FORMATS
from starload.workspace import qualified

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)


def _existing_globs(spark: SparkSession, globs: list[str]) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    keep = []
    for g in globs:
        path = jvm.org.apache.hadoop.fs.Path(g)
        found = path.getFileSystem(conf).globStatus(path)
        if found is not None and len(found) > 0:
            keep.append(g)
    return keep


def list_landed_files(spark: SparkSession, root: str, day=None, days=None) -> DataFrame:
    """List the files under a landing root: everything, only the ``YYYY/MM/DD`` folders of ``day``, or
    those of several ``days`` (listed through one glob per month, then filtered by path date).

    Only file metadata is read (the ``content`` column of ``binaryFile`` is never selected). Spark's
    listing skips names starting with ``_`` or ``.``, so markers and in-flight files never appear.
    """
    base = qualified(spark, root)
    if days is not None:
        months = sorted({_day_path(d)[:7] for d in days})
        globs = [f"{base}/*/*/{m}/*" for m in months]
    elif day is not None:
        globs = [f"{base}/*/*/{_day_path(day)}"]
    else:
        globs = [base]
    globs = _existing_globs(spark, globs)
    if not globs:
        return spark.createDataFrame([], LISTING_SCHEMA)
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(globs)
            .select("path", "length", "modificationTime")
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], LISTING_SCHEMA)
        raise
    return files.select(
        relative_path(F.col("path"), base).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def relative_path(full: F.Column, base_uri: str) -> F.Column:
    """``full`` with the landing root and the following slash removed.

    File metadata may spell a local root as ``file:/x`` or ``file:///x``; both forms are accepted.
    """
    root = base_uri.rstrip("/")
    forms = {root}
    if root.startswith("file:///"):
        forms.add("file:" + root[len("file://"):])
    elif root.startswith("file:/"):
        forms.add("file://" + root[len("file:"):])
    out = full
    for form in sorted(forms, key=len, reverse=True):
        prefix = form + "/"
        out = F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 30)).otherwise(out)
    return out


def _day_path(day) -> str:
    import datetime as dt

    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return f"{d.year:04d}/{d.month:02d}/{d.day:02d}"


def landing_manifest(listing: DataFrame) -> DataFrame:
    """One row per landed file: source, dataset, path date, file and part, with padding, marker and lateness flags."""
    p = F.col("path")
    load_date = paths.path_date(p)
    return listing.select(
        p.alias("path"),
        paths.segment(p, 0).alias("source"),
        paths.segment(p, 1).alias("dataset"),
        load_date.alias("load_date"),
        paths.segment(p, 5).alias("file_name"),
        paths.segment(p, 6).alias("part"),
        paths.is_padded(p).alias("padded"),
        paths.is_marker(p).alias("marker"),
        (F.col("size_bytes") == 0).alias("empty"),
        F.col("size_bytes"),
        F.datediff(dates.utc_date("modified_at"), load_date).cast("int").alias("delay_days"),
        F.col("modified_at"),
        F.size(paths.segments(p)).alias("depth"),
    )


def discover_datasets(listing: DataFrame) -> DataFrame:
    """Distinct (source, dataset) among paths with at least three segments; case is kept."""
    p = F.col("path")
    return (
        listing.where(F.size(paths.segments(p)) >= 3)
        .select(paths.segment(p, 0).alias("source"), paths.segment(p, 1).alias("dataset"))
        .distinct()
    )


def file_names(
    datasets: DataFrame,
    formats: Mapping[str, str] = SOURCE_FORMATS,
    overrides: Mapping[tuple[str, str], str] | None = None,
) -> DataFrame:
    """The file name each (source, dataset) is expected to land as."""
    return datasets.select(
        "source", "dataset", paths.derive_file_name("source", "dataset", formats, overrides).alias("file_name")
    )


def selected_files(manifest: DataFrame, names: DataFrame) -> DataFrame:
    """Manifest rows at ``<source>/<dataset>/<YYYY>/<MM>/<DD>/<file_name>[/<part>]``, zero-padded, not markers."""
    return manifest.where(
        F.col("padded") & ~F.col("marker") & F.col("load_date").isNotNull() & F.col("depth").isin(6, 7)
    ).join(names, ["source", "dataset", "file_name"], "inner")


def select_snapshot(listing: DataFrame, day, names: DataFrame | None = None) -> DataFrame:
    """Each dataset's files for one load date, picked through the dated path; zero-byte files stay in."""
    names = file_names(discover_datasets(listing)) if names is None else names
    manifest = landing_manifest(listing).where(F.col("load_date") == F.lit(day).cast("date"))
    return selected_files(manifest, names).select("source", "dataset", "path", "size_bytes")


def check_arrivals(listing: DataFrame, day, expected: DataFrame | Iterable[tuple[str, str]] | None = None,
                   names: DataFrame | None = None) -> DataFrame:
    """One row per expected (source, dataset): present, files and bytes that :func:`select_snapshot` picks for ``day``."""
    spark = listing.sparkSession
    if expected is None:
        expected = discover_datasets(listing)
    elif not isinstance(expected, DataFrame):
        expected = spark.createDataFrame(list(expected), "source string, dataset string")
    names = file_names(expected) if names is None else names
    picked = (
        select_snapshot(listing, day, names)
        .groupBy("source", "dataset")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    return expected.join(picked, ["source", "dataset"], "left").select(
        "source",
        "dataset",
        (F.coalesce(F.col("files"), F.lit(0)) > 0).alias("present"),
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def late_files(listing: DataFrame, min_delay: int = 1) -> DataFrame:
    """Data files that landed ``min_delay`` or more days after the date in their path."""
    return (
        landing_manifest(listing)
        .where(~F.col("marker") & F.col("load_date").isNotNull() & (F.col("delay_days") >= min_delay))
        .select("path", "source", "dataset", "load_date", "modified_at", "delay_days")
    )


def arrival_gaps(listing: DataFrame, start, end) -> DataFrame:
    """(source, dataset, load_date) for every day in ``[start, end]`` on which the dataset has no file.

    Each dataset's days are generated in place with ``sequence`` (no cross join), then the days that
    :func:`select_snapshot` fills are removed with an anti join.
    """
    datasets = discover_datasets(listing)
    names = file_names(datasets)
    wanted = datasets.select(
        "source",
        "dataset",
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("load_date"),
    )
    filled = selected_files(landing_manifest(listing), names).select("source", "dataset", "load_date").distinct()
    return wanted.join(filled, ["source", "dataset", "load_date"], "left_anti")


def landing_dataset_summary(listing: DataFrame) -> DataFrame:
    """Per (source, dataset): days covered, files, bytes, empty and late files, markers left out."""
    m = landing_manifest(listing).where(~F.col("marker") & F.col("load_date").isNotNull())
    return m.groupBy("source", "dataset").agg(
        F.min("load_date").alias("first_day"),
        F.max("load_date").alias("last_day"),
        F.countDistinct("load_date").alias("days"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.count_if(F.col("delay_days") >= 1).alias("late_files"),
    )


def dataset_dirs(spark: SparkSession, root: str, sources: Iterable[str]) -> list[tuple[str, str]]:
    """The (source, dataset) directories directly under each source of a landing root.

    One directory listing per source on the driver: the result is metadata, one entry per dataset.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for source in sources:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{source}")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and not name.startswith(("_", ".")):
                found.append((source, name))
    return sorted(found)


def snapshot_location(root: str, source: str, dataset: str, day, file_name: str) -> str:
    """``<root>/<source>/<dataset>/<YYYY>/<MM>/<DD>/<file_name>``, zero-padded: a file or a directory of parts."""
    return f"{root.rstrip('/')}/{source}/{dataset}/{_day_path(day)}/{file_name}"

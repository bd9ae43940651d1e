"""Landing -> curated: copy each dataset's snapshot of one day into the curated zone, one table each.

Every expected file is checked before anything is written. ``on_missing`` decides what a missing file
does: ``fail`` writes nothing, ``skip`` writes every dataset that is present, ``stop`` writes the
datasets before the first missing one in name order. The result is one status row per dataset
(``loaded``, ``missing`` or ``skipped``) with the rows copied; other errors are never swallowed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starload.operators.exact_types import with_exact_types
from starload.operators.tables import write_create_only, write_overwrite
from starload.functions.paths import file_name_for
from starload.schemas import MODELLED, SOURCE_FORMATS
from starload.sources.landing import dataset_dirs, snapshot_location
from starload.sources.scans import scan_csv, scan_json

ON_MISSING = ("fail", "skip", "stop")


class MissingInputError(RuntimeError):
    """An expected landed file is absent for the load date."""


@dataclass(frozen=True)
class DatasetStatus:
    source: str
    dataset: str
    status: str
    rows: int | None = None
    file_name: str | None = None
    columns: list[str] | None = None


@dataclass(frozen=True, order=True)
class Arrival:
    source: str
    dataset: str
    file_name: str
    present: bool


def probe_arrivals(spark: SparkSession, raw_root: str, days, expected: Iterable[tuple[str, str]],
                   formats: Mapping[str, str] = SOURCE_FORMATS,
                   file_names: Mapping[tuple[str, str], str] | None = None) -> dict:
    """Presence of each expected dataset's snapshot on each day, by probing its dated path directly.

    A snapshot is present when ``<source>/<dataset>/<YYYY>/<MM>/<DD>/<file_name>`` is a file, or a
    directory holding at least one part file that is not a marker: the same answer as
    :func:`starload.sources.landing.check_arrivals` gives over a listing, with one metadata probe per
    dataset and day instead of a listing of every file. ``formats`` gives each source's file extension;
    ``file_names`` replaces the naming rule for single datasets.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out: dict = {}
    for day in sorted(_as_date(d) for d in days):
        found = []
        for source, dataset in sorted(set(expected)):
            file_name = file_name_for(source, dataset, formats, file_names)
            path = jvm.org.apache.hadoop.fs.Path(snapshot_location(raw_root, source, dataset, day, file_name))
            fs = path.getFileSystem(conf)
            present = False
            if fs.exists(path):
                status = fs.getFileStatus(path)
                present = not status.isDirectory() or any(
                    not c.isDirectory() and not c.getPath().getName().startswith(("_", "."))
                    for c in fs.listStatus(path)
                )
            found.append(Arrival(source, dataset, file_name, present))
        out[day] = sorted(found)
    return out


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def decide(found: list[Arrival], on_missing: str) -> dict[tuple[str, str], str]:
    """Per dataset, ``load``, ``missing`` or ``skipped`` under the ``on_missing`` policy."""
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}")
    ordered = sorted(found, key=lambda a: (a.dataset, a.source))
    any_missing = any(not a.present for a in ordered)
    out: dict[tuple[str, str], str] = {}
    stopped = False
    for a in ordered:
        key = (a.source, a.dataset)
        if not a.present:
            out[key] = "missing"
            stopped = True
        elif on_missing == "fail" and any_missing:
            out[key] = "skipped"
        elif on_missing == "stop" and stopped:
            out[key] = "skipped"
        else:
            out[key] = "load"
    return out


def read_landed(spark: SparkSession, raw_root: str, arrival: Arrival, day,
                formats: Mapping[str, str] = SOURCE_FORMATS) -> DataFrame:
    """The landed snapshot of one dataset and day: a file, or a directory of part files.

    Modelled datasets are read with their explicit schema. Other CSV columns get a type only if all their
    values survive it unchanged; other JSON documents have types of their own.
    """
    location = snapshot_location(raw_root, arrival.source, arrival.dataset, day, arrival.file_name)
    schema = MODELLED.get((arrival.source, arrival.dataset))
    fmt = formats.get(arrival.source, "csv")
    if fmt == "json":
        return scan_json(spark, location, schema)
    if fmt != "csv":
        raise ValueError(f"{arrival.source}: landed files are csv or json, not {fmt}")
    return scan_csv(spark, location, schema) if schema else with_exact_types(scan_csv(spark, location, infer=False))


def curated_path(curated_root: str, source: str, dataset: str) -> str:
    return f"{curated_root.rstrip('/')}/{source}/{dataset}"


def ingest_datasets(
    spark: SparkSession,
    raw_root: str,
    curated_root: str,
    day,
    expected: Iterable[tuple[str, str]],
    on_missing: str = "fail",
    replace: bool = False,
    allow_schema_change: bool = False,
    fmt: str = "parquet",
    found: list[Arrival] | None = None,
    count_rows: bool = True,
    formats: Mapping[str, str] = SOURCE_FORMATS,
    file_names: Mapping[tuple[str, str], str] | None = None,
) -> list[DatasetStatus]:
    """Check the expected datasets of ``day``, then copy each one to be loaded into the curated zone.

    ``replace=False`` writes create-only tables (a first load); ``replace=True`` overwrites them after a
    schema check (a daily load). ``found`` passes arrivals already checked by the caller.
    """
    if found is None:
        found = probe_arrivals(spark, raw_root, [day], expected, formats, file_names)[_as_date(day)]
    plan = decide(found, on_missing)
    if on_missing == "fail" and any(v == "missing" for v in plan.values()):
        return [DatasetStatus(a.source, a.dataset, plan[(a.source, a.dataset)], file_name=a.file_name) for a in found]
    statuses = []
    for a in sorted(found, key=lambda a: (a.dataset, a.source)):
        what = plan[(a.source, a.dataset)]
        if what != "load":
            statuses.append(DatasetStatus(a.source, a.dataset, what, file_name=a.file_name))
            continue
        df = read_landed(spark, raw_root, a, day, formats)
        target = curated_path(curated_root, a.source, a.dataset)
        if replace:
            write_overwrite(df, target, fmt, allow_schema_change)
        else:
            write_create_only(df, target, fmt)
        rows = spark.read.format(fmt).load(target).count() if count_rows else None
        statuses.append(DatasetStatus(a.source, a.dataset, "loaded", rows, a.file_name, sorted(df.columns)))
    return statuses


def ingest_source(
    spark: SparkSession,
    raw_root: str,
    curated_root: str,
    source: str,
    day,
    on_missing: str = "fail",
    replace: bool = False,
) -> DataFrame:
    """Copy every dataset of ``source`` landed for ``day``; one status row per dataset directory."""
    expected = dataset_dirs(spark, raw_root, [source])
    statuses = ingest_datasets(spark, raw_root, curated_root, day, expected, on_missing, replace)
    return spark.createDataFrame(
        [(s.dataset, "loaded" if s.status == "loaded" else s.status, s.rows) for s in statuses],
        "dataset string, status string, rows bigint",
    )


def ingest_any_source(
    spark: SparkSession,
    raw_root: str,
    curated_root: str,
    formats: Mapping[str, str],
    day=None,
    file_names: Mapping[tuple[str, str], str] | None = None,
    on_missing: str = "fail",
    replace: bool = False,
) -> DataFrame:
    """Copy every dataset found under the sources of ``formats`` for ``day``, today by default.

    ``formats`` maps source names to ``csv`` or ``json``. No dataset or schema needs to be known: the landing
    zone's folders name the datasets, and values are copied unchanged. ``file_names`` names the files of datasets
    that do not follow the naming rule, by source and dataset. One status row per dataset.
    """
    day = day or dt.date.today()
    expected = dataset_dirs(spark, raw_root, formats)
    statuses = ingest_datasets(spark, raw_root, curated_root, day, expected, on_missing, replace, formats=formats, file_names=file_names)
    return spark.createDataFrame(
        [(s.source, s.dataset, s.file_name, s.status, s.rows, s.columns) for s in statuses],
        "source string, dataset string, file_name string, status string, rows bigint, columns array<string>")

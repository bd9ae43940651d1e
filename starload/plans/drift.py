"""Schema drift of landed CSV snapshots against the curated schema, checked before an overwrite.

Per landed day, the headers of the day's files are compared with the expected columns (names added or
removed), and the values of the shared columns are tested against the expected types (a column is
*retyped* when some non-empty value no longer casts).
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.schemas import TEXT_TIMESTAMP_FORMAT
from starload.sources.landing import landing_manifest, list_landed_files
from starload.sources.scans import with_landing_columns
from starload.workspace import qualified


def _fits(value: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(value, F.lit(TEXT_TIMESTAMP_FORMAT)).isNotNull()
    return value.try_cast(dtype).isNotNull()


def part_headers(spark: SparkSession, files: list[str]) -> DataFrame:
    """``file, header``: the first line of every CSV file, read on the executors."""
    lines = spark.read.text(files).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("begin"),
        F.monotonically_increasing_id().alias("line"))
    first = lines.where(F.col("begin") == 0).groupBy("file").agg(F.min_by("value", "line").alias("header"))
    return first.select("file", F.regexp_replace("header", "^\ufeff", "").alias("header"))


def landed_schema_drift(spark: SparkSession, raw_root: str, source: str, dataset: str,
                        expected: T.StructType) -> DataFrame:
    """One row per landed day of ``source/dataset``: columns added, removed and retyped, and ``ok``.

    Every part file's header counts: a column that only one part adds or lacks is reported. Files are read
    once per distinct header, whatever the number of days.
    """
    base = qualified(spark, raw_root)
    landed = (
        landing_manifest(list_landed_files(spark, raw_root))
        .where((F.col("source") == source) & (F.col("dataset") == dataset) & ~F.col("marker") & F.col("load_date").isNotNull())
        .select(F.concat(F.lit(f"{base}/"), "path").alias("file"))
    )
    schema = "load_date date, added array<string>, removed array<string>, retyped array<string>, ok boolean"
    files = [r["file"] for r in landed.collect()]
    if not files:
        return spark.createDataFrame([], schema)
    by_header: dict[str, list[str]] = {}
    for row in part_headers(spark, files).collect():
        by_header.setdefault(row["header"], []).append(row["file"])

    types = {f.name: f.dataType for f in expected.fields}
    found = []
    for line, parts in by_header.items():
        header = next(csv.reader([line], doublequote=True), [])
        as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
        rows = with_landing_columns(spark.read.schema(as_text).option("header", "true").option("escape", '"').csv(parts), spark, raw_root)
        changed = [
            F.when(F.count_if(F.col(f"`{c}`").isNotNull() & ~_fits(F.col(f"`{c}`"), types[c])) > 0, c)
            for c in header if c in types
        ]
        found.append(rows.groupBy("load_date").agg(F.array_compact(F.array(*changed)).cast("array<string>").alias("retyped")).select(
            "load_date", "retyped",
            F.array(*[F.lit(c) for c in header if c not in types]).cast("array<string>").alias("added"),
            F.array(*[F.lit(c) for c in types if c not in header]).cast("array<string>").alias("removed")))

    def merged(column: str) -> F.Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(column)))).alias(column)

    days = reduce(DataFrame.unionByName, found).groupBy("load_date").agg(merged("added"), merged("removed"), merged("retyped"))
    return days.withColumn("ok", F.size("added") + F.size("removed") + F.size("retyped") == 0)

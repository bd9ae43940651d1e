"""Reading the stored input tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_day(spark: SparkSession, folder: str, name: str, day) -> DataFrame:
    """Rows of a snapshot table dated ``day``; the filter reaches the Parquet scan."""
    from pyspark.sql import functions as F

    return read_table(spark, folder, name).where(F.col("load_date") == F.lit(day).cast("date"))

"""Idempotent micro-batch sinks for ``foreachBatch``.

A replayed batch (after a failure between writing and committing the checkpoint) must not change the
result: snapshot sinks overwrite the batch's own directory, and append sinks anti-join against what the
table already holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def epoch_dir(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/epoch={batch_id:012d}"


def write_snapshot(table_path: str, fmt: str = "parquet"):
    """A batch function writing each batch's complete result to its own epoch directory."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(epoch_dir(table_path, batch_id))

    return write


def read_latest_snapshot(spark: SparkSession, table_path: str, fmt: str = "parquet") -> DataFrame:
    """The most recent complete epoch written by :func:`write_snapshot`."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    epochs = sorted(
        s.getPath().getName()
        for s in fs.listStatus(path)
        if s.isDirectory() and s.getPath().getName().startswith("epoch=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )
    if not epochs:
        raise FileNotFoundError(f"no complete epoch under {table_path}")
    return spark.read.format(fmt).load(f"{table_path.rstrip('/')}/{epochs[-1]}")

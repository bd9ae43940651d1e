"""Running counts of landed files and bytes per dataset and load day, from a stream of listing rows.

No watermark is set: a late file still updates its day's counts. The state is one row per
(source, dataset, load day), which grows with the number of days, not with the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.sources.landing import landing_manifest
from starload.streaming.sinks import write_snapshot


def arrival_counts(listing: DataFrame) -> DataFrame:
    """Per (source, dataset, load_date) of data files: files, bytes, last arrival and late files."""
    m = landing_manifest(listing).where(~F.col("marker") & F.col("load_date").isNotNull())
    return m.groupBy("source", "dataset", "load_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.max("modified_at").alias("last_arrival"),
        F.count_if(F.col("delay_days") >= 1).alias("late_files"),
    )


def start_arrival_counts(listing_stream: DataFrame, checkpoint: str, table_path: str) -> StreamingQuery:
    """Run the counts over everything available, writing the complete counts of each batch."""
    return (
        arrival_counts(listing_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write_snapshot(table_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

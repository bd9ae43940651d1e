"""The owned-sets fact maintained from a stream of collection pages: each (user_id, set_num) once.

Pages arrive in fetch order; a pair is dated by the earliest page listing it (fetched_at, then doc_id).
Two ways to keep each pair once:

* ``table`` (default): each micro-batch keeps its pairs' earliest listing with a JVM aggregate, drops
  pairs the fact already holds (an anti join on the fact's key columns, filtered first by the batch's
  keys so the fact is not shuffled) and appends the rest. A replayed batch finds its pairs present and
  appends nothing. Each batch still scans the fact's key columns.
* ``state``: a stateful operator (``applyInPandasWithState``) keyed by the pair remembers written
  pairs in the state store, so a batch touches only its own keys however large the fact grows; the
  file sink and the state are checkpointed together. It pays a Python call per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from starload.operators.tables import matching_keys
from starload.schemas import OWNED_SETS_FACT
from starload.workspace import path_exists

NEW_FACT_PRICE = 0

_FIRST = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("set_num", T.StringType()),
        T.StructField("load_date", T.DateType()),
    ]
)
_SEEN = T.StructType([T.StructField("seen", T.BooleanType())])


def listed_elements(pages: DataFrame) -> DataFrame:
    """(user_id, set_num, load_date, fetched_at, doc_id) of every element with a non-null set number."""
    el = pages.select("user_id", "load_date", "fetched_at", "doc_id", F.explode("results.set.set_num").alias("set_num"))
    return el.select("user_id", "set_num", "load_date", "fetched_at", "doc_id").where(F.col("set_num").isNotNull())


def first_listings(elements: DataFrame) -> DataFrame:
    """A stream of (user_id, set_num, load_date), one row per key over the whole stream."""

    def first_time(key, batches, state):
        if state.exists:
            for _ in batches:
                pass
            return
        best = None
        for pdf in batches:
            top = pdf.sort_values(["fetched_at", "doc_id"]).iloc[:1]
            if best is None or (top["fetched_at"].iloc[0], top["doc_id"].iloc[0]) < (
                best["fetched_at"].iloc[0], best["doc_id"].iloc[0]
            ):
                best = top
        state.update((True,))
        yield best[["user_id", "set_num", "load_date"]]

    return elements.groupBy("user_id", "set_num").applyInPandasWithState(
        first_time, _FIRST, _SEEN, "append", GroupStateTimeout.NoTimeout
    )


def as_fact(firsts: DataFrame) -> DataFrame:
    return firsts.select(
        F.col("user_id").cast("bigint"),
        "set_num",
        F.col("user_id").cast("bigint").alias("Profile_ID"),
        F.col("load_date").alias("Date"),
        F.lit(NEW_FACT_PRICE).cast("decimal(10,2)").alias("Price"),
    )


def earliest_in_batch(pages: DataFrame) -> DataFrame:
    """Per (user_id, set_num) of a static batch, the load_date of its earliest page."""
    return (
        listed_elements(pages)
        .groupBy("user_id", "set_num")
        .agg(F.min_by("load_date", F.struct("fetched_at", "doc_id")).alias("load_date"))
    )


def append_new_pairs(spark: SparkSession, fact_path: str, batch: DataFrame, fmt: str = "parquet") -> None:
    """Append the batch's pairs that the fact does not hold yet."""
    # The batch's pairs are used twice (to filter the fact's keys and in the anti join): keep them.
    firsts = earliest_in_batch(batch).persist()
    try:
        fresh = firsts
        if path_exists(spark, fact_path):
            fact = spark.read.format(fmt).load(fact_path)
            existing = matching_keys(fact, firsts, ["user_id", "set_num"])
            fresh = firsts.join(existing, ["user_id", "set_num"], "left_anti")
        as_fact(fresh).write.format(fmt).mode("append").save(fact_path)
    finally:
        firsts.unpersist()


def start_collection_fact(pages_stream: DataFrame, checkpoint: str, fact_path: str,
                          mode: str = "table") -> StreamingQuery:
    """Append each new (user_id, set_num) of the page stream to the Parquet fact at ``fact_path``."""
    if mode == "table":
        def per_batch(batch: DataFrame, batch_id: int) -> None:
            append_new_pairs(batch.sparkSession, fact_path, batch)

        return (
            pages_stream.writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    if mode != "state":
        raise ValueError("mode must be 'table' or 'state'")
    return (
        as_fact(first_listings(listed_elements(pages_stream)))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", fact_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    if not path_exists(spark, fact_path):
        return spark.createDataFrame([], OWNED_SETS_FACT)
    return spark.read.schema(OWNED_SETS_FACT).parquet(fact_path)

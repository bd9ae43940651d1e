"""The profile dimension kept current from a stream of profile rows, by upsert on user_id.

Every micro-batch is merged with :func:`starload.plans.maintenance.upsert_profiles`, which keeps each
user's row of their latest day; rows of a late earlier day never replace a newer profile, so the table
equals the day-by-day merge whatever order the rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starload.plans.maintenance import upsert_profiles


def start_latest_profile(profile_stream: DataFrame, checkpoint: str, table: str) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_profiles(batch.sparkSession, table, batch)

    return (
        profile_stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

"""Exact deduplication with a heavy-hitter split.

A Misra-Gries summary (``DataFrame.stat.freqItems``) proposes the digests that many rows share. Their
exact group sizes and winners are few, so they are broadcast and settle those rows without a shuffle.
All other digests have small groups and meet in an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.stored import stored, without


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                support: float = 1e-4) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Returns id, ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` and ``text_sha256``.
    Texts are equal when their UTF-8 bytes are (compared by SHA-256); a null text counts as empty, so
    nulls and empty texts form one group. Rows that repeat an id are counted separately, and each of
    those with the group's largest id is kept. An empty table gives an empty result.

    ``support`` is the share of all rows from which a digest is treated as heavy: at most ``1 / support``
    digests are ever broadcast.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    digests = stored(docs.select(F.col(id_col).alias("id"), digest.alias("digest")), "digests")

    frequent = digests.select(F.hex("digest").alias("digest")).stat.freqItems(["digest"], support)
    frequent = frequent.select(F.explode("digest_freqItems").alias("digest")).select(F.unhex("digest").alias("digest"))
    winners = (
        digests.join(F.broadcast(frequent), "digest")
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    winners = stored(winners, "heavy-digests")

    heavy = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "digest", "id", F.max("id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size")
    )
    return heavy.unionByName(rest).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no row with a larger id repeats, with their columns unchanged.

    Ids must be unique and not null.
    """
    return without(docs, text_groups(docs, id_col, text_col).where(~F.col("kept")), id_col)

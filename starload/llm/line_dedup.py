"""Removing lines that repeat, exactly or nearly, across a whole collection of documents.

An exact set-similarity join over lines: a line's tokens are its word shingles, ordered from rare to
frequent, and lines meet only on short prefixes of that order (see ``ngram_join``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.ngram_join import repeats_of_earlier
from starload.llm.stored import stored


def drop_repeated_lines(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``id, text, n_lines, n_removed``: each document without the lines that an earlier one matches.

    Lines match when the Jaccard similarity of their ``size``-word shingles is at least ``percent`` / 100;
    a line goes only if it matches an earlier one itself, by document id and line number. Lines with fewer
    words match only the same words, and blank lines are always kept. A null text stays null, with no lines.
    Ids must be unique.
    """
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line", "text"))
    lines = lines.select(F.struct("doc", "line").alias("place"), "text")
    repeats = repeats_of_earlier(lines, size, percent, "place", "text")
    later = repeats.groupBy(F.col("place.doc").alias(id_col)).agg(
        F.collect_set("place.line").alias("removed"))
    joined = docs.select(id_col, F.split(text_col, "\n").alias("lines")).join(stored(later, "repeated-lines"), id_col, "left")
    kept = F.filter("lines", lambda line, i: F.coalesce(~F.array_contains("removed", i), F.lit(True)))
    return joined.select(
        id_col, F.array_join(kept, "\n").alias(text_col),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed"),
    )

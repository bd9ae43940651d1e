"""From raw documents to packed training sequences: five stages, each written before the next one starts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.decontamination import benchmark_passages
from starload.llm.exact_dedup import drop_copies
from starload.llm.language_id import identify, learn_profile
from starload.llm.ngram_join import near_copies
from starload.llm.packing import pack
from starload.llm.stored import stored, temporary_tables, without
from starload.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their text, declaration or source places in a language of the collection.

    Blank texts go. If no document declares a language there is none to compare with, and all others stay.
    """
    profile = learn_profile(docs)
    if not profile.languages:
        return docs.where(F.col("text").rlike(r"\S"))
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
                       F.col("source").alias("host"), F.lit("").alias("suffix"))
    languages = identify(rows, profile)
    return without(docs, languages.where("lang IS NULL").withColumnRenamed("id", "doc_id"), "doc_id")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without(docs, near_copies(docs).where("doc_id != component_id"), "doc_id")


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return without(docs, benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")), "doc_id")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("distinct_documents", distinct_documents),
    ("free_of_benchmarks", free_of_benchmarks),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the folder's documents.

    The tables that a stage writes on its way are deleted when its result is stored.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark) as keep:
            docs = keep(stage(spark, docs, sf_dir), name)
    return docs

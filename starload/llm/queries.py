"""Each operator applied to its whole stored table: functions of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.byte_pairs import decode, encode
from starload.llm.decontamination import benchmark_passages
from starload.llm.exact_dedup import text_groups
from starload.llm.hash_tree import folded, prove, record_hash, siblings
from starload.llm.language_id import identify, learn_profile
from starload.llm.line_dedup import drop_repeated_lines
from starload.llm.ngram_join import near_copies
from starload.llm.packing import pack
from starload.llm.personal_data import BASE, find_personal_data, span_list
from starload.llm.quality_trees import score_quality
from starload.llm.ranked_search import search
from starload.llm.token_counts import count_tokens
from starload.llm.url_reputation import judge_urls, url_parts
from starload.sources.tables import read_table

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
TOKEN_LIMIT = 1024


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds the context limit."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and whether it is the one kept."""
    return text_groups(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow, by url rules and by the quality labels of the articles their urls name."""
    pages = read_table(spark, folder, "pages")
    host, path = url_parts(F.col("url"))
    article = F.regexp_extract(path, r"^/[a-z]+/([0-9]{1,18})", 1)
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").cast("string").alias("article"), F.col("quality").alias("good"))
    outcomes = pages.select(host.alias("host"), article.alias("article")).join(labels, "article").select("host", "good")
    return judge_urls(pages, outcomes, URL_RULES)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    rows = find_personal_data(read_table(spark, folder, "documents"))
    base = F.filter("found", lambda s: s.kind.isin(*BASE))
    kinds = F.transform("found", lambda s: s.kind)
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in BASE]
    counts = [n.cast("long").alias(f"n_{k}") for n, k in zip(counts, BASE)]
    return rows.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, 90% alike."""
    return near_copies(read_table(spark, folder, "documents"), size=3, percent=90)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and the place."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, from its visible text, its html tag, its host and its suffix."""
    profile = learn_profile(read_table(spark, folder, "documents"))
    host, _ = url_parts(F.col("url"))
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2})", 1))
    pages = read_table(spark, folder, "pages").select(
        F.col("page_id").alias("id"), visible.alias("text"), declared.alias("declared"),
        host.alias("host"), F.element_at(F.split(host, r"\."), -1).alias("suffix"))
    return identify(pages, profile).withColumnRenamed("id", "page_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item, by the terms they share."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = decode(encode(read_table(spark, folder, "documents"), ranks), ranks)
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The hash manifest of all documents, tried on copies of which about half lost their line breaks."""
    docs = read_table(spark, folder, "documents")

    def leaf(text: Column) -> Column:
        return record_hash("doc_id", "source", "lang", "n_chars", text)

    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), leaf(tampered).alias("found"))
    rows = prove(rows, "leaf", "doc_id", "source", carried=["found"])
    rows = rows.withColumn("folded_root", folded(F.col("found"), F.col("proof")))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

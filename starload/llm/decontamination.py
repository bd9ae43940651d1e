"""Finding benchmark passages in documents.

Shared shingles, not fingerprints, decide where a document is looked at: a window as long as a benchmark
item is laid wherever the two share one (without one they cannot be similar). Windows and items get SimHash
fingerprints, which meet on blocks of bits: two fingerprints within the radius agree in at least one of
``RADIUS + 1`` blocks. Pairs within the radius are then compared exactly, each shingle weighing as often as it
occurs. All steps are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.stored import stored

RADIUS = 21  # of 64 bits; sets that are 80% alike differ in 10 bits on average, with a deviation of 3
MOST_BROADCAST = 2_000_000  # benchmark shingles; a larger benchmark is joined by shuffling
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The text's words with A-Z lower-cased; none for a null text."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(plain, r"[\x20\x09-\x0D]+"), "")


def shingles(column: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; of the whole sequence when there are fewer words."""
    n = F.size(column)
    runs = F.transform(F.sequence(F.lit(0), n - size), lambda i: F.xxhash64(*[F.get(column, i + k) for k in range(size)]))
    return F.when(n >= size, runs).when(n > 0, F.array(F.xxhash64(F.col(column)))).otherwise(F.array().cast("array<bigint>"))


def simhash(hashes: Column) -> Column:
    """Bit i is set when it is set in more than half of the hashes."""
    half = F.size(hashes) / 2

    def bit(i: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, i).cast("int"))
        return F.when(ones > half, F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).otherwise(F.lit(0).cast("bigint"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda bits, i: bits.bitwiseOR(bit(i)))


def blocks(fingerprint: Column) -> Column:
    """The ``RADIUS + 1`` blocks of a fingerprint, each as ``block number * 16 + bits``."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[
        F.lit(16 * i) + F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ])


def shared_weight(one: Column, two: Column) -> Column:
    """How many shingles two lists share, repeats counted as often as both have them."""
    def times(values: Column, x: Column) -> Column:
        return F.size(values) - F.size(F.array_remove(values, x))

    return F.aggregate(F.array_intersect(one, two), F.lit(0), lambda n, x: n + F.least(times(one, x), times(two, x)))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, item_id, start_word, similarity``: the best window of each document that repeats an item.

    Similar means that the weighted shingles of ``size`` words have a Jaccard similarity of at least
    ``percent`` / 100. An item with fewer words is found only as a whole document. Null and empty texts
    match nothing, nor does an empty benchmark. Repeated document rows give one result.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).select("item_id", shingles("words", size).alias("of_item"))
    items = stored(items.withColumn("print_item", simhash(F.col("of_item"))), "benchmark-items")
    places = items.select("item_id", F.size("of_item").alias("n"), F.posexplode("of_item").alias("at", "shingle"))
    small = places.count() <= MOST_BROADCAST

    def split(rows: DataFrame) -> DataFrame:
        return rows.withColumn("words", words(F.col("text"))).withColumn("of_text", shingles("words", size)).drop("text", "words")

    whole = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = split(whole)
    # The outer form keeps the planner from adding a filter that splits the text again for every word.
    found = texts.select("id", F.posexplode_outer("of_text").alias("pos", "shingle"))
    found = found.join(F.broadcast(places) if small else places, "shingle")
    start = F.greatest(F.col("pos") - F.col("at"), F.lit(0))
    windows = stored(found.select("id", "item_id", "n", start.alias("start")).distinct(), "benchmark-windows")

    named = windows.groupBy("id").agg(F.collect_set(F.struct("item_id", "start", "n")).alias("windows"))
    laid = split(whole.join(named, "id")).select(  # only the documents with windows are split again
        "id", "of_text", F.explode("windows").alias("w")).select(
        "id", "w.item_id", "w.start", F.slice("of_text", F.col("w.start") + 1, F.col("w.n")).alias("of_window"))
    laid = stored(laid.withColumn("print_window", simhash(F.col("of_window"))), "benchmark-prints")

    prints = laid.select("id", "item_id", "start", "print_window", F.explode(blocks(F.col("print_window"))).alias("block"))
    targets = items.select("item_id", "print_item", F.explode(blocks(F.col("print_item"))).alias("block"))
    near = prints.join(targets, ["item_id", "block"]).where(
        F.bit_count(F.col("print_window").bitwiseXOR(F.col("print_item"))) <= RADIUS
    ).select("id", "item_id", "start").distinct()

    shared = shared_weight(F.col("of_window"), F.col("of_item"))
    compared = laid.join(near, ["id", "item_id", "start"]).join(items, "item_id").select(
        "id", "item_id", "start", shared.alias("shared"), (F.size("of_window") + F.size("of_item")).alias("both"))
    compared = compared.where(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared")))
    similarity = F.col("shared") / (F.col("both") - F.col("shared"))
    best = compared.groupBy("id", "item_id").agg(F.max(F.struct(similarity.alias("similarity"), (-F.col("start")).alias("start"))).alias("best"))
    return best.select(F.col("id").alias(id_col), "item_id", (-F.col("best.start")).alias("start_word"), "best.similarity")

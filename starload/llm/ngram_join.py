"""Near-copy groups by an exact Jaccard join on word shingles.

Each text's shingles are ordered rare-first. Two sets that are similar enough share a shingle within short
prefixes of that order, so texts meet on prefix shingles only. Their lengths, the shared shingle's
positions and a parity bitmap of the sets (the suffix filter: it bounds how many shingles differ) rule out
most pairs; those left are compared shingle by shingle, each once.

Large groups of near copies never meet pair by pair. Every shingle's group has a hub, the text that has it
earliest in its order and so has the fewest shingles of its own. Texts are first compared with their best
hub; only texts that this leaves unconnected go on to meet the rest of their groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.components import components
from starload.llm.stored import stored
from starload.llm.text_arrays import by_text, mix, shingle_sets, shingles_of, slices

RARITY_BITS = 17  # shingles are counted in 2**17 buckets, a table of fixed size
PARITY_WORDS = 8  # of 64 bits
LONG_SET = 1000  # shingles; longer sets also get a bitmap of LONG_WORDS, for the short one fills up
LONG_WORDS = 128
WANTED_BITS = 22  # a fixed-size filter of the texts whose whole sets are needed


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def _rarity(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """Ranks of the shingles' hash buckets, from rare to frequent, in 16 bits."""
    buckets = 1 << RARITY_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                counts += np.bincount(_bucket(shingles_of(part, size)[0]), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = rows.toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[table["bucket"].to_numpy(np.int64)] = table["n"].to_numpy(np.int64)
    ranks = np.empty(buckets, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(buckets)
    return (ranks >> (RARITY_BITS - 16)).astype(np.uint16)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _parities(shingles: np.ndarray, bounds: np.ndarray, words: int) -> pa.Array:
    """Per set a bitmap in which each shingle flips one bit."""
    bit = np.uint64(1) << (shingles & np.uint64(63))
    word = (shingles >> np.uint64(6)) & np.uint64(words - 1)
    out = np.empty((len(bounds) - 1, words), np.uint64)
    for k in range(words):
        flipped = np.append(np.uint64(0), np.bitwise_xor.accumulate(np.where(word == k, bit, np.uint64(0))))
        out[:, k] = flipped[bounds[1:]] ^ flipped[bounds[:-1]]
    return _lists(out.ravel(), np.arange(len(out) + 1) * words)


def _long_parities(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """As ``_parities`` with more words for the long sets, and nothing for the others."""
    bits = LONG_WORDS * 64
    rows = [np.empty(0, np.int64)]
    sizes = np.where(np.diff(bounds) > LONG_SET, LONG_WORDS, 0)
    for i in np.flatnonzero(sizes):
        flips = np.bincount((shingles[bounds[i] : bounds[i + 1]] & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
        rows.append(np.packbits((flips & 1).astype(np.uint8)).view(np.int64))
    return _lists(np.concatenate(rows), np.append(0, np.cumsum(sizes)))


def _set_ids(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One 64-bit hash per set: the sum of its shingles' hashes."""
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(1))))
    return pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))


def _prefixes(shingles: np.ndarray, bounds: np.ndarray, ranks: np.ndarray, percent: int) -> pa.Array:
    """The rarest shingles of each set, as many as a similar set must share one of.

    Sets too small to be similar to any different set have none.
    """
    n = np.diff(bounds)
    rows = np.repeat(np.arange(len(n)), n)
    order = by_text(np.argsort(ranks[_bucket(shingles)], kind="stable"), rows)
    wanted = np.where(100 * n >= percent * (n + 1), n - -(-percent * n // 100) + 1, 0)
    wanted[n == 0] = 0
    in_prefix = np.arange(len(rows)) - bounds[rows] < wanted[rows]
    return _lists(shingles[order][in_prefix], np.append(0, np.cumsum(wanted)))


def _signatures(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Per row: the id of its shingle set, the set's size, its parity bitmap and its rare-first prefix."""
    ranks = docs.sparkSession.sparkContext.broadcast(_rarity(docs, text_col, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for shingles, bounds in shingle_sets(batch.column(1), size):
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), _set_ids(shingles, bounds), pa.array(np.diff(bounds), pa.int64()),
                     _parities(shingles, bounds, PARITY_WORDS), _long_parities(shingles, bounds),
                     _prefixes(shingles, bounds, ranks.value, percent)],
                    ["id", "set_id", "n", "parity", "long_parity", "prefix"],
                )
                first += n

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, set_id long, n long, parity array<long>, long_parity array<long>, prefix array<long>"
    return stored(docs.select(id_col, text_col).mapInArrow(sign, schema), "shingle-prefixes")


def _similar_lengths(n1: Column, n2: Column, percent: int) -> Column:
    return (100 * n1 >= percent * n2) & (100 * n2 >= percent * n1)


def _enough_left(n1: Column, pos1: Column, n2: Column, pos2: Column, percent: int) -> Column:
    """Whether the sets can still overlap enough when this is the first shingle they share."""
    return F.least(n1 - pos1, n2 - pos2) * (100 + percent) >= percent * (n1 + n2)


def _differing(parity1: Column, parity2: Column) -> Column:
    return sum((F.bit_count(parity1[i].bitwiseXOR(parity2[i])) for i in range(PARITY_WORDS)), F.lit(0))


def _few_differences(n1: Column, parity1: Column, n2: Column, parity2: Column, percent: int) -> Column:
    """Whether the bitmaps differ in no more bits than similar sets may differ in shingles."""
    return _differing(parity1, parity2) * (100 + percent) <= (100 - percent) * (n1 + n2)


def _whole_sets(docs: DataFrame, id_col: str, text_col: str, size: int, wanted: DataFrame) -> DataFrame:
    """``set_id, shingles`` of at least the rows whose ids are in ``wanted``.

    A bitmap of hashed ids of fixed size, whatever the number of ids, spares most other texts the work.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(1 << WANTED_BITS))
    words = (
        wanted.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas()
    )
    bitmap = np.zeros(1 << (WANTED_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    bitmap = docs.sparkSession.sparkContext.broadcast(np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).filter(pa.array(bitmap.value[batch.column(0).to_numpy()]))
            for shingles, bounds in shingle_sets(texts, size):
                yield pa.RecordBatch.from_arrays([_set_ids(shingles, bounds), _lists(shingles, bounds)], ["set_id", "shingles"])

    rows = docs.select(F.col(id_col).alias("id"), text_col).select(slot.alias("slot"), text_col)
    found = rows.mapInArrow(sets, "set_id long, shingles array<long>")
    return stored(found.dropDuplicates(["set_id"]), "shingle-sets")


def similar_pairs(docs: DataFrame, pairs: DataFrame, classes: DataFrame, id_col: str, text_col: str,
                  size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set ids whose sets reach the similarity, by comparing the whole sets."""
    long = classes.where(F.col("n") > LONG_SET).select("set_id", "n", "long_parity")
    one = long.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("long_parity").alias("parity_a"))
    two = long.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("long_parity").alias("parity_b"))
    differing = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    too_far = differing * (100 + percent) > (100 - percent) * (F.col("n_a") + F.col("n_b"))
    pairs = pairs.join(one, "a", "left").join(two, "b", "left").where(F.coalesce(~too_far, F.lit(True))).select("a", "b")
    pairs = stored(pairs, "candidate-pairs")
    ends = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id")))
    sets = _whole_sets(docs, id_col, text_col, size, classes.join(ends.distinct(), "set_id", "left_semi").select("id"))
    first = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    compared = pairs.join(first, "a").join(second, "b").where(100 * shared >= percent * union)
    return stored(compared.select("a", "b"), "similar-pairs")


def _sharing_shingles(keys: DataFrame, hub: list[str], key: str) -> DataFrame:
    """The rows of ``keys`` whose shingle another set has too, each with its group's size and hub.

    ``key`` names the column that identifies a set. The hub is the group's least row by the columns ``hub``.
    One shuffle by shingle serves both the grouping and the join back; both sides need the same filters for that.
    """
    keys = keys.where(f"{key} IS NOT NULL AND shingle IS NOT NULL").repartition("shingle")
    groups = keys.groupBy("shingle").agg(F.count("*").alias("texts"), F.min(F.struct(*hub)).alias("hub")).where("texts > 1")
    return stored(keys.join(groups, "shingle").where(f"{key} != hub.{key}"), "shared-shingles")


def _likely_hubs(members: DataFrame, marks: DataFrame, percent: int, key: str) -> DataFrame:
    """``a, b, differing``: sets with those of their hubs that lengths, positions and bitmaps do not rule out."""
    hub = F.col("hub")
    pairs = members.where(
        _similar_lengths(F.col("n"), hub["n"], percent)
        & _enough_left(F.col("n"), F.col("pos"), hub["n"], hub["pos"], percent)
    ).select(F.col(key).alias("one"), hub[key].alias("two")).distinct()
    one, two = (marks.select(*[F.col(c).alias(f"{c}_{s}") for c in marks.columns]) for s in "ab")
    pairs = pairs.join(one, F.col("one") == F.col(f"{key}_a")).join(two, F.col("two") == F.col(f"{key}_b"))
    likely = pairs.where(_few_differences(F.col("n_a"), F.col("parity_a"), F.col("n_b"), F.col("parity_b"), percent))
    return stored(likely.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"),
                                _differing(F.col("parity_a"), F.col("parity_b")).alias("differing")), "hub-pairs")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: ``id, n_shingles, component_id``.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; ``component_id`` is the smallest id reachable by links. A document with fewer words
    has its whole word sequence as its one shingle. Null texts and texts without words have no shingles,
    link with nothing and are their own components. Equal texts share a set and link.
    """
    signed = _signatures(docs, id_col, text_col, size, percent)

    sets = stored(signed.where("size(prefix) > 0").select("set_id", "n", "prefix").dropDuplicates(["set_id"]), "distinct-sets")
    members = _sharing_shingles(sets.select("set_id", "n", F.posexplode("prefix").alias("pos", "shingle")), ["pos", "set_id", "n"], "set_id")
    met = members.select("set_id").unionByName(members.select("hub.set_id")).distinct()
    classes = signed.drop("prefix").dropDuplicates(["set_id"]).join(met, "set_id", "left_semi")
    classes = stored(classes, "sets-that-meet")
    marks = classes.select("set_id", "n", "parity")
    to_hubs = _likely_hubs(members, marks, percent, "set_id")
    best = to_hubs.groupBy("a").agg(F.min_by("b", F.struct("differing", "b")).alias("b"))
    hub_links = similar_pairs(docs, best, classes, id_col, text_col, size, percent)
    known = stored(components(hub_links), "known-components")

    # Texts still unconnected meet their other hubs, and the rest of their groups outside the main component.
    def placed(rows: DataFrame, column: str, name: str) -> DataFrame:
        found = rows.join(known.select(F.col("node").alias(column), F.col("component").alias(name)), column, "left")
        return found.withColumn(name, F.coalesce(name, column))

    other_hubs = placed(placed(to_hubs, "a", "of_a"), "b", "of_b").where("of_a != of_b").select("a", "b")
    others = placed(members.where("texts > 2").select("shingle", "set_id", "n", "pos"), "set_id", "component")
    split = others.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min(F.struct("pos", "set_id", "component")).alias("first"),
    ).where("low != high").select("shingle", F.col("first.component").alias("main"))
    open_groups = stored(others.join(split, "shingle").join(marks.select("set_id", "parity"), "set_id"), "open-groups")
    x, y = open_groups.where("component != main").alias("x"), open_groups.alias("y")
    col = F.col
    rest = x.join(y, (
        (col("x.shingle") == col("y.shingle")) & (col("x.component") != col("y.component"))
        & ((col("y.component") == col("y.main")) | (col("x.set_id") < col("y.set_id")))
        & _similar_lengths(col("x.n"), col("y.n"), percent)
        & _enough_left(col("x.n"), col("x.pos"), col("y.n"), col("y.pos"), percent)
        & _few_differences(col("x.n"), col("x.parity"), col("y.n"), col("y.parity"), percent)
    )).select(col("x.set_id").alias("a"), col("y.set_id").alias("b"))
    rest = rest.unionByName(other_hubs).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    rest_links = similar_pairs(docs, rest, classes, id_col, text_col, size, percent)

    labels = components(hub_links.unionByName(rest_links)).select(F.col("node").alias("set_id"), "component")
    first = signed.where("n > 0").groupBy("set_id").agg(F.min("id").alias("first"))
    first = stored(first.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "first-of-sets")
    lowest = stored(first.groupBy("component").agg(F.min("first").alias("lowest")), "first-of-components")
    owners = stored(first.join(lowest, "component").select("set_id", "lowest"), "components-of-sets")
    return signed.select("id", "set_id", "n").join(owners, "set_id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"))


def repeats_of_earlier(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The ids of the rows that are similar to a row with a smaller id, each once.

    Similarity is as in ``near_copies``, but links do not chain: every id returned has a match of its own.
    Each set is first compared with the likeliest of the first sets that share a prefix shingle with it; only
    sets that this leaves without a match meet all earlier sets of their groups. Ids must be unique.
    """
    signed = _signatures(docs, id_col, text_col, size, percent).where("n > 0")
    sets = signed.groupBy("set_id").agg(F.min(F.struct("id", "n", "prefix")).alias("first")).select("set_id", "first.*")
    sets = stored(sets, "first-of-sets")
    equal = signed.select("id").join(sets.select("id"), "id", "left_anti")

    keys = sets.where("size(prefix) > 0").select("id", "n", F.posexplode("prefix").alias("pos", "shingle"))
    members = _sharing_shingles(keys, ["id", "n", "pos"], "id")
    met = members.select("id").unionByName(members.select("hub.id")).distinct()
    classes = stored(signed.drop("prefix").join(met, "id", "left_semi"), "sets-that-meet")
    marks = classes.select("id", "set_id", "n", "parity")
    to_hubs = _likely_hubs(members, marks, percent, "id")
    best = stored(to_hubs.groupBy("a").agg(F.min_by("b", F.struct("differing", "b")).alias("b")), "best-hubs")
    matched = similar_pairs(docs, best, classes, id_col, text_col, size, percent).select("a").distinct()

    others = members.where("texts > 2").select("shingle", "id", "n", "pos").join(marks.drop("n"), "id")
    x = others.join(matched.withColumnRenamed("a", "set_id"), "set_id", "left_anti").alias("x")
    y, col = others.alias("y"), F.col
    rest = x.join(y, (
        (col("x.shingle") == col("y.shingle")) & (col("y.id") < col("x.id"))
        & _similar_lengths(col("x.n"), col("y.n"), percent)
        & _enough_left(col("x.n"), col("x.pos"), col("y.n"), col("y.pos"), percent)
        & _few_differences(col("x.n"), col("x.parity"), col("y.n"), col("y.parity"), percent)
    )).select(col("x.set_id").alias("a"), col("y.set_id").alias("b"))
    other_hubs = to_hubs.select("a", "b").join(matched, "a", "left_anti").join(best, ["a", "b"], "left_anti")
    late = similar_pairs(docs, rest.unionByName(other_hubs).distinct(), classes, id_col, text_col, size, percent)
    matched = matched.unionByName(late.select("a").distinct()).withColumnRenamed("a", "set_id")
    return equal.unionByName(sets.join(matched, "set_id", "left_semi").select("id")).withColumnRenamed("id", id_col)

"""A Merkle manifest of a table: one root hash, and for every row a short proof that the root covers it.

Rows are the leaves of one tree per group (a source, say), and the groups' roots are the leaves of a last
tree. A run of up to ``FANOUT`` neighbours is hashed into their parent. Only every ``STORED_EVERY``-th level
is stored. Proofs are made from the top down: below each stored node the missing levels are hashed again
from the stored nodes at its foot, give their siblings, and are dropped. So no task ever holds more than one
such small tree, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.stored import stored

FANOUT = 3
STORED_EVERY = 5
WIDTH = FANOUT**STORED_EVERY  # nodes at the foot of each subtree
PROOF = "array<struct<before:string,after:string>>"


def record_hash(*values: Column | str) -> Column:
    """SHA-256 over the values, each as its length in UTF-8 bytes, a colon and itself, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda d, run: F.sha2(F.concat(run.before, d, run.after), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one string, from the leaf's level to the root's."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run.before, run.after)), "")


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their position within ``grp`` from 0, and ``n``, their group's size.

    Rows are sorted by ranges, so a large group spreads over many tasks; only the sizes of the groups' parts
    are summed up per group.
    """
    rows = rows.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
    rows = stored(rows.withColumn("seq", F.monotonically_increasing_id()), "sorted-leaves")
    rows = rows.withColumn("part", F.shiftright("seq", 33))
    parts = rows.groupBy("grp", "part").agg(F.min("seq").alias("begin"), F.count("*").alias("size"))
    group = Window.partitionBy("grp")
    before = F.sum("size").over(group.orderBy("part")) - F.col("size")
    parts = parts.select("grp", "part", (before - F.col("begin")).alias("shift"), F.sum("size").over(group).alias("n"))
    return rows.join(parts, ["grp", "part"]).withColumn("place", F.col("seq") + F.col("shift")).drop("seq", "part", "shift")


def levels(digests: Column, n: Column) -> Column:
    """All levels of a subtree from its foot up; ``n`` is the number of nodes in the whole group at its foot.

    A subtree that is its group's whole tree ends where one node is left, any other after ``STORED_EVERY`` steps.
    """
    steps = F.filter(F.array(*[F.lit(FANOUT**i).cast("bigint") for i in range(STORED_EVERY)]), lambda width: n > width)

    def parents(nodes: Column) -> Column:
        runs = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))
        return F.transform(runs, lambda first: F.sha2(F.array_join(F.slice(nodes, first, FANOUT), ""), 256))

    return F.aggregate(steps, F.array(digests), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored subtrees from the leaves up, each with the nodes at its foot, and the groups' roots.

    ``nodes`` have ``grp, place, n, digest`` and further columns, which stay with the leaves.
    """
    stages = []
    while True:
        own = [c for c in nodes.columns if c not in ("grp", "n", "place")]
        tree = F.floor(F.col("place") / WIDTH).alias("tree")
        trees = nodes.groupBy("grp", tree).agg(
            F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("place", *own))).alias("foot"))
        stages.append(stored(trees, "hash-trees"))
        top = F.element_at(F.element_at(levels(F.col("foot.digest"), F.col("n")), -1), 1)
        nodes = stages[-1].select("grp", "tree", "n", top.alias("digest"))
        nodes = nodes.select("grp", F.col("tree").alias("place"), F.ceil(F.col("n") / WIDTH).alias("n"), "digest")
        nodes = stored(nodes, "hash-level")
        if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
            return stages, nodes.select("grp", "digest")


def descend(stages: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with their own columns, those of their group's root, and ``proof``.

    ``roots`` have ``grp, proof`` (of the root itself) and further columns, which all leaves get.
    """
    below = roots.withColumn("place", F.lit(0).cast("bigint"))
    for trees in reversed(stages):
        given = [c for c in below.columns if c not in ("grp", "place", "proof", "digest")]
        above = below.select("grp", F.col("place").alias("tree"), F.col("proof").alias("above"), *given)
        trees = trees.join(above, ["grp", "tree"]).withColumn("levels", levels(F.col("foot.digest"), F.col("n")))

        def run(i: int, place: Column) -> Column:
            """The others of the run that holds the leaf's ancestor on level ``i``."""
            at = F.floor(F.pmod(place, F.lit(WIDTH)) / FANOUT**i).cast("int")
            nodes, left = F.get("levels", F.lit(i)), at % FANOUT
            others = F.struct(F.array_join(F.slice(nodes, at - left + 1, left), "").alias("before"),
                              F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - left), "").alias("after"))
            return F.when(F.size("levels") > i + 1, others)

        leaf_fields = trees.schema["foot"].dataType.elementType.names
        foot = F.transform("foot", lambda leaf: F.struct(
            *[leaf[c].alias(c) for c in leaf_fields],
            F.concat(F.array_compact(F.array(*[run(i, leaf.place) for i in range(STORED_EVERY)])), F.col("above")).alias("proof")))
        below = trees.select("grp", *given, F.explode(foot).alias("leaf")).select("grp", *given, "leaf.*")
    return below


def prove(rows: DataFrame, digest_col: str, id_col: str, group_col: str, carried: list[str] = ()) -> DataFrame:
    """``id, digest, <carried>, subroot, root, proof`` for every row.

    Within a group, leaves ascend by id (null first; equal ids by digest, so repeated rows are leaves of their
    own); groups ascend by name, null first. ``proof`` holds, from the leaf's level to the root's, the digests
    before and after the node in its run. A single row is its own root, with an empty proof. An empty table
    gives no rows.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(group.alias("grp"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"),
                         F.struct(F.lit(0).alias("_"), *carried).alias("carried"))
    stages, subroots = climb(numbered(leaves, ["id", "digest"]))
    upper = numbered(subroots.select(F.lit("").alias("grp"), F.col("grp").alias("name"), "digest"), ["name"])
    upper_stages, root = climb(upper)
    root = root.select("grp", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    subroots = descend(upper_stages, root).select(F.col("name").alias("grp"), F.col("digest").alias("subroot"), "root", "proof")
    proofs = descend(stages, stored(subroots, "group-proofs"))
    return proofs.select(F.col("id").alias(id_col), F.col("digest").alias(digest_col), *[f"carried.{c}" for c in carried],
                         "subroot", "root", "proof")

"""The hash manifest against a plain tree. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from starload.llm.hash_tree import folded, prove, record_hash, siblings

ROWS = (
    [(i, "large", None if i % 7 == 0 else f"text {i % 90}\n", "x", 1) for i in range(800)]
    + [(5, None, "no source", "x", 1), (6, "alone", "one row", "x", 1), (7, "Straße", "", "x", 1), (7, "Straße", "", "x", 1)]
    + [(i, "", "blank source", "x", 1) for i in range(4)] + [(None, "alone", "no id", "x", 1)]
)
SCHEMA = "doc_id long, source string, text string, digest string, place int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings in one string."""
    proofs, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, below = [], []
        for first in range(0, len(nodes), 3):
            run = nodes[first : first + 3]
            for j in range(len(run)):
                for i in under[first + j]:
                    proofs[i] += "".join(run[:j] + run[j + 1 :])
            parents.append(sha("".join(run)))
            below.append([i for u in under[first : first + 3] for i in u])
        nodes, under = parents, below
    return nodes[0], proofs


def proved(rows):
    rows = rows.withColumn("leaf", record_hash("doc_id", "source", "text"))
    return prove(rows, "leaf", "doc_id", "source", carried=["text"])


def test_roots_and_proofs_equal_a_plain_tree(spark):
    groups = {}
    for row in ROWS:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        leaves = sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in groups[name])
        trees[name] = [x[2] for x in leaves], *plain_tree([x[2] for x in leaves])
    root, upper = plain_tree([trees[name][1] for name in names])
    want = sorted((digest, trees[name][1], root, proof + above)
                  for name, above in zip(names, upper) for digest, proof in zip(trees[name][0], trees[name][2]))

    rows = proved(spark.createDataFrame(ROWS, SCHEMA).repartition(5))
    got = rows.select("leaf", "subroot", "root", siblings(F.col("proof")), folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(tuple(r[:4]) for r in got) == want
    assert {r[4] for r in got} == {root}


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = proved(spark.createDataFrame(ROWS, SCHEMA)).where("text IS NOT NULL")
    changed = record_hash("doc_id", F.lit("large"), F.concat("text", F.lit("!")))
    assert rows.where(folded(changed, F.col("proof")) == F.col("root")).count() == 0


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    one = proved(spark.createDataFrame(ROWS[:1], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root == leaf(ROWS[0]) and one.proof == []
    assert proved(spark.createDataFrame([], SCHEMA)).count() == 0

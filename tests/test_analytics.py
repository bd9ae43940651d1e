"""Reports without a SQL statement, checked against brute-force Python over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starload.operators import collections as C
from starload.plans import catalogue_reports as cat
from starload.plans import collection_reports as col
from starload.sources.tables import read_day, read_table

DAY = "2025-01-31"


def _nodes(spark, folder):
    rows = read_day(spark, folder, "theme_snapshots", DAY).collect()
    parent, name = {}, {}
    for r in rows:
        if r.parent_id is not None:
            parent[r.id] = min(parent.get(r.id, r.parent_id), r.parent_id)
        name.setdefault(r.id, None)
        if r.name is not None:
            name[r.id] = r.name if name[r.id] is None else min(name[r.id], r.name)
    return parent, name


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_theme_ancestry_matches_a_walk(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    parent, name = _nodes(spark, folder)
    expected = {}
    for start in name:
        cur, seen, path, depth, result = start, {start}, [name[start]], 0, None
        while True:
            p = parent.get(cur)
            if p is None:
                result = (cur, depth, " > ".join(x for x in path if x is not None))
                break
            if p in seen:
                result = (None, None, None)
                break
            if p not in name:
                result = (p, depth + 1, " > ".join(x for x in path if x is not None))
                break
            seen.add(p)
            path.insert(0, name[p])
            cur, depth = p, depth + 1
        expected[start] = result
    got = {r.id: (r.root_id, r.depth, r.path) for r in cat.theme_ancestry(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_theme_rollup_matches_reachability(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    themes = read_day(spark, folder, "theme_snapshots", DAY).collect()
    children = defaultdict(set)
    ids = set()
    for r in themes:
        ids.add(r.id)
        if r.parent_id is not None:
            children[r.parent_id].add(r.id)
    members = defaultdict(set)
    for r in read_day(spark, folder, "set_snapshots", DAY).collect():
        if r.theme_id is not None:
            members[r.theme_id].add(r.set_num)
    expected = {}
    for t in ids:
        seen, stack = set(), [t]
        while stack:
            for c in children.get(stack.pop(), ()):
                if c not in seen:
                    seen.add(c)
                    stack.append(c)
        seen.discard(t)
        total = set(members[t]).union(*[members[d] for d in seen]) if seen else set(members[t])
        expected[t] = (len(members[t]), len(total), len(seen))
    got = {r.id: (r.sets_direct, r.sets_total, r.descendants) for r in cat.theme_rollup(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_quantiles_are_values_of_the_right_rank(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    values = defaultdict(list)
    for r in read_day(spark, folder, "set_snapshots", DAY).select("theme_id", "set_num", "num_parts").distinct().collect():
        if r.num_parts is not None and r.num_parts >= 0:
            values[r.theme_id].append(r.num_parts)
    got = {r.theme_id: r for r in cat.approx_part_count_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for theme, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[theme].n == n
        for q, v in ((0.5, got[theme].p50), (0.9, got[theme].p90), (0.99, got[theme].p99)):
            lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(max(lo, 1) <= k <= max(hi, 1) for k in ranks), (theme, q, v, vals)


def test_approximate_owners_within_tolerance(spark, odd):
    pairs = C.owned_pairs(read_table(spark, odd, "collection_pages"))
    exact = {r.set_num: r.n for r in pairs.groupBy("set_num").agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.set_num: r.owners_approx for r in col.approx_distinct_owners(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.15 * n + 2 for k, n in exact.items())


def _current_sets(spark, folder):
    held = C.holdings(read_table(spark, folder, "collection_pages"), DAY)
    sets = defaultdict(set)
    for r in held.select("user_id", "set_num").collect():
        sets[r.user_id].add(r.set_num)
    return sets

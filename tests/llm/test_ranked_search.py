"""Ranked search against scores computed for every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from starload.llm import ranked_search
from starload.llm.ranked_search import search

WORDS = ["Tor", "rad", "see", "Éis", "漢字", "b2", "x", "and", "of", "the"] + [f"w{i}" for i in range(40)]


def documents():
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS, weights=[1] * 7 + [30] * 3 + [1] * 40, k=rng.choice([1, 3, 8, 8, 8, 30, 200]))) for _ in range(300)]
    return [None, "", " .,;\n", "THE tor-rad: of_b2!", *texts, *[texts[0]] * 30, "long " * 9000 + "w1"]


QUERIES = [("a", "Tor and rad, the sea"), ("a", "w1 w2"), ("b", None), ("c", ""), ("d", "absent"), ("e", " ".join(WORDS)), ("f", "the the THE")]


def plain_search(texts, queries, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [Counter(terms(t)) for t in texts]
    sizes = [sum(c.values()) for c in counts]
    n_docs, length = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(t for c in counts for t in c)
    asked = {}
    for name, text in queries:
        asked.setdefault(name, set()).update(terms(text))
    found = []
    for name, words in asked.items():
        scores = []
        for i, c in enumerate(counts):
            m = 10 + 90 * sizes[i] * n_docs // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in words if t in c)
            if score > 0:
                scores.append((-score, i))
        found += [(name, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize("bounds", [{}, {"QUERY_CHARS": 100}, {"GROUP_QUERIES": 1}])
def test_search_equals_scoring_every_document(spark, monkeypatch, bounds):
    for name, value in bounds.items():
        monkeypatch.setattr(ranked_search, name, value)
    texts = documents()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, terms string").repartition(4)
    queries = spark.createDataFrame([(*q, 5) for q in QUERIES], "item_id string, text string, score int")
    assert sorted(tuple(r) for r in search(docs, queries, k=7).collect()) == plain_search(texts, QUERIES, 7)


def test_no_documents_or_no_queries_give_no_results(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search(docs.limit(0), queries).count() == 0
    assert search(docs.where("doc_id = 2"), queries).count() == 0
    assert search(docs, queries.limit(0)).count() == 0
    assert search(docs, queries).columns == ["item_id", "rank", "doc_id", "score"]

"""Exact ranked lexical search of all documents for a set of queries.

A document's normaliser ``m`` grows with its length. The documents that a task reads form a segment of the
index, in which documents of equal ``m`` make up a stratum and each term's postings are ordered by how often
the term occurs. A term's impact depends on that number and ``m`` only, so it is computed once for each pair.
The highest impacts of a stratum's terms bound every score in it: strata are visited from the highest bound
down, and those that cannot reach a query's best scores so far are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.stored import stored

find_terms = re.compile(rb"[0-9A-Za-z\x80-\xff]+").findall  # in UTF-8: also every character from U+0080 on
QUERY_CHARS = 50_000_000  # of the queries that one pass serves
GROUP_QUERIES, GROUP_TERMS = 256, 20_000  # bounds of one weight matrix
SEGMENT_DOCS = 50_000
BLOCK_DOCS = 256
IMPACT = 10**9


def terms(text: str | bytes | None) -> list[bytes]:
    """Runs of letters, digits and any characters beyond ASCII, with A-Z as a-z."""
    return find_terms((text.encode() if isinstance(text, str) else text or b"").lower())


class Group(NamedTuple):
    """Queries that are scored together."""

    queries: list[int]
    terms: np.ndarray  # ids of their terms, rising
    weights: list[tuple[np.ndarray, np.ndarray]]  # of each query: its terms' places in ``terms``, their weights

    def matrix(self) -> np.ndarray:
        """The weight of every term in every query; in doubles wherever they hold all scores exactly."""
        largest = max(int(w.sum()) for _, w in self.weights) * (IMPACT // 1000)
        out = np.zeros((len(self.terms), len(self.queries)), np.float64 if largest < 1 << 53 else np.int64)
        for column, (at, weight) in enumerate(self.weights):
            out[at, column] = weight
        return out


def query_groups(queries: list[np.ndarray], weights: np.ndarray) -> list[Group]:
    groups, chosen, used = [], [], set()

    def close() -> None:
        ids = np.array(sorted(used), np.int64)
        groups.append(Group(list(chosen), ids, [(np.searchsorted(ids, queries[q]), weights[queries[q]]) for q in chosen]))
        chosen.clear()
        used.clear()

    for q, ids in enumerate(queries):
        if chosen and (len(chosen) == GROUP_QUERIES or len(used.union(ids.tolist())) > GROUP_TERMS):
            close()
        if len(ids):
            chosen.append(q)
            used.update(ids.tolist())
    if chosen:
        close()
    return groups


class Segment:
    """Postings of some documents, ordered by normaliser, term and falling number of occurrences."""

    def __init__(self, docs: np.ndarray, m: np.ndarray, sizes: np.ndarray, term: np.ndarray, tf: np.ndarray):
        by_m = np.argsort(m, kind="stable")
        rank = np.empty(len(m), np.int64)
        rank[by_m] = np.arange(len(m))
        self.docs, self.m = docs[by_m], m[by_m]
        row = np.repeat(rank, sizes)
        pairs, where = np.unique(np.stack([self.m[row], tf]), axis=1, return_inverse=True)
        impact = (IMPACT * pairs[1] // (1000 * pairs[1] + 8 * pairs[0]))[where.reshape(-1)]
        order = np.lexsort((-tf, term, self.m[row]))
        self.row, self.term, self.impact = row[order], term[order], impact[order]
        self.strata = np.flatnonzero(np.diff(self.m, prepend=-1))  # first document of each
        self.ends = np.append(self.strata[1:], len(self.m))
        self.postings = np.searchsorted(self.m[self.row], np.append(self.m[self.strata], np.iinfo(np.int64).max))

    def best(self, group: Group, matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, document and score of each query's ``k`` highest scores above 0, ties by document."""
        at = np.searchsorted(group.terms, self.term)
        at[at == len(group.terms)] = 0
        known = group.terms[at] == self.term
        parts, bounds = [], np.zeros((len(self.strata), len(group.queries)), matrix.dtype)
        for s in range(len(self.strata)):
            span = slice(self.postings[s], self.postings[s + 1])
            keep = known[span]
            place, impact, row = at[span][keep], self.impact[span][keep], self.row[span][keep]
            first = np.flatnonzero(np.diff(place, prepend=-1))  # each term's highest impact
            parts.append((place, impact, row, place[first]))
            bounds[s] = impact[first].astype(matrix.dtype) @ matrix[place[first]]

        highest = np.zeros((k, len(group.queries)), matrix.dtype)  # scores of each query so far, rising
        found = [np.empty((3, 0), np.int64)]
        for s in np.argsort(-bounds.max(axis=1), kind="stable"):
            open_queries = np.flatnonzero((bounds[s] >= highest[0]) & (bounds[s] > 0))
            if not len(open_queries):
                continue
            place, impact, row, used = parts[s]
            weights = matrix[np.ix_(used, open_queries)]
            column = np.searchsorted(used, place)
            for begin in range(self.strata[s], self.ends[s], BLOCK_DOCS):
                size = min(BLOCK_DOCS, self.ends[s] - begin)
                inside = (row >= begin) & (row < begin + size)
                impacts = np.zeros((size, len(used)), matrix.dtype)
                impacts[row[inside] - begin, column[inside]] = impact[inside]
                scores = impacts @ weights
                doc, query = np.nonzero((scores >= highest[0, open_queries]) & (scores > 0))
                found.append(np.stack([open_queries[query], self.docs[begin + doc], scores[doc, query].astype(np.int64)]))
                both = np.concatenate([highest[:, open_queries], scores])
                highest[:, open_queries] = np.sort(np.partition(both, len(both) - k, axis=0)[len(both) - k :], axis=0)
            if sum(f.shape[1] for f in found) > 1_000_000:
                found = [top(np.concatenate(found, axis=1), k)]
        return top(np.concatenate(found, axis=1), k)


def top(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows ``query, document, score``, each query's ``k`` first by falling score and rising document."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    begins = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - begins < k]


def _index(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id, n, terms, tf``: each document's number of terms, and those of the vocabulary with their occurrences."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            n, found, times, bounds = [], [], [], [0]
            for text in batch.column(1).cast(pa.binary()):
                words = terms(text.as_py())
                counts = Counter(map(number, words))
                counts.pop(None, None)
                n.append(len(words))
                found += counts.keys()
                times += counts.values()
                bounds.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32())) for values in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists], ["id", "n", "terms", "tf"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), text_col)
    return stored(rows.mapInArrow(run, "id long, n long, terms array<int>, tf array<int>"), "search-index")


def _first(rows: DataFrame, k: int, *also: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query", *also).orderBy(F.desc("score"), "id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def _pass(docs: DataFrame, queries: DataFrame, k: int, query_id: str, id_col: str, text_col: str) -> DataFrame:
    texts: dict = {}
    for name, text in queries.collect():
        texts.setdefault(name, set()).update(terms(text))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
    asked = [np.array(sorted(vocabulary[t] for t in found), np.int64) for found in texts.values()]

    index = _index(docs, vocabulary, id_col, text_col)
    documents, length = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = df
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    groups = docs.sparkSession.sparkContext.broadcast(query_groups(asked, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = [group.matrix() for group in groups.value]

        def results(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = table["terms"].combine_chunks()
            n = table["n"].to_numpy()
            segment = Segment(table["id"].to_numpy(), 10 + 90 * n * documents // length, lists.value_lengths().to_numpy(),
                              lists.flatten().to_numpy().astype(np.int64), table["tf"].combine_chunks().flatten().to_numpy().astype(np.int64))
            for group, matrix in zip(groups.value, matrices):
                query, doc, points = segment.best(group, matrix, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(group.queries)[query]), pa.array(doc), pa.array(points)], ["query", "id", "score"])

        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= SEGMENT_DOCS:
                yield from results(held)
                held, size = [], 0
        if held:
            yield from results(held)

    rows = index.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(score, "query long, id long, score long")
    # Two steps, so that no task gets the results of all segments for one query.
    rows = _first(rows.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(64))), k, "share")
    names = docs.sparkSession.createDataFrame(list(enumerate(texts)), f"query long, `{query_id}` {queries.schema[0].dataType.simpleString()}")
    return _first(rows, k).join(names, "query").select(query_id, "rank", F.col("id").alias(id_col), "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "item_id", id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` documents with the highest scores above 0 for each query.

    A document scores, for each distinct term of the query that it has, the term's weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))`` times ``10**9 tf div (1000 tf + 8m)``, where its normaliser ``m`` is
    ``10 + 90nN div L``: ``n`` its own number of terms, ``N`` and ``L`` the number of documents with terms and
    of all their terms. Equal scores rank by id. Null and empty texts match nothing; queries with one id are
    taken together. Ids are whole numbers; documents without one count in the statistics only. Repeated rows
    are ranked each. Queries go to the executors in passes of at most ``QUERY_CHARS`` characters or so.
    """
    queries = queries.select(F.col(query_id), F.col(text_col))
    passes = int((queries.agg(F.sum(F.length(text_col))).first()[0] or 0) // QUERY_CHARS) + 1
    share = F.pmod(F.xxhash64(query_id), F.lit(passes))
    results = [_pass(docs, queries.where(share == i), k, query_id, id_col, text_col) for i in range(passes)]
    for more in results[1:]:
        results[0] = results[0].unionByName(more)
    return results[0]

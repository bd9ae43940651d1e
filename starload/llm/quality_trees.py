"""Document quality by gradient-boosted trees over statistics of the text.

Spark ML grows the trees from feature histograms on all labelled rows. The fitted trees are flattened into
arrays, and documents are scored by walking all trees at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.stored import stored
from starload.llm.text_arrays import slices, word_hashes

#: Byte classes whose shares of a text are features.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".", b",",
    b"!?", b"#$%&*+=<>@^~", b"|\\/_", b"()[]{}:;-\"'", bytes(range(128, 256)),
)
FEATURES = len(BYTE_CLASSES) + 7
ROUNDS, DEPTH, BINS = 20, 4, 64


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of features per text: shares of byte classes, lengths, and how much words repeat."""
    rows = []
    for _, part in slices(texts):
        part = part.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = part.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        size = np.diff(offsets)
        out = np.zeros((len(part), FEATURES))
        for k, members in enumerate(BYTE_CLASSES):
            belongs = np.zeros(256, np.uint8)
            belongs[list(members)] = 1
            total = np.append(0, np.cumsum(belongs[raw], dtype=np.int64))
            out[:, k] = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(size, 1)
        words, bounds = word_hashes(part)
        k = len(BYTE_CLASSES)
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            n = b - a
            if n:
                _, counts = np.unique(words[a:b], return_counts=True)
                counts.sort()
                out[i, k + 2 :] = (len(counts) / n, len(counts) / n**0.8, counts[-1] / n, counts[-5:].sum() / n,
                                   np.count_nonzero(words[a : b - 1] == words[a + 1 : b]) / n)
            out[i, k : k + 2] = np.log1p(n), size[i] / max(n, 1)
        rows.append(out)
    return np.concatenate(rows) if rows else np.empty((0, FEATURES))


def document_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, features`` of every row's whole text."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = statistics(batch.column(1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * FEATURES, pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "features"])

    return docs.select(id_col, text_col).mapInArrow(measure, f"id {id_type}, features array<double>")


class Trees(NamedTuple):
    """All nodes of all trees in arrays; a leaf is its own child."""

    roots: np.ndarray
    weights: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of features."""
        rows = np.arange(len(features))[:, None]
        node = np.tile(self.roots, (len(features), 1))
        for _ in range(DEPTH):
            goes_left = features[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(goes_left, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * (self.value[node] @ self.weights)))


def flatten(model) -> Trees:
    """The arrays of a fitted Spark ML tree ensemble."""
    roots, nodes = [], []

    def add(node) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            nodes[at][:2] = split.featureIndex(), split.threshold()
            nodes[at][2] = add(node.leftChild())
            nodes[at][3] = add(node.rightChild())
        return at

    for tree in model.trees:
        roots.append(add(tree._java_obj.rootNode()))
    feature, threshold, left, right, value = (np.array(c) for c in zip(*nodes))
    return Trees(np.array(roots), np.array(model.treeWeights), feature, threshold, left, right, value)


def fit(labelled: DataFrame) -> Trees:
    """Trees from ``features`` and ``label`` (0 or 1), using every row with both.

    Without two classes to tell apart, all rows score the one class's label, or 0.5 without any row.
    """
    rows = labelled.where("label IN (0, 1)").select(F.col("label").cast("double"), array_to_vector("features").alias("features"))
    rows = rows.persist()
    share = rows.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        margin = {None: 0.0, 0.0: -10.0, 1.0: 10.0}[share]
        leaf = np.zeros(1, int)
        trees = Trees(leaf, np.ones(1), leaf, np.zeros(1), leaf, leaf, np.array([margin]))
    else:
        trees = flatten(GBTClassifier(maxIter=ROUNDS, maxDepth=DEPTH, maxBins=BINS, stepSize=0.2, seed=7).fit(rows))
    rows.unpersist()
    return trees


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` of every row: how likely its whole text would be labelled 1.

    ``labels`` has the id and ``label``; rows without a label or a document are ignored. Scores depend on
    the text alone. A null text counts as empty and is scored too; repeated rows are each scored.
    """
    measured = stored(document_statistics(docs, id_col, text_col), "text-statistics")
    trees = fit(measured.join(labels.select(F.col(id_col).alias("id"), "label"), "id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column(1).flatten().to_numpy().reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.score(features))], ["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return measured.mapInArrow(score, f"`{id_col}` {id_type}, score double")

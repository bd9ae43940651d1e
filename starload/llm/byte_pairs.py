"""Byte-level BPE encoding and decoding by a file of ranked tokens.

The pairs of neighbouring tokens in a piece are the leaves of a segment tree, each with its rank and its
position. The tree's root is then the leftmost pair of the lowest rank. A merge changes three leaves: the
merged pair's, that of the pair after it, which is gone, and that of the pair before it. One walk from each to
the root puts the tree right.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starload.llm.recent import RecentValues
from starload.llm.splitting import Splitter

#: The split rule of the common 50,000-token vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_PIECES = 200_000


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ranks of the tokens that are left when no neighbours can merge any more.

    Each step merges the neighbours whose joined bytes have the lowest rank, the leftmost such first.
    """
    n = len(piece)
    rank = ranks.get
    no_pair = n << 32  # a pair is its rank times n plus its position, so the least is the leftmost of the lowest rank
    tree = [no_pair] * (2 * n)  # node k has the children 2k and 2k + 1; leaves begin at n
    for i in range(n - 1):
        joined = rank(piece[i : i + 2])
        if joined is not None:
            tree[n + i] = joined * n + i
    for i in range(n - 1, 0, -1):
        one, two = tree[2 * i], tree[2 * i + 1]
        tree[i] = one if one < two else two

    end = list(range(1, n + 1))  # of the token that starts at each position
    previous = list(range(-1, n))  # start of the token before it
    while tree[1] != no_pair:
        i = tree[1] % n
        gone = end[i]
        end[i] = after = end[gone]
        previous[after] = i
        joined = rank(piece[i : end[after]]) if after < n else None
        at, right = i + n, gone + n
        tree[right] = no_pair
        tree[at] = no_pair if joined is None else joined * n + i
        left = at
        if i:
            before = previous[i]
            joined = rank(piece[before:after])
            left = before + n
            tree[left] = no_pair if joined is None else joined * n + before
        while right > 1:  # the three walks to the root soon meet
            left, at, right = left >> 1, at >> 1, right >> 1
            one, two = tree[2 * at], tree[2 * at + 1]
            tree[at] = one if one < two else two
            if left != at:
                one, two = tree[2 * left], tree[2 * left + 1]
                tree[left] = one if one < two else two
            if right != at:
                one, two = tree[2 * right], tree[2 * right + 1]
                tree[right] = one if one < two else two

    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class BytePairs:
    """A vocabulary file: one token a line, in base64, and its rank, which is its id."""

    def __init__(self, ranks_file: str, pattern: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = Splitter(pattern)
        self.pieces = RecentValues(self.encode_piece, MAX_PIECES)

    def encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        return array("I", merge_pairs(data, self.ranks) if whole is None else [whole]).tobytes()

    def encode(self, text: str) -> bytes:
        pieces = self.pieces
        return b"".join([pieces[p] for p in self.split(text)])

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in memoryview(ids).cast("I")])


@lru_cache(maxsize=2)
def byte_pairs(ranks_file: str, pattern: str = PATTERN) -> BytePairs:
    return BytePairs(ranks_file, pattern)


def encode(docs: DataFrame, ranks_file: str, pattern: str = PATTERN, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``id, ids``: every row's whole text as token ids, packed as little-endian unsigned 32-bit integers.

    ``numpy.frombuffer(ids, "<u4")`` reads them. Each match of ``pattern`` is encoded by itself; special
    tokens are ordinary text. A null or empty text has no ids, an empty table gives none, and repeated rows
    are each encoded. The file must be at the same path on every executor.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_pairs(ranks_file, pattern)
        for batch in batches:
            ids = [vocabulary.encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, ids binary")


def decode(encoded: DataFrame, ranks_file: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes of its packed token ids as a further binary column; null stays null.

    Ids that do not come from ``encode`` may cut a character, so the result is bytes, not text. An id that
    the vocabulary lacks is an error.
    """
    at = encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_pairs(ranks_file)
        for batch in batches:
            texts = [None if ids is None else vocabulary.decode(ids) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, name])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField(name, T.BinaryType())]))

"""Packing documents, in their order, into training sequences of a fixed length.

Within each partition the documents form one stream of token ids. Dynamic programming chooses where to
cut it into windows: after a document (free), after a sentence (a small penalty) or elsewhere (a larger
one), so that padding plus penalties are smallest. The best predecessor of each cut comes from a monotone
queue, so the search is linear in the number of cut positions.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starload.llm.recent import RecentValues
from starload.llm.splitting import is_latin, latin_form

SENTENCE_CUT = 4  # penalties, in padding tokens
FREE_CUT = 24
FREE_CUT_EVERY = 64  # where no sentence ends for so many tokens, cuts are allowed at this distance
BLOCK_TOKENS = 1 << 19
MAX_PIECES, MAX_CHUNKS = 150_000, 60_000  # kept by every Python worker, in up to two generations
#: Byte-level vocabularies write a byte that is no visible Latin-1 character as the next free one from U+0100 on.
BYTE_CHARS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
PIECE_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordEncoder:
    """Encodes texts by a lower-casing word tokenizer, chunk by chunk through caches.

    The tokenizer drops white space and never joins characters across it, so a text's ids are those of its
    chunks between blanks. Chunks of Latin letters, digits and ASCII signs are split here by the tokenizer
    file's own pattern, and only the pieces' merges are left to the library. The chunks of any other text go
    to the library whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merges = self.tokenizer.model
        split = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = re.compile(latin_form(split)).findall
        self.pieces = RecentValues(self.encode_piece, MAX_PIECES)
        self.simple_chunks = RecentValues(self.join_pieces, MAX_CHUNKS)
        self.chunks = RecentValues(self.encode_chunk, MAX_CHUNKS)
        ends = [self.tokenizer.token_to_id(f"{mark}</w>") for mark in (".", "!", "?")]
        self.sentence_ends = np.array([i for i in ends if i is not None], np.uint32)

    def encode_piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(BYTE_CHARS)
        return array("I", [token.id for token in self.merges.tokenize(piece)]).tobytes()

    def join_pieces(self, chunk: str) -> bytes:
        pieces = self.pieces
        return b"".join([pieces[p] for p in self.split(chunk)])

    def encode_chunk(self, chunk: str) -> bytes:
        return array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if is_latin(text) and "<|" not in text:  # which may begin a special token
            known, chunks = self.simple_chunks, text.lower().split()
        else:
            known, chunks = self.chunks, filter(None, text.replace("\n", " ").split(" "))
        return np.frombuffer(b"".join([known[c] for c in chunks]), "<u4")


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def cut_positions(documents: list[np.ndarray], sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the joined stream may be cut, in rising order, with their penalties."""
    stream = np.concatenate(documents)
    document_ends = np.cumsum([len(d) for d in documents])
    sentences = np.flatnonzero(np.isin(stream, sentence_ends)) + 1
    natural = np.union1d(sentences, document_ends)
    gaps = np.diff(natural, prepend=0)
    free = [np.arange(end - gap + FREE_CUT_EVERY, end, FREE_CUT_EVERY)
            for end, gap in zip(natural[gaps > FREE_CUT_EVERY], gaps[gaps > FREE_CUT_EVERY])]
    positions = np.union1d(natural, np.concatenate(free)) if free else natural
    penalty = np.full(len(positions), FREE_CUT)
    penalty[np.isin(positions, sentences)] = SENTENCE_CUT
    penalty[np.isin(positions, document_ends)] = 0
    return positions, penalty


def best_cuts(positions: np.ndarray, penalty: np.ndarray, window: int) -> list[int]:
    """Window ends, from the first to the end of the stream, at the least padding plus penalties.

    The last window's padding is not counted, for the caller goes on filling it.
    """
    at = [0, *positions.tolist()]
    cost_of = [0, *penalty.tolist()]
    best = [0] * len(at)
    previous = [0] * len(at)
    queue = deque([(0, 0)])  # (best + position, index), rising: the front is the best start in reach
    last = len(at) - 1
    for j in range(1, last):
        end = at[j]
        while at[queue[0][1]] < end - window:
            queue.popleft()
        value, i = queue[0]
        best[j] = value + window - end + cost_of[j]
        previous[j] = i
        key = best[j] + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    start = min((i for i in range(last - 1, -1, -1) if at[last] - at[i] <= window), key=best.__getitem__, default=0)
    ends = [at[last]]
    while start:
        ends.append(at[start])
        start = previous[start]
    return ends[::-1]


def final_cuts(length: int, window: int, cut: int = FREE_CUT) -> list[int]:
    """Ends of the sequences that hold the last ``length`` tokens of a stream.

    A sequence whose length is a power of two needs no padding; when cutting the rest into such lengths
    costs less than padding it, it is cut.
    """
    powers = [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]
    if length == window or (len(powers) - 1) * cut >= window - length:
        return [length]
    return np.cumsum(powers).tolist()


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, window: int = 4096,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text is just ``end_id``. ``start``
    counts the document's ids before the piece, ``offset`` the sequence's. Every id lies in exactly one
    piece. Sequences never span partitions, so nothing is shuffled, and documents keep their stored order.
    Repeated rows are packed each. ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit
    integers.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def pieces(waiting: list, ends: list[int], sequence: int) -> tuple[list, list]:
        """Rows of the sequences that end at ``ends``, and what remains of the waiting documents."""
        rows, taken, begin = [], 0, 0
        waiting = deque(waiting)
        for end in ends:
            while begin < end:
                doc, ids, start, total = waiting.popleft()
                n = min(len(ids), end - begin)
                rows.append((doc, start, n, zlib.crc32(ids[:n].tobytes()), total, sequence, begin - taken))
                if n < len(ids):
                    waiting.appendleft((doc, ids[n:], start + n, total))
                begin += n
            taken = end
            sequence += 1
        return rows, list(waiting)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 32
        waiting, size = [], 0
        out_schema = None

        def record(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [out_schema] + [pa.int64()] * 6)],
                [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            out_schema = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                waiting.append((doc, ids, 0, len(ids)))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    ends = best_cuts(*cut_positions([w[1] for w in waiting], encoder.sentence_ends), window)[:-1]
                    rows, waiting = pieces(waiting, ends, sequence)
                    sequence += len(ends)
                    size = sum(len(w[1]) for w in waiting)
                    yield record(rows)
        if waiting:
            ends = best_cuts(*cut_positions([w[1] for w in waiting], encoder.sentence_ends), window)
            begin = ends[-2] if len(ends) > 1 else 0
            ends = ends[:-1] + [begin + e for e in final_cuts(ends[-1] - begin, window)]
            yield record(pieces(waiting, ends, sequence)[0])

    return docs.select(id_col, text_col).mapInArrow(fill, f"`{id_col}` {id_type}, {PIECE_SCHEMA}")

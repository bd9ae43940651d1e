"""Token counts of a byte-level BPE vocabulary by compiled finite-state transducers.

The split rule of byte-level BPE is regular, so it compiles to a small deterministic transducer over
character classes whose transitions say whether a new piece starts. The text is cut into chunks; each
chunk gives a map from every start state to its end state, the maps compose in a parallel prefix scan,
and then all chunks run at once from their true start states. Each piece is in turn a transition of the
vocabulary's transducer, annotated with the number of tokens it emits; these annotations are compiled on
first use from the tokenizer file.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Symbols: character classes with the lookahead of the split rule folded in.
LETTER, NUMBER, OTHER, SHORT_FORM, LONG_FORM, SPACE_LAST, BLANK_LAST, BLANK, BREAK, PAD = range(10)
# States: what the piece so far allows next.
IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_BLANKS, AFTER_SPACE, ONE_MORE, TWO_MORE, CLOSED = range(8)

BREAK_CHAR = "\ud800"  # a lone surrogate, which no valid text contains
CHUNK = 256
BATCH_CHARS = 2_000_000
MAX_PIECES = 400_000


def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next-state and starts-a-piece tables of the split rule, both indexed ``[symbol, state]``.

    The rule takes, in this order: 's 't 're 've 'm 'll 'd; an optional space with letters, with numbers,
    or with other signs; white space up to the last blank before a word; other white space.
    """
    step = np.empty((10, 8), np.uint8)
    starts = np.ones((10, 8), np.uint8)
    for symbol, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER), (SHORT_FORM, ONE_MORE),
                          (LONG_FORM, TWO_MORE), (SPACE_LAST, AFTER_SPACE), (BLANK_LAST, CLOSED),
                          (BLANK, IN_BLANKS), (BREAK, CLOSED)):
        step[symbol] = state
    for symbol, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER), (BLANK, IN_BLANKS)):
        starts[symbol, state] = 0  # the piece goes on
    for symbol in (LETTER, NUMBER, OTHER, SHORT_FORM, LONG_FORM):
        starts[symbol, AFTER_SPACE] = 0  # the space belongs to what follows it
    for symbol in (SHORT_FORM, LONG_FORM):  # an apostrophe among other signs is one of them
        step[symbol, [IN_OTHER, AFTER_SPACE]] = IN_OTHER
        starts[symbol, IN_OTHER] = 0
    step[LETTER, ONE_MORE], step[LETTER, TWO_MORE] = CLOSED, ONE_MORE
    starts[LETTER, [ONE_MORE, TWO_MORE]] = 0
    step[PAD], starts[PAD] = np.arange(8), 0
    return step, starts


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """The class of every code point: letter, number, blank or other, from its Unicode category."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        major = unicodedata.category(chr(code))[0]
        if major == "L":
            table[code] = LETTER
        elif major == "N":
            table[code] = NUMBER
        elif major == "Z":
            table[code] = BLANK
    table[[9, 10, 11, 12, 13, 0x85]] = BLANK
    table[ord(BREAK_CHAR)] = BREAK
    return table


def symbols(codes: np.ndarray) -> np.ndarray:
    """The splitter's symbol of each character."""
    out = char_classes()[codes]
    after = np.append(out[1:], BREAK)
    last = (out == BLANK) & (after != BLANK) & (after != BREAK)
    apostrophe = np.flatnonzero(codes == ord("'"))
    out[last] = np.where(codes[last] == ord(" "), SPACE_LAST, BLANK_LAST)
    padded = np.append(codes, [0, 0])
    one, two = padded[apostrophe + 1], padded[apostrophe + 2]
    out[apostrophe[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_FORM
    pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    out[apostrophe[pair]] = LONG_FORM
    return out


def piece_starts(text: str, chunk: int = CHUNK) -> np.ndarray:
    """Where the pieces of ``text`` start, in characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.empty(0, np.int64)
    step, starts = splitter()
    n_chunks = -(-len(codes) // chunk)
    padded = np.full(n_chunks * chunk, PAD, np.uint8)
    padded[: len(codes)] = symbols(codes)
    columns = np.ascontiguousarray(padded.reshape(n_chunks, chunk).T)

    ends = np.tile(np.arange(8, dtype=np.uint8), (n_chunks, 1))  # each chunk's map: start state -> end state
    for column in columns:
        ends = step[column[:, None], ends]
    reach = 1
    while reach < n_chunks:  # prefix scan: compose each map with the one that covers the chunks before
        ends[reach:] = np.take_along_axis(ends[reach:], ends[:-reach].astype(np.intp), axis=1)
        reach *= 2
    state = np.append(np.uint8(CLOSED), ends[:-1, CLOSED])

    fresh = np.empty((chunk, n_chunks), np.uint8)
    for i, column in enumerate(columns):
        fresh[i] = starts[column, state]
        state = step[column, state]
    return np.flatnonzero(fresh.T.reshape(-1)[: len(codes)])


class EmittedTokens(dict):
    """Pieces with the number of tokens each emits; unseen pieces are compiled by the tokenizer."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__({BREAK_CHAR: 0})
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")

    def __missing__(self, piece: str) -> int:
        if len(self) > MAX_PIECES:
            self.clear()
            self[BREAK_CHAR] = 0
        count = self[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False))
        return count


@lru_cache(maxsize=2)
def emitted_tokens(tokenizer_file: str) -> EmittedTokens:
    return EmittedTokens(tokenizer_file)


def count_texts(texts: list[str], emitted: EmittedTokens) -> np.ndarray:
    """Tokens of each text; special strings inside a text count as one token each."""
    counts = np.zeros(len(texts), np.int64)
    lengths = np.zeros(len(texts), np.int64)
    parts = []
    for i, text in enumerate(texts):
        segments = emitted.special.split(text)
        counts[i] = len(segments) - 1
        parts.append(BREAK_CHAR.join(segments))
        lengths[i] = len(parts[-1]) + 1
    joined = BREAK_CHAR.join(parts)
    starts = piece_starts(joined)
    bounds = [*starts.tolist(), len(joined)]
    per_piece = np.fromiter(
        (emitted[joined[a:b]] for a, b in zip(bounds, bounds[1:])), np.int64, len(starts)
    )
    total = np.append(0, np.cumsum(per_piece))
    edges = np.searchsorted(starts, np.append(0, np.cumsum(lengths)))
    return counts + total[edges[1:]] - total[edges[:-1]]


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens`` of every row's whole text, without added begin or end tokens.

    A null text counts as empty (zero bytes and tokens); repeated rows are each counted. The tokenizer
    file must be at the same path on every executor.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emitted = emitted_tokens(tokenizer_file)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            n_tokens = []
            first = size = 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= BATCH_CHARS or i == len(texts) - 1:
                    n_tokens.append(count_texts(texts[first : i + 1], emitted))
                    first, size = i + 1, 0
            n_tokens = np.concatenate(n_tokens or [np.empty(0, np.int64)])
            n_bytes = pa.array([len(t.encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(n_tokens)], ["id", "n_bytes", "n_tokens"])

    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {id_type}, n_bytes long, n_tokens long")

"""Word and shingle hashes of whole Arrow batches of texts, computed with numpy on their UTF-8 bytes.

Words are runs of anything but space and the ASCII control blanks (tab to carriage return); A-Z count as
a-z. Hashes have 64 bits: two different words or shingles among n share one with a chance of about
n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
SLICE_BYTES = 1 << 18  # small enough for the arrays to stay in the processor's cache
SLICE_ROWS = 1 << 16

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = np.random.default_rng(2024).integers(1, 1 << 63, 256, np.uint64)
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))


def powers(base: np.uint64, size: int) -> np.ndarray:
    return _powers(int(base), 1 << max(18, (size - 1).bit_length()))  # 2**18: most slices


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of ``texts`` of some hundred kilobytes each (or one longer text), with their first row."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0), np.int64))
    first = 0
    while first < len(texts):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
        last = min(last, first + SLICE_ROWS)
        yield first, texts.slice(first, last - first)
        first = last


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin (one more than texts).

    A null text has no words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    blank = _BLANK[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    before = np.append(True, blank) | edge
    starts = np.flatnonzero(~blank & before[:-1])
    after = np.append(blank, True)
    after |= edge
    ends = np.flatnonzero(~blank & after[1:]) + 1
    sums = np.append(np.uint64(0), np.cumsum(_byte_values()[raw] * powers(_BASE, len(raw))[: len(raw)]))
    hashes = (sums[ends] - sums[starts]) * powers(_INVERSE, len(raw))[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def by_text(order: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``order`` grouped by the text numbers in ``rows``, in the same order within each text."""
    return order[np.argsort(rows[order].astype(np.uint16), kind="stable")]  # 16 bits: a linear-time sort


def shingles_of(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every ``size``-word shingle of the texts as a 64-bit hash, with its text's number.

    A text with fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    words, bounds = word_hashes(texts)
    n_words = np.diff(bounds)
    rolled = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        rolled = rolled * _BASE + words[i : i + len(rolled)]
    found = np.maximum(n_words - size + 1, 0)
    rows = np.repeat(np.arange(len(texts)), found)
    values = rolled[np.arange(len(rows)) + np.repeat(bounds[:-1] - np.cumsum(found) + found, found)]

    short = np.flatnonzero((n_words > 0) & (n_words < size))
    whole = n_words[short].astype(np.uint64)
    for i in range(size - 1):
        longer = n_words[short] > i
        whole[longer] = whole[longer] * _BASE + words[bounds[short[longer]] + i]
    return mix(np.append(values, whole)), np.append(rows, short)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For a few texts at a time, their distinct shingles, sorted within each text, and where each text's begin."""
    for _, part in slices(texts):
        values, rows = shingles_of(part, size)
        order = by_text(np.argsort(values), rows)
        rows, values = rows[order], values[order]
        new = np.ones(len(rows), bool)
        new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
        yield values[new], np.searchsorted(rows[new], np.arange(len(part) + 1))

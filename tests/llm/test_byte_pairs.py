"""Byte-pair encoding against its library, and back to the text. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from starload.llm.byte_pairs import PATTERN, byte_pairs, decode, encode, merge_pairs

TEXTS = [
    None, "", " ", "\n\n \t", "one", "it's  I'll 've 'x ' s", "Ünïcode Straße ΣΑΣ é́ 漢字 👩‍👩‍👧 x² ½ ª",
    "<|endoftext|>tail", "\x1c\x85 ​|\r\n  end ", "x" * 5000, "9" * 3000 + " 12.5", "same", "same", "Word, word. " * 400,
]


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_pairs(ranks_file).ranks, special_tokens={})


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, ranks_file, library):
    rows = [(i, t, b"x", "y") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary, decoded string").repartition(3)
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in decode(encode(docs, ranks_file), ranks_file).collect()}
    assert got == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(TEXTS)}
    assert decode(encode(docs.limit(0), ranks_file), ranks_file).count() == 0


def test_random_pieces_merge_as_in_the_library(ranks_file, library):
    rng = random.Random(3)
    ranks = byte_pairs(ranks_file).ranks
    for length in [1, 2, 3, 5, 8, 17, 64, 300] * 20:
        piece = "".join(rng.choice("abcdehilnorst") for _ in range(length))
        if piece.encode() not in ranks:
            assert merge_pairs(piece.encode(), ranks) == library.encode_ordinary(piece)


def test_the_leftmost_of_equal_pairs_merges_first():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"aab": 3}
    assert merge_pairs(b"aaa", ranks) == [2, 0]
    assert merge_pairs(b"aaab", ranks) == [2, 0, 1]
    assert merge_pairs(b"a", ranks) == [0]

"""Packing: every id lies in one piece, sequences are gapless and nearly full."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopmarts.llm import packing as pk


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], pk.VOCABULARY)


TEXTS = [
    "Hello, world. It's 42!", "", None, "ÜBER Straße ΣΑΣ İstanbul", "a\x1cb c", "x <|endoftext|> y", "été été",
    "word " * 9000, "same text", "same text", "...,,, a.b,c", "\n\t ",
    "ÉTÉ, Å Å 한글 ß. ﬁn ñ,, ' it's 3,5 中文. ,.",
]


def test_pieces_hold_the_ids_of_the_tokenizer(documents, vocabulary):
    coder = Tokenizer.from_file(vocabulary)
    held = defaultdict(list)
    for r in pk.tokenize_pieces(documents(TEXTS), vocabulary).collect():
        held[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"], r["length"]))
    for i, text in enumerate(TEXTS):
        ids = coder.encode(text or "", add_special_tokens=False).ids + [pk.END_ID]
        pieces = sorted(held[i])
        assert sum((p[1] for p in pieces), []) == ids
        assert [p[0] for p in pieces] == list(range(0, len(ids), pk.SEQUENCE))
        assert all(p[2] == len(ids) and p[3] == len(p[1]) for p in pieces)


def placed_right(rows, size):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return len(sequences)


def test_sequences_are_gapless_and_nearly_full(spark):
    rng = random.Random(2)
    lengths = [min(64, int(rng.expovariate(1 / 20)) + 1) for _ in range(4000)] + [1] * 3000
    rows = [(i, 0, n, "kept") for i, n in enumerate(lengths)] + [(5, 0, lengths[5], "kept")]
    pieces = spark.createDataFrame(rows, "doc_id bigint, start bigint, length bigint, note string")
    out = pk.pack(pieces, 64).collect()
    assert sorted((r["doc_id"], r["start"], r["length"], r["note"]) for r in out) == sorted(rows)
    assert placed_right(out, 64) <= 1.02 * sum(r[2] for r in rows) / 64 + 1


def test_patterns_use_up_the_histogram():
    patterns = pk.shortest_pack_first({10: 3, 6: 5, 4: 2, 1: 7}, 10)
    used = defaultdict(int)
    for count, pattern in patterns:
        assert sum(pattern) <= 10
        for length in pattern:
            used[length] += count
    assert used == {10: 3, 6: 5, 4: 2, 1: 7}


def test_empty_table(documents, vocabulary):
    assert pk.pack(pk.tokenize_pieces(documents([]), vocabulary)).count() == 0

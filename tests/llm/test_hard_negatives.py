"""Exact products by remainders, and hard negatives against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmarts.llm import hard_negatives as hn

DDL = "vec_id bigint, label int, embedding array<float>"


def expected(rows, every):
    held = {}
    for i, label, v in rows:
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v):
            new = (label, [math.floor(256 * float(np.float32(x))) for x in v])
            held[i] = min(held.get(i, new), new)
    out = set()
    for a, (label, v) in held.items():
        if a % every:
            continue
        scored = [(-sum(x * y for x, y in zip(v, w)), i, g) for i, (g, w) in held.items() if i != a and len(w) == len(v)]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:10]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(inside, 1)}
    return out


@pytest.mark.parametrize("size,largest", [(1, 5), (64, 300), (64, 2**24), (1500, 2**20)])
def test_products_are_exact(size, largest):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-largest, largest, (20, size), endpoint=True) for _ in range(2))
    a[0], b[0], b[1] = largest, largest, -largest
    primes = hn.primes_for(size, size * largest**2)
    assert (hn.exact_products(hn.remainders(a, primes), hn.remainders(b, primes), primes) == a @ b.T).all()


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(2)
    middle = rng.normal(0, 0.2, (4, 8))
    rows = [(i, i % 4, (middle[i % 3] + rng.normal(0, 0.1, 8)).tolist()) for i in range(600)]
    rows += [(i, i % 5, rows[7][2]) for i in range(600, 700)]
    rows += [(700, 1, None), (710, None, [0.5] * 8), (720, 1, [None] * 8), (730, 1, [math.nan] * 8), (None, 1, [1.0] * 8)]
    rows += [(740, 1, [math.inf] + [0.0] * 7), (750, 1, [1.0, 2.0]), (751, 1, [2.0, 1.0]), (752, 2, [1.0, 1.0])]
    rows += [(760, 1, [0.0] * 8), (770, 9, [0.3] * 8), (780, 1, []), (781, 1, []), (782, 2, []), rows[20], (30, 9, [0.1] * 8)]
    vectors = hn.whole_vectors(spark.createDataFrame(rows, DDL))
    found = hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == expected(rows, 10)
    assert found.count() == len(expected(rows, 10)) > 1000


def test_few_or_no_vectors(spark):
    for rows in ([], [(0, 1, [1.0])], [(0, 1, [1.0]), (1, 2, [0.5])]):
        vectors = hn.whole_vectors(spark.createDataFrame(rows, DDL))
        assert hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0).count() == 0

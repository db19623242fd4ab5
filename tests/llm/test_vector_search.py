"""Exact search against all products."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from shopmarts.llm import vector_search as vs


def expected(rows, k, every=10):
    held = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            held[i] = [math.floor(256 * float(np.float32(x))) for x in v]
    out = set()
    for q, v in held.items():
        if q % every == 0:
            others = [(-sum(a * b for a, b in zip(v, w)), i) for i, w in held.items() if i != q and len(w) == len(v)]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(others)[:k], 1)}
    return out


def test_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(vs, "COMPONENTS", 120)
    monkeypatch.setattr(vs, "KNOWN", 50)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 0.2, 8).tolist()) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 440)] + [(500, [0.0] * 8), (510, None), (520, [None] * 8), (530, [math.nan] * 8)]
    rows += [(540, [math.inf] + [0.0] * 7), (550, [1.0, 2.0]), (551, [2.0, 1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    out = vs.top_products(vs.scaled_vectors(table), F.col("vec_id") % 10 == 0, k=5)
    assert {tuple(r) for r in out.collect()} == expected(rows, 5)


def test_few_or_no_vectors(spark):
    for rows in ([], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]):
        table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
        assert vs.top_products(vs.scaled_vectors(table), F.col("vec_id") % 10 == 0, k=5).count() == 0

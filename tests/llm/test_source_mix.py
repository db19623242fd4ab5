"""The mix of sources: targets by hand, totals, order and repeatability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shopmarts.llm import source_mix as sm

DDL = "doc_id bigint, source string, text string, size string"


def make(spark, rows):
    return spark.createDataFrame([(i, s, t, "mine") for i, s, t in rows], DDL)


def some_rows():
    rows = [(i, "a", "w " * (i % 50 + 1)) for i in range(300)] + [(i, "b", "w\tx y\n" * 3) for i in range(300, 320)]
    rows += [(i, "c", "w " * 10) for i in range(320, 420)] + [(i, None, "w " * (i % 7)) for i in range(420, 600)]
    return [*rows, (600, "é", None), (601, "é", ""), (602, "a", "w " * 5000), rows[3], rows[3]]


def targets(sizes, budget=1.0):
    """Shares by weight, with what exceeds three times a size shared out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    out, left, names = {}, budget * sum(sizes.values()), set(names)
    while names:
        share = left / sum(weight[s] for s in names)
        full = {s for s in names if 3 * sizes[s] <= share * weight[s]}
        if not full:
            return out | {s: share * weight[s] for s in names}
        out |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        names -= full
    return out


@pytest.mark.parametrize("budget,bucket", [(1.0, 4096), (1.0, 10), (0.3, 10), (5.0, 10)])
def test_every_source_meets_its_target(spark, monkeypatch, budget, bucket):
    monkeypatch.setattr(sm, "BUCKET_ROWS", bucket)
    rows = some_rows()
    mix = [r.asDict() for r in sm.mix_sources(make(spark, rows), budget=budget).collect()]
    size, sizes, taken = {}, {}, {}
    for i, s, t in rows:
        size[i] = len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
        sizes[s] = sizes.get(s, 0) + size[i]
    wanted = targets(sizes, budget)
    for r in mix:
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], sizes[r["source"]])
        assert r["target"] == pytest.approx(wanted[r["source"]]) and 0 <= r["taken"] <= r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    assert {r["row_id"] for r in mix}.__len__() == len(rows)
    assert all(0 <= wanted[s] - taken[s] <= 1 + 1e-6 for s in sizes)
    at = 0
    ordered = sorted((r for r in mix if r["place"] is not None), key=lambda r: r["place"])
    for r in ordered:
        assert r["place"] == at
        at += r["taken"]
    assert at == sum(taken.values()) and ordered == sorted(ordered, key=lambda r: r["finish"])


def test_early_part_has_the_same_shares(spark):
    rows = [(i, "a" if i % 3 else "b", "w " * 20) for i in range(900)]
    half = sm.mix_sources(make(spark, rows)).where("place < 9000").groupBy("source").agg(F.sum("taken").alias("n"))
    found = {r.source: r.n for r in half.collect()}
    assert found["a"] == pytest.approx(3000, abs=20) and found["b"] == pytest.approx(6000, abs=20)


def test_row_order_changes_nothing(spark):
    def run(rows):
        out = sm.mix_sources(make(spark, rows)).groupBy("doc_id", "size").agg(F.sum("taken"), F.min("place"))
        return sorted(map(tuple, out.collect()))

    rows = [r for r in some_rows() if r[0] != 3]
    assert run(rows) == run(rows[::-1])


def test_empty(spark):
    assert sm.mix_sources(make(spark, [])).count() == 0
    assert [r.taken for r in sm.mix_sources(make(spark, [(1, None, None)])).collect()] == [0]

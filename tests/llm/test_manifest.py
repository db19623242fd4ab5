"""The hash tree against one built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shopmarts.llm import manifest as mf

DDL = "doc_id bigint, lang string, text string, root string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root of some digests, and for each the siblings on its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            pair = nodes[place // 2 * 2 : place // 2 * 2 + 2]
            paths[i].append(("".join(pair[: place % 2]), "".join(pair[place % 2 + 1 :])))
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], paths


def expected(rows):
    trees = {}
    for doc_id, lang, text, _ in rows:
        parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)]
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, h(*parts)))
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    grown = {g: climb([leaf for *_, leaf in sorted(trees[g])]) for g in order}
    root, above = climb([grown[g][0] for g in order])
    out = []
    for g, higher in zip(order, above):
        for (known, doc_id, leaf), path in zip(sorted(trees[g]), grown[g][1]):
            out.append((doc_id if known else None, leaf, grown[g][0], root, tuple(path + higher)))
    return sorted(out, key=repr)


def found(spark, rows):
    docs = spark.createDataFrame(rows, DDL)
    out = mf.build_manifest(docs, mf.row_digest("doc_id", "lang", "text"))
    return sorted(((*r[:4], tuple(tuple(s) for s in r.proof)) for r in out.collect()), key=repr)


@pytest.mark.parametrize("height", [2, 10])
def test_matches_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(mf, "HEIGHT", height)
    rows = [(i * 7 % 90, "en", f"text {i}", "mine") for i in range(70)] + [(i, "de", "é" * i, None) for i in range(17)]
    rows += [(5, None, None, None), (6, "zz", "", ""), (None, "fr", "x" * 100_000, "r"), (8, "fr", "same", "r")]
    rows += [rows[3], (8, "fr", "same", "r"), (8, "fr", "other", "r"), (1, "", "no name", None)]
    assert found(spark, rows) == expected(rows)


def test_one_or_no_document(spark):
    assert found(spark, []) == []
    one = [(1, None, None, None)]
    assert found(spark, one) == expected(one)


def test_fold_finds_changes(spark):
    docs = spark.createDataFrame([(i, "en" if i % 3 else "de", f"text {i}", None) for i in range(40)], DDL)
    altered = mf.row_digest("doc_id", F.when(F.col("doc_id") == 4, "new").otherwise(F.col("text")))
    out = mf.build_manifest(docs, mf.row_digest("doc_id", "text"), keep=["doc_id", altered.alias("now")])
    same = out.select("doc_id", (mf.fold(F.col("now"), F.col("proof")) == F.col("root")).alias("same"))
    assert [r.doc_id for r in same.where("NOT same").collect()] == [4]

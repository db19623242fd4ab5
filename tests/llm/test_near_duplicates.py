"""Near duplicates against exact similarities of all pairs."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest

from shopmarts.llm import near_duplicates as nd
from shopmarts.operators.components import connected_components


def case():
    """Invented texts: groups of edited copies around some, exact copies, unrelated ones."""
    rng = random.Random(5)
    pool = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    rows, group = [], {}
    for g in range(12):
        base = [rng.choice(pool) for _ in range(300)]
        for k in range(1 if g < 4 else 8 * g):
            copy = list(base)
            for _ in range(k % 3 and 3):
                copy[rng.randrange(300)] = "edited"
            group.setdefault(g, []).append(len(rows))
            rows.append(" ".join(copy))
    return rows, group


def test_finds_groups_and_leaves_others_alone(documents):
    rows, group = case()
    found = {r["doc_id"]: r["class_id"] for r in nd.near_duplicates(documents(rows)).collect()}
    assert found == {i: members[0] for members in group.values() for i in members}


def test_copies_that_are_alike_only_through_their_original(documents):
    base = [f"word{i}" for i in range(300)]
    copies = [" ".join(f"edit{k}" if i % 50 == k else w for i, w in enumerate(base)) for k in range(5, 45)]
    rows = nd.near_duplicates(documents([*copies, " ".join(base)])).collect()
    assert {r["class_id"] for r in rows} == {0} and len(rows) == 41


def test_pairs_hidden_among_texts_with_a_common_passage(documents):
    """120 texts share two thirds of their words and so many buckets, but only 20 pairs are alike."""
    rng = random.Random(8)
    passage = [f"common{i}" for i in range(200)]
    rows = [" ".join([*passage, *(f"own{rng.randrange(10**9)}" for _ in range(100))]) for _ in range(100)]
    rows += [text.replace(" common50 ", f" changed{i} ") for i, text in enumerate(rows[40:60])]
    found = {r["doc_id"]: r["class_id"] for r in nd.near_duplicates(documents(rows)).collect()}
    assert found == {i: i for i in range(100)} | {100 + i: 40 + i for i in range(20)}


def test_rare_runs_join_every_two_texts_that_are_alike(documents):
    """Invented texts with known neighbours at all similarities, compared in full."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = [" ".join(f"x{rng.randrange(9)}" if rng.random() < k / 900 else w for w in base) for k in range(60)]
    docs = documents(rows)
    weights = nd.rarity_weights(docs)
    buckets = nd.rare_run_buckets(docs, weights, 0.8).collect()
    members = {}
    for r in buckets:
        members.setdefault(r["bucket"], {})[r["doc_id"]] = r
    met = {
        (a, b)
        for held in members.values()
        for a in held
        for b in held
        if a < b
        and min(held[a]["rest"], held[b]["rest"]) >= 0.8 / 1.8 * (held[a]["whole"] + held[b]["whole"]) * 0.999999
    }
    weighted = [(runs, counts * weights[nd._place_of(runs)]) for _, runs, counts in nd.runs_of_texts(rows)]
    alike = {
        (a, b) for a in range(60) for b in range(a + 1, 60) if nd.weighted_jaccard(weighted[a], weighted[b]) >= 0.8
    }
    equal = {(a, b) for a in range(60) for b in range(a + 1, 60) if rows[a] == rows[b]}
    assert 20 < len(alike - equal) < 1700 and alike <= met


def test_no_link_is_lost_against_all_pairs(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    weights, rows = nd.rarity_weights(docs), docs.select("doc_id", "text").orderBy("doc_id").collect()
    root, held, holders = {r.doc_id: r.doc_id for r in rows}, {}, {}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for r, (words, runs, counts) in zip(rows, nd.runs_of_texts([r.text or "" for r in rows])):
        met = Counter(other for run in runs.tolist() for other in holders.setdefault(run, []))
        held[r.doc_id] = runs, counts * weights[nd._place_of(runs)]
        for other, shared in met.items():
            # Without half of the runs in common two texts are never alike enough.
            if shared > len(runs) / 2 and len(words) >= nd.WORDS and nd.weighted_jaccard(held[r.doc_id], held[other]) >= 0.8:
                a, b = find(other), find(r.doc_id)
                root[max(a, b)] = min(a, b)
        for run in runs.tolist():
            holders[run].append(r.doc_id)
    found = {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()}
    long = [r.doc_id for r in rows if len((r.text or "").split()) >= nd.WORDS]
    assert {i: found[i] for i in long} == {i: find(i) for i in long} and len(set(found.values())) < len(rows)


def test_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, "!?"), (4, "!?"), (5, "one two"), (6, "One, two."), (7, "two one"), (None, "one two"), (8, "a " * 100_000), (9, "a " * 100_001)]
    docs = documents(rows)
    found = {r["doc_id"]: r["class_id"] for r in nd.near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 8, 9: 8}
    assert nd.near_duplicates(documents([])).count() == 0
    assert sorted(r["doc_id"] or 0 for r in nd.keep_one_of_each(docs).collect()) == [0, 1, 3, 5, 7, 8]


def test_samples_agree_as_often_as_weights_overlap():
    import numpy as np

    runs = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 900, dtype=np.uint64))
    weights = np.random.default_rng(2).random(900).astype(np.float32) + 0.5
    a, b = slice(0, 700), slice(200, 900)
    truth = nd.weighted_jaccard((runs[a], weights[a]), (runs[b], weights[b]))
    same = [nd.sample(nd.mix(runs[a] + np.uint64(k)), weights[a]) == nd.sample(nd.mix(runs[b] + np.uint64(k)), weights[b]) for k in range(80)]
    assert np.mean(same) == pytest.approx(truth, abs=0.05)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (50, 70), (7, 7)]
    out = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in out} == {i: 1 for i in range(1, 41)} | {50: 50, 70: 50, 100: 50}


def test_weights_follow_how_many_documents_have_a_run(documents):
    rows = [" ".join(["one two three four five", *(f"own{i}x{k}" for k in range(20))]) for i in range(200)]
    rows += ["six seven eight nine ten"] * 20 + [None, ""]
    weights = nd.rarity_weights(documents(rows))
    of = {t: weights[nd._place_of(next(nd.runs_of_texts([t]))[1])][0] for t in ("one two three four five", "six seven eight nine ten", "own3x1 own3x2 own3x3 own3x4 own3x5")}
    expected = [1 + nd.RARITY * math.log(223 / (n + 1)) for n in (200, 20, 1)]
    assert list(of.values()) == pytest.approx(expected, abs=1e-3)


def test_a_text_comes_once_for_all_leaders_held_together(spark, monkeypatch):
    # Made up for the test: texts 0 to 9 lead, each of the others is compared with all of them.
    texts = [(i, " ".join(f"w{k}" for k in range(100)) + f" end{i % 10}") for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    pairs = [(a, b, 7, b) for a in range(10, 40) for b in range(10)]
    counts, stored = {}, nd.stored

    def counted(df, name):
        kept = stored(df, name)
        counts[name] = kept.count()
        return kept

    monkeypatch.setattr(nd, "stored", counted)
    given = spark.createDataFrame(pairs, "a bigint, b bigint, block bigint, leader bigint")
    weights = nd.rarity_weights(docs)
    found = nd.linked(given, docs, weights, 0.8).collect()
    assert {(r["a"], r["b"]) for r in found} == {(a, b) for a, b, *_ in pairs} and len(found) == len(pairs)
    assert counts["comparisons"] <= 30 + 2 * 10, "300 pairs need each text once a group"


def test_a_large_group_of_copies_takes_few_comparisons_per_text(documents, monkeypatch):
    """Invented copies of one text, each with edits of its own, many too far from most others to be linked with them."""
    rng = random.Random(4)
    base = [f"word{i}" for i in range(150)]
    rows = [" ".join(base)]
    for k in range(600):
        copy = list(base)
        for at in rng.sample(range(150), k % 4):
            copy[at] = f"edit{k}"
        rows.append(" ".join(copy))
    compared, stored = [], nd.stored

    def counted(df, name):
        kept = stored(df, name)
        if name == "pairs":
            compared.append(kept.count())
        return kept

    monkeypatch.setattr(nd, "stored", counted)
    found = {r["doc_id"]: r["class_id"] for r in nd.near_duplicates(documents(rows)).collect()}
    assert found == dict.fromkeys(range(601), 0)
    assert sum(compared) < 5 * len(rows), compared

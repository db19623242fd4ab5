"""Contamination search against a brute-force scan."""

from __future__ import annotations

import random
import re

from shopmarts.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        seq = words(item)
        n = min(10, len(seq))
        for w in {tuple(seq[k : k + n]) for k in range(len(seq) - n + 1)} if n else ():
            for at in range(len(own) - n + 1):
                if tuple(own[at : at + n]) == w:
                    hit.update(range(at, at + n))
                    found.add(name)
    return len(own), len(hit), sorted(found)


def case():
    rng = random.Random(4)
    pool = ["".join(rng.choice("abcdeé") for _ in range(3)) for _ in range(60)] + ["the"] * 30
    some = lambda n: " ".join(rng.choice(pool) for _ in range(n))
    items = [(str(i), some(25)) for i in range(20)] + [("short", "The abc-the"), ("none", "!?"), ("null", None)]
    items += [("loop", "la " * 14), ("9", items[3][1]), ("10", "the")][:2]
    docs = []
    for i in range(60):
        part = items[i % 20][1].split()
        cut = part[rng.randint(0, 10) :]
        docs.append(f"{some(30)} {', '.join(cut).upper()} {some(40)}")
    return docs + ["", None, "la " * 40, "the ABC the", items[0][1], "the"], items


def test_matches_brute_force(spark, documents, monkeypatch):
    docs, items = case()
    bench = spark.createDataFrame(items, "item_id string, text string")
    for characters in (dc.PASS_CHARACTERS, 700):
        monkeypatch.setattr(dc, "PASS_CHARACTERS", characters)
        for r in dc.find_contamination(documents(docs), bench).collect():
            n_hit = sum(s["end"] - s["start"] for s in r["spans"])
            assert (r["n_words"], n_hit, sorted(r["items"])) == expected(docs[r["doc_id"]], items), r["doc_id"]


def test_rows_of_equal_id_stay_apart(spark, documents, monkeypatch):
    docs, items = case()
    bench = spark.createDataFrame(items, "item_id string, text string")
    rows = [(i // 3 if i % 4 else None, t) for i, t in enumerate(docs)]
    want = sorted(str((i, *expected(t, items))) for i, t in rows)
    for characters in (dc.PASS_CHARACTERS, 700):
        monkeypatch.setattr(dc, "PASS_CHARACTERS", characters)
        found = dc.find_contamination(documents(rows), bench).collect()
        got = [(r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["items"]) for r in found]
        assert sorted(map(str, got)) == want


def test_proximity_allows_an_extra_word(spark, documents):
    item = "one two three four five six seven eight nine ten"
    bench = spark.createDataFrame([("a", item)], "item_id string, text string")
    docs = [item.replace("five", "five more"), item.replace("five ", ""), "ten nine eight seven six five four three two one"]
    out = {r["doc_id"]: (r["items"], r["near_items"]) for r in dc.find_contamination(documents(docs), bench).collect()}
    assert out == {0: ([], ["a"]), 1: ([], []), 2: ([], [])}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id string, text string")
    assert dc.find_contamination(documents([]), none).count() == 0
    assert dc.find_contamination(documents(["a b"]), none).first()["items"] == []

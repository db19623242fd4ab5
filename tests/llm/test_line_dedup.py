"""Line dedup against a plain rewrite of its rule, and its incremental tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shopmarts.llm import line_dedup as ld
from shopmarts.llm.cuckoo import CuckooFilter

UPPER = {c: c + 32 for c in range(65, 91)}


def expected(rows: list[tuple[int, str | None]], min_docs: int = 3, min_length: int = 20) -> dict:
    def key(line):
        line = line.strip(" \t\n\x0b\x0c\r")
        return line.translate(UPPER) if len(line) >= min_length else None

    holders: dict[str, set] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if key(line):
                holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


LONG = "This line is shared by many texts É"
ROWS = [
    f"{LONG}\nown line that nobody else has", f"  {LONG.upper().replace('É', 'É')}\t\nshort\n\n", f"x\n{LONG}\r\n{LONG}",
    None, "", "short\nshort", f"{LONG.lower()}", " " + LONG, "two texts have this line\n", "Two texts have this line",
    "line of twenty chars\nmore", "line of twenty chars", " line of twenty chars ", "nineteen characters", "nineteen characters",
    "nineteen characters", "a" * 200_000 + "\n" + LONG,
]


def test_matches_the_rule(documents):
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in ld.dedup_lines(documents(ROWS)).collect()}
    assert got == expected(list(enumerate(ROWS)))


def test_other_columns_stay_and_clashing_ones_are_replaced(documents):
    docs = documents(ROWS).withColumn("n_lines", F.lit("old")).withColumn("keeper", F.lit(1))
    out = ld.dedup_lines(docs)
    assert set(out.columns) == {*docs.columns, "n_dropped"}
    assert dict(out.dtypes)["n_lines"] == "bigint" and out.where("lang = 'en'").count() == len(ROWS)


def test_empty_table_and_missing_ids(documents):
    assert ld.dedup_lines(documents([])).count() == 0
    out = ld.dedup_lines(documents([(None, LONG)] * 5)).collect()
    assert [r["text"] for r in out] == [LONG] * 5


def test_deleting_documents_undoes_their_effect(documents):
    rows = list(enumerate(ROWS))
    docs, gone = documents(rows), documents(rows[:7])
    before = ld.line_references(docs)
    after = ld.update_references(before, documents([]), gone)
    repeated = [ld.repeated_lines(r) for r in (before, after)]
    filters = ld.update_filters(ld.build_filters(repeated[0], 4), *repeated, 4)
    kept = ld.drop_lines(docs.where("doc_id > 6"), after, repeated[1], filters, 4)
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in kept.collect()} == expected(rows[7:])
    back = ld.update_references(after, gone, documents([]))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, before.collect()))


def test_cuckoo_filter_holds_and_forgets():
    values = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    made = CuckooFilter.from_bytes(CuckooFilter.of(values.tolist()).to_bytes())
    assert made.contains(values).all()
    assert made.contains(values + np.uint64(12345)).mean() < 0.01
    assert all(made.delete(v) for v in values[:2500].tolist())
    assert made.contains(values[2500:]).all() and made.contains(values[:2500]).mean() < 0.01
    assert not CuckooFilter.of([]).contains(values).any()

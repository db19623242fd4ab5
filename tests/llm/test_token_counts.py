"""Token totals stay equal to a full count through deletions, revisions and repeated batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopmarts.llm import packing
from shopmarts.llm import token_counts as tc


def test_totals_follow_every_batch(spark, documents, tmp_path):
    path, store = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), str(tmp_path / "totals")

    def counted(rows, version="v1"):
        return tc.count_tokens(documents(rows), path, version)

    def held(folder=store):
        return {tuple(r) for r in tc.totals(spark, folder).collect()}

    def direct(table):
        return {tuple(r) for r in table.groupBy(*tc.GROUP).agg(F.count("*"), F.sum("n_tokens")).collect()}

    first = counted([(1, "one two three"), (2, "four"), (3, None), (3, None)])
    tc.commit_batch(tc.signed(first, 1), store, "a")
    tc.commit_batch(tc.signed(first, 1), store, "a")
    assert held() == direct(first)
    second = counted([(1, "one two"), (3, None), (4, "a new one")])
    tc.commit_batch(tc.changes_between(first, second), store, "b")
    assert held() == direct(second)
    newer = counted([(1, "one two"), (3, None), (4, "a new one")], "v2")
    tc.commit_batch(tc.changes_between(second, newer), store, "c")
    assert held() == direct(newer)
    tc.compact(spark, store, str(tmp_path / "next"), "start")
    assert held(str(tmp_path / "next")) == direct(newer)
    tc.commit_batch(tc.signed(newer, -1), store, "d")
    assert held() == set()
    tc.commit_batch(tc.signed(newer, -1).limit(0), store, "d")
    assert held() == direct(newer)

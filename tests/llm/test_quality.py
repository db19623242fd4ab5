"""Quality scores: held-out accuracy on invented texts, and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np

from shopmarts.llm import quality as ql


def corpus(n: int) -> list[tuple[int, str, int]]:
    """Invented texts; a quarter repeats words or is full of symbols."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(n):
        own = [rng.choice(words) for _ in range(rng.randint(20, 200))]
        good = i % 4 != 0
        if not good:
            own = [w for w in own[:10] for _ in range(12)] if i % 8 else [w + "###" for w in own]
        rows.append((i, " ".join(own).capitalize() + ".", int(good)))
    return rows


def test_learns_from_positives_and_unlabelled_text(spark, documents):
    rows = corpus(1500)
    docs = documents([r[:2] for r in rows])
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id bigint, quality int")
    model = ql.train_quality(docs, labels)
    out = ql.score_quality(docs, model).where(ql.held_out()).collect()
    assert {r["doc_id"] for r in out} == {i for i, *_ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    truth = {i: q for i, _, q in rows}
    right = np.mean([(r["score"] >= ql.KEEP_SCORE) == truth[r["doc_id"]] for r in out])
    assert right > 0.95
    same = ql.score_quality(documents([None, "", "", "x" * 300_000]), model, keep=["doc_id"]).collect()
    assert same[0]["score"] == same[1]["score"] == same[2]["score"] and all(0 <= r["score"] <= 1 for r in same)


def test_held_out_labels_are_never_read(spark, documents):
    rows = corpus(600)
    docs = documents([r[:2] for r in rows])

    def model(flip):
        labels = [(i, 1 - q if flip and zlib.crc32(str(i).encode()) % 5 == 0 else q) for i, _, q in rows]
        return ql.train_quality(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))

    assert np.array_equal(model(False).weights[0], model(True).weights[0])


def test_without_labels_every_score_is_even(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert ql.train_quality(documents(["a"]), none) is None
    assert ql.score_quality(documents(["a"]), None).first()["score"] == 0.5
    assert ql.score_quality(documents([]), None).count() == 0

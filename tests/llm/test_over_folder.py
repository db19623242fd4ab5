"""The reports over a folder of tables, column by column, against plain Python."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import test_decontamination
import test_line_dedup
import test_vector_search
from tokenizers import Tokenizer

from shopmarts.llm import over_folder, packing


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def folder(documents, scratch_dir):
    """Writes the texts as the documents table of a new folder."""

    def make(texts):
        documents(texts).repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
        return scratch_dir

    return make


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_line_dedup_report(spark, folder):
    texts = test_line_dedup.ROWS
    want = test_line_dedup.expected(list(enumerate(texts)))
    out = over_folder.line_dedup_report(spark, folder(texts))
    got = rows(out, "doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert got == [(i, n, dropped, digest(text)) for i, (text, n, dropped) in sorted(want.items())]


def test_contamination_report(spark, folder):
    texts, items = test_decontamination.case()
    path = folder(texts)
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    want = []
    for i, text in enumerate(texts):
        n_words, n_hit, names = test_decontamination.expected(text, items)
        want.append((i, n_words, n_hit, len(names), digest(",".join(names)), n_hit > 0))
    out = over_folder.contamination_report(spark, path)
    assert rows(out, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_packed_sequences(spark, folder):
    texts = ["Hello, world. It's 42!", "", None, "été ÜBER 中文", "word " * 9000, "same text", "same text"]
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    ids = [np.array(coder.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in texts]
    covered, sequences = defaultdict(int), defaultdict(int)
    out = over_folder.packed_sequences(spark, folder(texts)).collect()
    for r in sorted(out, key=lambda r: (r["doc_id"], r["start"])):
        own = ids[r["doc_id"]]
        assert r["start"] == covered[r["doc_id"]] and r["doc_tokens"] == len(own) and r["length"] > 0
        assert r["ids_crc32"] == zlib.crc32(own[r["start"] : r["start"] + r["length"]].tobytes())
        covered[r["doc_id"]] += r["length"]
    for r in sorted(out, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences[r["sequence_id"]]
        sequences[r["sequence_id"]] += r["length"]
    assert dict(covered) == {i: len(own) for i, own in enumerate(ids)}
    assert max(sequences.values()) <= 4096


def test_nearest_vectors(spark, scratch_dir):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(0, 0.3, 6).astype(np.float32).tolist()) for i in range(300)]
    vectors += [(300, None), (301, [None] * 6), (302, [float("inf")] * 6), (303, vectors[50][1]), (304, vectors[50][1])]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    table.write.parquet(f"{scratch_dir}/embeddings.parquet")
    out = over_folder.nearest_vectors(spark, scratch_dir)
    assert set(rows(out, "query_id", "rank", "vec_id", "score")) == test_vector_search.expected(vectors, 5, every=50)


def test_quality_scores(spark):
    path = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = {r["doc_id"]: r["quality"] for r in over_folder.table(spark, path, "labels").collect()}
    out = over_folder.quality_scores(spark, path).collect()
    right = []
    for r in out:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)
        if r["held_out"] and r["doc_id"] in labels:
            right.append(r["predicted"] == labels[r["doc_id"]])
    assert len(out) == over_folder.table(spark, path, "documents").count() and np.mean(right) > 0.85

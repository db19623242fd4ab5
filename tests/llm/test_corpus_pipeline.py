"""The corpus pipeline: every stage takes effect on small invented documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9))) for _ in range(900)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."

    item, line = prose(30), prose(12)
    good = [prose(rng.randint(30, 150)) for _ in range(300)]
    good[10] += " " + item
    good[21] = good[20]
    for k in (30, 31, 32):
        good[k] += "\n" + line
    bad = [" ".join(w + "###" for w in prose(60).split()) for _ in range(100)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate([*good, *bad])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 300), 0) for i in range(0, 400, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in out}
    assert kept >= set(range(300)) - {10, 21} and not kept & {10, 21} and len(kept) < 305

    frame = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        frame = stage(spark, frame, str(tmp_path))
        assert frame.schema.names == docs.schema.names
    texts = {r["doc_id"]: r["text"] for r in frame.collect()}
    assert line not in texts[30] and line not in texts[31] and line in texts[32]


def test_stages_take_odd_rows_and_keep_other_columns(spark, tmp_path):
    """NULL, empty, repeated and short texts; columns named as the stages name theirs; a benchmark item of one word."""
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(40)) for _ in range(60)]
    rows = [(i, t, "en", "web", len(t), f"mine {i}", i, "s", "x") for i, t in enumerate(texts)]
    rows += [(i, t, None, None, None, f"mine {i}", i, None, "x") for i, t in ((60, None), (61, ""), (62, "w1"), (63, texts[0]))]
    rows += [rows[1], rows[1]]
    ddl = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, n_lines bigint, n_dropped string, items string"
    docs = spark.createDataFrame(rows, ddl)
    none = spark.createDataFrame([], ddl)
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    items = [("a", "w1"), ("b", " ".join(texts[5].split()[3:20])), ("c", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {
        "quality": set(range(64)),
        "line dedup": set(range(64)),
        "near duplicates": set(range(64)) - {61, 63},
        "decontamination": set(range(64)) - {5},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.dtypes == docs.dtypes, name
        found = out.collect()
        assert {r.doc_id for r in found} == kept[name], name
        assert all((r.score, r.n_lines, r.items) == (f"mine {r.doc_id}", r.doc_id, "x") for r in found), name
        assert stage(spark, none, str(tmp_path)).count() == 0
    packed = corpus_pipeline.STAGES[-1][1]
    assert {r.doc_id for r in packed(spark, docs, str(tmp_path)).collect()} == set(range(64))
    assert packed(spark, none, str(tmp_path)).count() == 0

"""Tables that grow by batches: merges, readers, replays; and streams over them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopmarts.operators import analytics, staging
from shopmarts.operators.compare import same_rows
from shopmarts.sources.batch_table import BatchTable, compact
from shopmarts.sources.feeds import RAW_SCHEMAS
from shopmarts.streaming import keyed_log
from shopmarts.streaming import marts as sm
from shopmarts.streaming.sources import read_parquet_stream


def test_merge_keeps_rows_and_lowers_files(spark, scratch_dir):
    rows = spark.range(60).select("id", F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("v"))
    table = BatchTable(spark, os.path.join(scratch_dir, "t"), rows.schema)
    assert table.read().count() == 0 and compact(table).first().asDict() == {"row_count": 0, "files_before": 0, "files_after": 0}
    for n in range(6):
        table.append(rows.where(F.col("id") % 6 == n), n)
    table.append(rows.where(F.col("id") % 6 == 2), 2)  # sent again
    reader = table.read()
    out = compact(table).first()
    assert out.row_count == 60 and out.files_before >= 6 and out.files_after == 1
    assert same_rows(reader.select("id", "v"), rows), "a reader from before the merge still finds its files"
    table.append(rows, 6)
    assert same_rows(table.read().select("id", "v"), rows.unionByName(rows))
    again = compact(table, unused_for=0).first()
    assert (again.row_count, again.files_after) == (120, 1)
    assert sorted(os.listdir(table.root)) == ["merged=6"]


def test_unfinished_merge_and_batch_do_not_count(spark, scratch_dir):
    rows = spark.range(10)
    table = BatchTable(spark, os.path.join(scratch_dir, "t"), rows.schema)
    for n in range(3):
        table.append(rows, n)
    for name in ("merged=2", "_batch=3"):  # as a write leaves them that was cut off
        rows.write.parquet(f"{table.root}/{name}")
        os.remove(f"{table.root}/{name}/_SUCCESS")
    assert table.read().count() == 30
    table.merge()
    assert table.read().count() == 30 and len(table.read().inputFiles()) == 1


def test_funnel_stream_follows_late_events(spark, scratch_dir, monkeypatch):
    """Made-up sessions; late events add steps and move a session to the day before, across restarts and merges."""
    monkeypatch.setattr(keyed_log, "MERGE_EVERY", 2)
    ddl = RAW_SCHEMAS["raw_events"]
    files = [
        [(1, 1, "a", "2026-07-20 00:10:00", "view", 5), (2, None, "b", "2026-07-20 10:00:00", " VIEW", 5)],
        [(3, 1, "a", "2026-07-20 00:20:00", "purchase", 5), (3, 1, "a", "2026-07-20 00:20:00", "purchase", 5)],
        [(4, None, "c", "2026-07-21 10:00:00", "add_to_cart", 5)],
        [(5, 1, "a", "2026-07-19 23:50:00", "add_to_cart", None)],
        [(6, None, "c", "2026-07-20 23:00:00", "view", 5), (7, None, "d", None, "view", 5)],
    ]
    src, log, checkpoint = (os.path.join(scratch_dir, n) for n in ("events", "log", "ck"))
    schema, seen = spark.createDataFrame([], ddl).schema, []
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{src}/part={n}")
        seen += rows
        if n == 1:
            continue  # two files wait for the next start
        stream = read_parquet_stream(spark, src, schema, max_files_per_trigger=1)
        sm.start_funnel_by_day(stream, log, checkpoint).awaitTermination()
        batch = analytics.funnel_by_day(staging.stg_events(spark.createDataFrame(seen, ddl)))
        assert sm.current_funnel_by_day(spark, log).collect() == batch.collect()
    assert len(BatchTable(spark, log, sm._SESSION_STATE).read().inputFiles()) <= 10
    assert "merged=3" in os.listdir(log)

"""CSV round trips, file order, the warehouse, noise and a restarted stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopmarts.operators.compare import differing_rows, multiset_difference, same_rows
from shopmarts.operators.noise import inject_duplicates, inject_text_noise
from shopmarts.operators.star import MODEL_ORDER, build_tiers, upstream
from shopmarts.plans import jobs
from shopmarts.sources.csv import read_csv_feed, write_csv
from shopmarts.sources.feeds import RAW_SCHEMAS
from shopmarts.sources.file_order import read_csv_in_file_order
from shopmarts.sources.warehouse import Warehouse
from shopmarts.streaming import marts as sm
from shopmarts.streaming.sources import read_parquet_stream

CUSTOMER_DDL = ("customer_id bigint, first_name string, last_name string, email string, "
                "country string, segment string, signup_date string")


def _odd_customers(spark):
    # Made-up customer rows with padding, tabs, no-break spaces, quotes and NULLs.
    return spark.createDataFrame(
        [
            (1, "  Zoë ", "Ørsted", " MAIL@X.COM\t", " us", "SMB ", "2025-01-01"),
            (1, "  Zoë ", "Ørsted", " MAIL@X.COM\t", " us", "SMB ", "2025-01-01"),
            (2, 'A "quoted", name', "x" * 500, None, None, None, None),
            (3, "Straße", "b,c", "a@b.c", "DE", "enterprise", "2024-02-29"),
        ],
        CUSTOMER_DDL,
    )


def test_csv_round_trip_keeps_padding_and_nulls(spark, scratch_dir):
    df = _odd_customers(spark)
    path = os.path.join(scratch_dir, "customers_csv")
    write_csv(df, path)
    write_csv(df, path)  # a second write replaces the first
    back = read_csv_feed(spark, path, CUSTOMER_DDL)
    assert back.count() == 4
    assert same_rows(back, df)


def test_csv_read_rejects_missing_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "short_csv")
    write_csv(_odd_customers(spark).drop("email"), path)
    with pytest.raises(ValueError, match="email"):
        read_csv_feed(spark, path, CUSTOMER_DDL)


def test_file_order_numbers_rows_across_files(spark, scratch_dir):
    rows = [(f"P-{i}", f" o{i % 7}", str(i)) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "payment_id string, order_id string, amount string")
    parts = []
    for n, chunk in enumerate((rows[:120], rows[120:121], rows[121:])):
        p = os.path.join(scratch_dir, f"export_{n}")
        write_csv(spark.createDataFrame(chunk, df.schema).coalesce(1), p)
        parts.append(p)
    got = read_csv_in_file_order(spark, parts).collect()
    assert [r.line for r in sorted(got, key=lambda r: r.line)] == list(range(1, 301))
    assert all(r.payment_id == f"P-{r.line}" and r.order_id == f" o{r.line % 7}" for r in got)


def test_warehouse_replaces_never_appends(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="t_")
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    assert wh.materialize(df, "marts", "t") == 5
    assert wh.materialize(df, "marts", "t") == 5
    assert same_rows(wh.table("marts", "t"), df)
    assert wh.materialize(df.where("id < 2").select("id"), "marts", "t") == 2
    assert wh.table("marts", "t").columns == ["id"]


def test_differing_rows_counts_per_pair(spark):
    ddl = "k bigint, v string"
    base = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], ddl)
    one_copy_less = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], ddl)
    other_null = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c")], ddl)
    empty = spark.createDataFrame([], ddl)
    got = differing_rows(
        {
            "same": (base, base.repartition(3)),
            "repeat": (base, one_copy_less),
            "null": (base, other_null),
            "empty": (empty, empty),
        }
    ).collect()
    assert {r.table_name: r.differing_rows for r in got} == {"same": 0, "repeat": 1, "null": 2, "empty": 0}


def test_noise_is_repeatable_and_keeps_other_columns(spark):
    df = spark.range(2000).select(F.col("id").alias("k"), F.concat(F.lit("Mail"), F.col("id")).alias("e"))
    a = inject_text_noise(inject_duplicates(df, "k", 0.1, 3), "e", "k", seed=7)
    b = inject_text_noise(inject_duplicates(df.repartition(7), "k", 0.1, 3), "e", "k", seed=7)
    assert multiset_difference(a, b).count() == 0
    extra = a.count() - df.count()
    assert 120 < extra < 290
    assert a.where(F.trim("e") != F.col("e")).count() > 0


def test_stream_restart_gives_batch_result(spark, scratch_dir):
    """Payments arrive in three files; the stream stops after the first and restarts."""
    ddl = "payment_id string, order_id string, amount_paid string, status string, export_line bigint"
    rows = [
        ("PAY-1", "ORD-1", "5.00", "paid", 1),
        ("PAY-2", "ORD-1", "2", "PAID", 2),
        ("PAY-1", "ORD-1", "9.00", "paid", 3),
        (None, "ORD-2", "1", "paid", 4),
        (None, "ORD-2", "8", "paid", 5),
        ("PAY-3", " ord-2 ", "3", "failed", 6),
        ("PAY-3", "ORD-2", "3", "paid", 7),
    ]
    src = os.path.join(scratch_dir, "payments")
    chunks = (rows[:2], rows[2:5], rows[5:])
    log, checkpoint = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ck")
    schema = spark.createDataFrame([], ddl).schema
    for n, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, ddl).coalesce(1).write.parquet(f"{src}/part={n}")
        if n == 1:
            continue  # the stream is stopped while the second file arrives
        stream = read_parquet_stream(spark, src, schema, max_files_per_trigger=1)
        sm.start_paid_by_order(stream, log, checkpoint).awaitTermination()
    got = {r.order_id: str(r.paid_total) for r in sm.current_paid_by_order(spark, log).collect()}
    # PAY-3 first failed, so its later paid row is a repeat and does not count.
    assert got == {"ORD-1": "7.00", "ORD-2": "1.00"}


def test_upstream_lists_models_in_build_order_with_their_feeds():
    models, feeds = upstream(["customer_lifetime_value"])
    assert models == [
        ("stg", "stg_customers"),
        ("stg", "stg_orders"),
        ("stg", "stg_order_items"),
        ("marts", "dim_customers"),
        ("marts", "fct_orders"),
        ("marts", "customer_lifetime_value"),
    ]
    assert feeds == ["raw_customers", "raw_orders", "raw_order_items"]
    assert upstream(["stg_events"]) == ([("stg", "stg_events")], ["raw_events"])
    with pytest.raises(KeyError):
        upstream(["no_such_model"])


def _small_feeds(spark, order_ts="2026-07-20 10:00:00"):
    # Made-up shop rows, one or two per feed.
    rows = {
        "raw_customers": [(1, "Ann", "Lee", "a@x.io", "us", "smb", "2025-01-02")],
        "raw_products": [(5, "Mug", "Home", 3.5, 1.25)],
        "raw_orders": [(10, 1, order_ts, "completed", "web"), (11, 2, "2026-07-21 09:00:00", "cancelled", "app")],
        "raw_order_items": [(100, 10, 5, 2, 3.5)],
        "raw_events": [(1000, 1, "s1", "2026-07-20 09:59:00", "view", 5)],
    }
    return {name: spark.createDataFrame(r, RAW_SCHEMAS[name]) for name, r in rows.items()}


def test_refresh_writes_tiers_in_order_and_stops_before_marts(spark, scratch_dir):
    good = Warehouse(spark, os.path.join(scratch_dir, "good"), prefix="good_")
    jobs.land_raw_feeds(_small_feeds(spark), good)
    seen = []
    counts = jobs.refresh_models(good, on_published=lambda name, rows: seen.append(name)).collect()
    assert [r.table_name for r in counts] == [name for _, name in MODEL_ORDER]
    assert {r.table_name: r.row_count for r in counts}["fct_orders"] == 2
    tier_of = {name: i for i, tier in enumerate(build_tiers(MODEL_ORDER)) for _, name in tier}
    assert [tier_of[n] for n in seen] == sorted(tier_of[n] for n in seen)

    bad = Warehouse(spark, os.path.join(scratch_dir, "bad"), prefix="bad_")
    jobs.land_raw_feeds(_small_feeds(spark, order_ts="not a time"), bad)
    with pytest.raises(Exception):
        jobs.refresh_models(bad)
    assert not any(bad.exists(layer, name) for layer, name in MODEL_ORDER if layer == "marts")

    stopped = Warehouse(spark, os.path.join(scratch_dir, "stopped"), prefix="stopped_")
    jobs.land_raw_feeds(_small_feeds(spark), stopped)

    def stop(name, rows):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        jobs.refresh_models(stopped, on_published=stop)
    assert not any(stopped.exists(layer, name) for layer, name in MODEL_ORDER if layer == "marts")


def test_hourly_stream_on_rocksdb_state_survives_restart(spark, scratch_dir):
    """Made-up events in two files; the stream restarts between them on the RocksDB state store."""
    ddl = RAW_SCHEMAS["raw_events"]
    first = [
        (1, 1, "s1", "2026-07-20 10:05:00", " View ", 5),
        (1, 1, "s1", "2026-07-20 10:05:00", " View ", 5),
        (2, 1, "s2", "2026-07-20 10:59:59", "view", 5),
        (3, 2, "s3", None, "purchase", 6),
    ]
    second = [
        (4, 1, "s1", "2026-07-20 10:30:00", "view", 5),
        (5, 3, "s4", "2026-07-20 09:00:00", "view", 7),
    ]
    src = os.path.join(scratch_dir, "events")
    log, checkpoint = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ck")
    schema = spark.createDataFrame([], ddl).schema
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        for n, chunk in enumerate((first, second)):
            spark.createDataFrame(chunk, ddl).coalesce(1).write.parquet(f"{src}/part={n}")
            stream = read_parquet_stream(spark, src, schema, max_files_per_trigger=1)
            sm.start_event_counts_hourly(stream, log, checkpoint).awaitTermination()
        got = {
            (str(r.window_start) if r.window_start else None, r.event_type): (r.events, r.sessions)
            for r in sm.current_event_counts_hourly(spark, log).collect()
        }
    finally:
        spark.conf.unset(key)
    assert got == {
        ("2026-07-20 10:00:00", "view"): (4, 2),
        (None, "purchase"): (1, 1),
        ("2026-07-20 09:00:00", "view"): (1, 1),
    }

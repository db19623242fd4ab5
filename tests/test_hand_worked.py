"""Whole results worked out by hand from a few made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from shopmarts.operators import analytics
from shopmarts.operators.star import build_star
from shopmarts.plans import jobs
from shopmarts.plans.reconciliation import reconcile_csv_files
from shopmarts.sources.csv import read_csv_feed, read_csv_text, replace_csv, write_csv
from shopmarts.sources.feeds import RAW_SCHEMAS
from shopmarts.sources.warehouse import Warehouse

CUSTOMERS = [
    # The smallest email wins, and a missing one comes last.
    (1, " Zoë ", "de  Wit", " ZOE@X.IO ", "nl ", " SMB", "2025-03-01"),
    (1, "Zoe", "Wit", "zoe@x.io.", "nl", "smb", "2025-03-01"),
    (1, "Aaron", "Ant", None, "nl", "smb", "2024-01-01"),
    # With equal emails the first name decides, then the last name, country, segment and date.
    (2, "B", "Z", "b@x.io", "us", "smb", "2025-01-01"),
    (2, "B", "A", "B@X.IO", "us", "smb", "2025-01-02"),
    (2, "B", "A", "b@x.io", None, "smb", "2025-01-01"),
    # A tab is no space.
    (3, "C\t", None, "c@x.io\t", "us", None, None),
]
ORDERS = [
    (10, 1, "2026-07-20 10:00:00", "completed", "web"),
    (11, 2, "2026-07-21 09:00:00.5", " SHIPPED", " app"),
    (12, 2, "2026-07-21 09:00:00", "returned", "app"),
    (13, 9, None, None, None),
    (14, 3, "2026-07-22 00:00:00", "completed", "web"),
]
ITEMS = [(100, 10, 5, 2, 3.5), (101, 10, 6, 1, None), (102, 11, 6, 3, 0.335), (103, 12, 5, 1, 50.0), (104, 99, 5, 1, 1.0)]
PRODUCTS = [(5, " Mug", "Home ", 3.5, 1.25), (6, "Pin", None, 0.34, None)]
EVENTS = [(1000, 1, "s1", "2026-07-20 09:59:00", "view", 5)]


def feeds(spark, **changed):
    rows = {"raw_customers": CUSTOMERS, "raw_products": PRODUCTS, "raw_orders": ORDERS, "raw_order_items": ITEMS, "raw_events": EVENTS}
    return {name: spark.createDataFrame(r, RAW_SCHEMAS[name]) for name, r in {**rows, **changed}.items()}


def test_staged_customers(spark):
    rows = sorted(map(tuple, build_star(feeds(spark))["stg_customers"].collect()))
    assert rows == [
        (1, "Zoë", "de  Wit", "zoe@x.io", "NL", "smb", dt.date(2025, 3, 1)),
        (2, "B", "A", "b@x.io", "US", "smb", dt.date(2025, 1, 2)),
        (3, "C\t", None, "c@x.io\t", "US", None, None),
    ]


def test_order_fact(spark):
    rows = sorted(map(tuple, build_star(feeds(spark))["fct_orders"].collect()))
    money = Decimal("0.00")
    assert rows == [
        (10, 1, dt.datetime(2026, 7, 20, 10), dt.date(2026, 7, 20), "completed", "web", True, 2, 3, Decimal("7.00"), Decimal("7.00")),
        (11, 2, dt.datetime(2026, 7, 21, 9, 0, 0, 500000), dt.date(2026, 7, 21), "shipped", "app", True, 1, 3, Decimal("1.01"), Decimal("1.01")),
        (12, 2, dt.datetime(2026, 7, 21, 9), dt.date(2026, 7, 21), "returned", "app", False, 1, 1, Decimal("50.00"), money),
        (13, 9, None, None, None, None, None, 0, 0, money, money),
        (14, 3, dt.datetime(2026, 7, 22), dt.date(2026, 7, 22), "completed", "web", True, 0, 0, money, money),
    ]


def test_headline_report(spark):
    star = build_star(feeds(spark))
    report = analytics.headline_report(
        star["fct_orders"], star["stg_order_items"], star["dim_products"], star["customer_lifetime_value"]
    ).collect()
    assert len(report) == 1
    r = report[0].asDict(recursive=True)
    assert (r["total_revenue"], r["valid_orders"]) == (Decimal("8.01"), 3)
    assert r["avg_order_value"] == pytest.approx(2.67)
    plain = {k: [tuple(x.values()) for x in v] for k, v in r.items() if isinstance(v, list)}
    assert plain == {
        "top_products": [("Mug", "Home", Decimal("7.00")), ("Pin", None, Decimal("1.01"))],
        "top_customers": [(1, "smb", Decimal("7.00")), (2, "smb", Decimal("1.01")), (3, None, Decimal("0.00"))],
        "revenue_by_channel": [("web", Decimal("7.00")), ("app", Decimal("1.01")), (None, Decimal("0.00"))],
    }


# One order per customer and no missing value: every standard check passes.
CLEAN = {
    "raw_customers": [(i, "A", "B", f"{i}@x.io", "us", "smb", "2025-01-01") for i in (1, 2)],
    "raw_orders": [(10, 1, "2026-07-20 10:00:00", "completed", "web"), (11, 2, "2026-07-21 09:00:00", "shipped", "app")],
    "raw_order_items": [(100, 10, 5, 2, 3.5), (102, 11, 5, 3, 0.5)],
}


def test_run_passes_and_fails_with_its_checks(spark, scratch_dir):
    def run(name, instant, **changed):
        warehouse = Warehouse(spark, os.path.join(scratch_dir, name), prefix=f"{name}_")
        return jobs.run_elt(feeds(spark, **{**CLEAN, **changed}), warehouse, instant)

    good = run("good", "2026-07-22 00:00:00")
    assert good.passed and all(r.passed and r.run_passed for r in good.report.collect())
    late = run("late", "2026-07-30 00:00:00", raw_orders=[*CLEAN["raw_orders"], (12, 7, "2026-07-21 10:00:00", "completed", "web")])
    assert not late.passed and not any(r.run_passed for r in late.report.collect())
    assert {r.kind for r in late.report.collect() if not r.passed} == {"relationships", "freshness"}


def test_exit_status_follows_the_verdict(spark, scratch_dir, monkeypatch):
    class Passing(jobs.EltResult):
        pass

    folder = os.path.join(scratch_dir, "feeds")
    for name, df in feeds(spark, **CLEAN).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    report = spark.createDataFrame([("x", True)], "name string, passed boolean")
    seen = []

    def run_elt(given, warehouse, instant):
        seen.append((sorted(given), warehouse.root, instant))
        return Passing(report, report, report, passed=instant == "good")

    monkeypatch.setattr(jobs, "run_elt", run_elt)
    assert jobs.main([folder, "good", scratch_dir]) == 0 and jobs.main([folder, "bad", scratch_dir]) == 1
    assert jobs.main([folder]) == 2 and seen[0] == (sorted(RAW_SCHEMAS), scratch_dir, "good")


def test_failed_write_leaves_the_earlier_output(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    replace_csv(spark.range(3), path)
    broken = spark.range(5).selectExpr("id", "if(id = 4, raise_error('stopped'), 1) AS v")
    with pytest.raises(Exception, match="stopped"):
        replace_csv(broken, path)
    assert read_csv_text(spark, path).count() == 3
    replace_csv(spark.range(7), path)
    assert read_csv_text(spark, path).count() == 7


def test_large_files_are_split_where_values_have_no_line_breaks(spark, scratch_dir):
    orders = spark.range(4000).selectExpr(
        "concat('ORD-', id) AS order_id", "'shop' AS customer", "'5.00' AS order_total", "'2026-07-01' AS order_date", "'EUR' AS currency"
    )
    payments = orders.selectExpr("concat('PAY-', order_id) AS payment_id", "order_id", "order_total AS amount_paid", "'paid' AS status")
    paths = [os.path.join(scratch_dir, n) for n in ("orders", "payments")]
    for df, path in zip((orders, payments), paths):
        write_csv(df, path, single_file=True)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "20000b")
        ddl = "order_id string, customer string"
        tasks = [read_csv_feed(spark, paths[0], ddl, multi_line=m).rdd.getNumPartitions() for m in (True, False)]
        assert tasks[0] == 1 and tasks[1] > 4
        report = reconcile_csv_files(spark, *paths, os.path.join(scratch_dir, "out"), multi_line=False)
        assert report.where("reconciliation_status = 'matched'").count() == 4000
    finally:
        spark.conf.set(key, before)

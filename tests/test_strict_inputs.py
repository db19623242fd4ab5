"""Inputs are read whole and exactly: file order, CSV values, dates, changed orders."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from shopmarts.operators import marts, staging
from shopmarts.plans.reconciliation import reconcile_csv_files
from shopmarts.sources.csv import read_csv_feed, write_csv
from shopmarts.sources.file_order import name_order, read_csv_in_file_order
from shopmarts.streaming.marts import current_daily_revenue, start_daily_revenue

ORDERS = "order_id bigint, customer_id bigint, order_ts string, status string, channel string"
ITEMS = "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price double"


@pytest.mark.parametrize("name", ["plain", "with space", "pct%20x 10%3A00", "é März", "a+b#c"])
def test_file_order_keeps_every_row_whatever_the_path(spark, tmp_path, name):
    folder = tmp_path / name
    folder.mkdir()
    for number, rows in ((99999, "1\n2\n"), (100000, "3\n"), (2, "0\n")):
        (folder / f"part-{number}.csv").write_text("v\n" + rows)
    got = {r["v"]: r["line"] for r in read_csv_in_file_order(spark, [str(folder)]).collect()}
    assert got == {"0": 1, "1": 2, "2": 3, "3": 4}
    assert sorted(["part-100000", "part-99999"], key=name_order) == ["part-99999", "part-100000"]


def test_csv_keeps_every_value(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, "a\nb"), (4, 'say "hi", ok'), (5, " pad\t"), (6, "a\r\nb"), (7, "\\"), (8, '"'), (9, "null")]
    schema = "id bigint, text string"
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    got = read_csv_feed(spark, str(tmp_path / "out"), schema, multi_line=True).collect()
    assert sorted(map(tuple, got)) == rows


@pytest.mark.parametrize("text", ["2025-01-02 junk", "2025", "2025-01", "", " 2025-01-02", "2025-01-02\n", "2025-13-01"])
def test_unreadable_signup_dates_fail(spark, text):
    raw = spark.createDataFrame(
        [(1, "a", "b", "c", "d", "e", text)],
        "customer_id bigint, first_name string, last_name string, email string, country string, segment string, signup_date string",
    )
    with pytest.raises(Exception):
        staging.stg_customers(raw).collect()


@pytest.mark.parametrize("text", ["2026", "2026-01-01", "2026-01-01 10:00:00 UTC", "2026-01-01 10:00", "2026-01-01 25:00:00"])
def test_unreadable_times_fail(spark, text):
    with pytest.raises(Exception):
        staging.stg_orders(spark.createDataFrame([(1, 1, text, "paid", "web")], ORDERS)).collect()


def test_revenue_stream_equals_the_batch_mart(spark, tmp_path):
    """Changed and repeated headers, missing ids, lines before their order, and a restart."""
    first = [(1, 5, "2026-07-01 10:00:00", "completed", "web"), (None, 6, "2026-07-01 11:00:00", "completed", "web")]
    later = [
        (1, 5, "2026-07-01 10:00:00", "returned", "web"), (2, 7, "2026-07-03 10:00:00", "shipped", "web"),
        (2, 7, "2026-07-03 10:00:00", "shipped", "web"), (None, 6, "2026-07-02 11:00:00", "completed", "web"),
    ]
    items = [[(1, 1, 1, 1, 10.0), (2, 2, 1, 2, 3.5), (3, None, 1, 1, 20.0)], [(4, 2, 1, 1, 1.0), (5, 9, 1, 1, 9.0)]]
    paths = [str(tmp_path / name) for name in ("orders", "items", "log", "progress")]
    for headers, lines in zip((first, later), items):
        spark.createDataFrame(headers, ORDERS).write.mode("append").parquet(paths[0])
        spark.createDataFrame(lines, ITEMS).write.mode("append").parquet(paths[1])
        streams = [spark.readStream.schema(s).parquet(p) for s, p in zip((ORDERS, ITEMS), paths)]
        start_daily_revenue(*streams, paths[2], paths[3]).awaitTermination()
    (Path(paths[2]) / "_batch=99").mkdir()
    fact = marts.fct_orders(
        staging.stg_orders(spark.createDataFrame(first + later, ORDERS)),
        staging.stg_order_items(spark.createDataFrame(sum(items, []), ITEMS)),
    )
    got = current_daily_revenue(spark, paths[2]).collect()
    assert got == marts.daily_revenue(fact).collect()
    assert [(r["order_date"], r["orders"], r["revenue"]) for r in got] == [
        (dt.date(2026, 7, 1), 2, Decimal("10.00")), (dt.date(2026, 7, 2), 1, Decimal("0.00")),
        (dt.date(2026, 7, 3), 2, Decimal("16.00")),
    ]


def test_reconciliation_from_csv_to_csv(spark, tmp_path):
    def write(name, text):
        (tmp_path / name).write_text(text)
        return str(tmp_path / name)

    orders = write("orders a.csv", "order_id,customer,order_total\nA1,Ann,10.00\n a2 ,Bo,20.00\nA3,Cy,5\nA4,\"\",7.50\n")
    lines = "payment_id,order_id,amount_paid,status\nP1,a1,10.00,PAID\nP1,A1,99.00,paid\nP2,A2,5.00,paid\nP3,A4,8.00,paid\nP4,X9,1.00,paid\n"
    out = str(tmp_path / "out")
    with_dates = orders, write("payments.csv", lines), out
    from shopmarts.plans.reconciliation import REPORT_SCHEMA

    extra = Path(orders).read_text().splitlines()
    Path(orders).write_text("\n".join([extra[0] + ",order_date,currency", *(x + ",2026-01-01,EUR" for x in extra[1:])]) + "\n")
    report = reconcile_csv_files(spark, *with_dates)
    assert len(report.columns) == len(REPORT_SCHEMA.split(", "))
    assert {(r["order_id"], r["customer"], r["balance"], r["reconciliation_status"]) for r in report.collect()} == {
        ("A1", "Ann", Decimal("0.00"), "matched"), ("A2", "Bo", Decimal("15.00"), "underpaid"),
        ("A3", "Cy", Decimal("5.00"), "unpaid"), ("A4", "", Decimal("-0.50"), "overpaid"),
    }

    def summary():
        (file,) = Path(out, "summary").glob("*.csv")
        return next(csv.DictReader(file.open()))

    before = summary()
    assert (before["orders"], before["orphan_payments"], before["duplicate_payment_rows_removed"]) == ("4", "1", "1")
    bad = write("bad.csv", lines + "P5,A3,much,paid\n")
    with pytest.raises(ValueError, match="rejected"):
        reconcile_csv_files(spark, orders, bad, out)
    assert summary() == before

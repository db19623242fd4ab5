"""Quality checks and reconciliation rules on small rows built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shopmarts.operators import quality
from shopmarts.operators import reconcile as rc


def _report(spark, checks, tables):
    return {r.name: r.failing_rows for r in quality.run_checks(checks, tables).collect()}


def test_each_check_kind_counts_failing_rows(spark):
    fct = spark.createDataFrame(
        [(1, 10, "completed", "2026-07-20 10:00:00"), (1, 10, "completed", "2026-07-20 10:00:00"),
         (2, None, "bogus", "2026-07-19 23:00:00"), (None, 11, None, None)],
        "order_id bigint, customer_id bigint, status string, order_ts string",
    ).withColumn("order_ts", F.col("order_ts").cast("timestamp_ntz"))
    dim = spark.createDataFrame([(10,)], "customer_id bigint")
    tables = {"fct": fct, "dim": dim}
    checks = [
        quality.Unique("fct", "order_id"),
        quality.NotNull("fct", "customer_id"),
        quality.AcceptedValues("fct", "status", ("completed", "shipped")),
        quality.Relationships("fct", "customer_id", "dim", "customer_id"),
        quality.RowCountMin("fct", 5),
        quality.Freshness("fct", "order_ts", 2, "2026-07-23 00:00:00"),
        quality.Freshness("fct", "order_ts", 2, "2026-07-22 00:00:00"),
        quality.RowRule("fct", "no_bogus", F.col("status") == "bogus"),
    ]
    report = quality.run_checks(checks, tables).collect()
    assert [r.position for r in report] == list(range(1, 9))
    assert [r.failing_rows for r in report] == [1, 1, 1, 1, 1, 1, 0, 1]
    verdict = quality.quality_verdict(quality.run_checks(checks, tables)).first()
    assert (verdict.n_passed, verdict.n_failed, verdict.passed) == (1, 7, False)


def test_failing_rows_add_up_to_the_report(spark):
    fct = spark.createDataFrame(
        [(1, 10, "completed"), (1, 10, "completed"), (2, None, "bogus"), (None, 11, None), (None, 11, "bogus")],
        "order_id bigint, customer_id bigint, status string",
    )
    tables = {"fct": fct, "dim": spark.createDataFrame([(10,)], "customer_id bigint")}
    checks = [
        quality.Unique("fct", "order_id"),
        quality.NotNull("fct", "customer_id"),
        quality.AcceptedValues("fct", "status", ("completed",)),
        quality.Relationships("fct", "customer_id", "dim", "customer_id"),
    ]
    unique, missing, status, parent = (c.name for c in checks)
    found = {tuple(r) for r in quality.failing_rows(checks, tables, {"fct": "order_id"}).collect()}
    assert found == {
        (unique, 1, "1", 1), (unique, None, None, 1), (missing, 2, None, 1),
        (status, 2, "bogus", 1), (status, None, "bogus", 1), (parent, None, "11", 2),
    }
    totals = {}
    for name, _, _, n in found:
        totals[name] = totals.get(name, 0) + n
    assert totals == _report(spark, checks, tables)


def test_unique_counts_null_keys_as_one_value(spark):
    df = spark.createDataFrame([(None,), (None,), (None,), (1,)], "k bigint")
    assert _report(spark, [quality.Unique("t", "k")], {"t": df}) == {"unique: t.k": 2}


def test_freshness_of_empty_table_passes(spark):
    df = spark.createDataFrame([], "order_ts timestamp_ntz")
    name = quality.Freshness("t", "order_ts", 2, "2026-07-23 00:00:00")
    assert list(_report(spark, [name], {"t": df}).values()) == [0]


def _exports(spark, orders, payments):
    o = spark.createDataFrame(orders, "order_id string, customer string, order_total string, "
                                      "order_date string, currency string")
    p = spark.createDataFrame(payments, "payment_id string, order_id string, amount_paid string, "
                                        "status string, export_line bigint")
    return o, p


def test_reconciliation_labels_and_first_in_file(spark):
    orders, payments = _exports(
        spark,
        [("ord-1 ", "A", "10.00", "d", "EUR"), ("\tORD-2", "B", "10", "d", "EUR"),
         ("ORD-3", "C", "10.5", "d", "EUR"), ("ORD-4", "D", "5", "d", "EUR"),
         ("ORD-4", "D", "5", "d", "EUR")],
        [
            ("PAY-1", "ORD-1", "10.00", " Paid ", 1),
            ("PAY-1", "ORD-1", "99.00", "paid", 5),
            ("PAY-2", "ord-2", "4", "PAID", 2),
            ("PAY-3", "ORD-3", "11", "paid", 3),
            ("PAY-4", "ORD-4", "5", "failed", 4),
            ("PAY-5", "ORD-9", "7", "paid", 6),
            ("PAY-5", "ORD-9", "7", "paid", 6),
            (None, "ORD-2", "1", "paid", 7),
            (None, "ORD-2", "1", "paid", 8),
        ],
    )
    out = rc.reconcile(orders, payments)
    report = {(r.order_id, i): r for i, r in enumerate(out["report"].collect())}
    status = [r.reconciliation_status for r in report.values()]
    assert status == ["matched", "underpaid", "overpaid", "unpaid", "unpaid"]
    paid = {r.order_id: r.paid_total for r in out["paid_by_order"].collect()}
    assert paid == {"ORD-1": Decimal("10.00"), "ORD-2": Decimal("5.00"),
                    "ORD-3": Decimal("11.00"), "ORD-9": Decimal("7.00")}
    assert out["duplicates"].first()[0] == 3
    orphans = out["orphans"].collect()
    assert [r.payment_id for r in orphans] == ["PAY-5"]
    summary = out["summary"].first()
    assert (summary.orders, summary.matched, summary.exceptions, summary.orphan_payments) == (5, 1, 4, 1)
    assert summary.open_balance == Decimal("14.50")


def test_validation_rejects_missing_columns_and_bad_amounts(spark):
    orders, payments = _exports(spark, [("ORD-1", "A", "1e3", "d", "EUR")], [("P", "ORD-1", "x", "paid", 1)])
    rows = {r.export: r for r in rc.recon_validate(orders.drop("customer"), payments).collect()}
    assert rows["orders"].missing_columns == ["customer"] and rows["orders"].invalid_amounts == 1
    assert rows["payments"].invalid_amounts == 1 and not rows["payments"].accepted

"""Stored summaries, versions of customers, unreadable dates and token totals on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from shopmarts.operators import summaries
from shopmarts.plans.customer_history import apply_customer_delivery, customers_on
from shopmarts.plans.document_totals import publish_token_totals, restate_token_totals
from shopmarts.plans.quarantine import stage_readable_rows
from shopmarts.sources.feeds import RAW_SCHEMAS
from shopmarts.sources.warehouse import Warehouse

DAY = dt.date(2026, 3, 1)


@pytest.fixture
def warehouse(spark, scratch_dir):
    return Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix=f"{os.path.basename(scratch_dir).replace('-', '_')}_")


def after(days):
    return DAY + dt.timedelta(days)


def test_active_and_returning_buyers(spark):
    rows = [(DAY, 1, True), (DAY, 1, True), (DAY, 2, False), (after(27), 2, True), (after(28), 1, True)]
    rows += [(after(28), 3, None), (after(90), None, True), (None, 4, True)]
    orders = spark.createDataFrame(rows, "order_date date, customer_id bigint, is_valid_sale boolean")
    found = summaries.active_buyers(summaries.daily_buyers(orders)).collect()
    assert [tuple(r) for r in sorted(found)] == [(DAY, 1, 0), (after(27), 2, 0), (after(28), 2, 1), (after(90), 0, 0)]


def test_drift_flags_a_shift_and_passes_the_same_spread(spark):
    rng, rows = random.Random(1), []
    for month, factor in ((1, 1), (2, 1), (4, 2), (5, 2)):
        rows += [(dt.date(2026, month, 1 + i % 28), True, factor * rng.lognormvariate(3, 1)) for i in range(3000)]
    rows += [(None, True, 5.0), (DAY, False, 5.0), (dt.date(2026, 6, 1), True, 1.0)]
    orders = spark.createDataFrame(rows, "order_date date, is_valid_sale boolean, net_revenue double")
    found = summaries.order_value_drift(summaries.monthly_order_values(orders)).orderBy("month").collect()
    assert [(r.month.month, r.orders, r.passed) for r in found] == [(2, 3000, True), (4, 3000, False), (5, 3000, True), (6, 1, False)]
    assert 0.2 < found[1].drift < 0.35 and found[3].drift > 0.9


def test_customer_versions(spark, warehouse):
    def delivery(*rows):
        ddl = "customer_id bigint, first_name string, last_name string, email string, country string, segment string, signup_date date"
        return spark.createDataFrame([(i, "A", None, None, country, None, DAY) for i, country in rows], ddl)

    days = {DAY: [(1, "us"), (2, "de"), (3, None)], after(1): [(1, "fr"), (3, None), (4, "us")], after(5): [(1, "us"), (2, "de")]}
    for date, rows in days.items():
        apply_customer_delivery(warehouse, delivery((9, "xx")), date)  # corrected right after
        for _ in range(2):
            apply_customer_delivery(warehouse, delivery(*rows), date)
    history = warehouse.table("marts", "customer_history")
    got = {(r.customer_id, r.country, (r.valid_from - DAY).days, r.valid_to and (r.valid_to - DAY).days) for r in history.collect()}
    assert got == {(1, "us", 0, 1), (1, "fr", 1, 5), (1, "us", 5, None), (2, "de", 0, 1), (2, "de", 5, None), (3, None, 0, 5), (4, "us", 1, 5)}
    assert {(r.customer_id, r.country) for r in customers_on(history, after(3)).collect()} == set(days[after(1)])


def test_unreadable_dates_are_set_aside(spark, warehouse):
    rows = {
        "raw_customers": [(1, *"ABCDE", d) for d in ("2026-02-28", "2026-02-30", "2026-2-1", None, "")],
        "raw_orders": [(i, 1, t, "completed", "web") for i, t in enumerate(["2026-01-01T10:00:00", "2026-01-01", "2026-01-01 25:00:00"])],
        "raw_events": [(5, 1, "s", "soon", "view", 1)] * 2 + [(6, 1, "s", "2026-01-01 10:00:00.123456", "view", 1)],
    }
    feeds = {name: spark.createDataFrame(r, RAW_SCHEMAS[name]) for name, r in rows.items()}
    found = {tuple(r) for r in stage_readable_rows(feeds, warehouse).collect()}
    assert found == {
        ("raw_customers", 1, "2026-02-30", 1), ("raw_customers", 1, "2026-2-1", 1), ("raw_customers", 1, "", 1),
        ("raw_orders", 1, "2026-01-01", 1), ("raw_orders", 2, "2026-01-01 25:00:00", 1), ("raw_events", 5, "soon", 2),
    }
    assert [warehouse.table("stg", t).count() for t in ("stg_customers", "stg_orders", "stg_events")] == [1, 1, 1]


def test_token_totals_after_changes(spark, warehouse):
    docs = [(1, "a b c", "en", "x"), (2, None, "en", "x"), (3, "a b", None, None), (4, "a", "de", "x")]
    publish_token_totals(warehouse, spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string"))
    changes = [
        (1, 1, "revised", "a", "en", "x"), (5, 1, "revised", "a b c d e", "de", "x"), (5, 1, "revised", "a b c d e", "de", "x"),
        (2, 3, "deleted", None, None, None), (3, 4, "deleted", None, None, None), (4, 4, "new", "a b", "de", "x"),
        (6, 9, "deleted", None, None, None), (7, 10, "new", "\x1c ", "fr", "x"),
    ]
    delivery = spark.createDataFrame(changes, "change_id bigint, doc_id bigint, change string, text string, lang string, source string")
    now = {("x", "en"): (1, 0), ("x", "de"): (2, 7), ("x", "fr"): (1, 1), (None, None): (0, 0)}
    before = {("x", "en"): (2, 3), ("x", "de"): (1, 1), (None, None): (1, 2)}
    got = {r[:2]: r[2:] for r in map(tuple, restate_token_totals(warehouse, delivery).collect())}
    assert got == {g: (*before.get(g, (0, 0)), *now[g]) for g in now}
    again = {r[:2]: r[2:] for r in map(tuple, restate_token_totals(warehouse, delivery).collect())}
    assert again == {g: (*n, *n) for g, n in now.items() if n[0]}

"""Tables by date, and late deliveries against a full rebuild."""

from __future__ import annotations

import datetime
import os
import threading

import pytest
from pyspark.sql import functions as F
from shop_tables import data_folder

from shopmarts.operators.compare import same_rows
from shopmarts.operators.star import build_star
from shopmarts.plans.late_delivery import apply_late_delivery, publish_by_date, publish_marts
from shopmarts.sources.feeds import RAW_SCHEMAS, load_feeds
from shopmarts.sources.warehouse import Warehouse

MARTS = ("fct_orders", "customer_lifetime_value", "daily_revenue")


@pytest.fixture
def warehouse(spark, scratch_dir, request):
    return Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix=f"late{abs(hash(request.node.name)) % 10**6}_")


def feeds_of(spark, orders, items):
    rows = {
        "raw_customers": [(i, "A", "B", f"{i}@x.io", "us", "smb", "2025-01-02") for i in (1, 2, 3)],
        "raw_orders": orders,
        "raw_order_items": items,
    }
    return {name: spark.createDataFrame(r, RAW_SCHEMAS[name]) for name, r in rows.items()}


def check(warehouse, feeds):
    star = build_star(feeds)
    for name in MARTS:
        assert same_rows(warehouse.table("marts", name).select(*star[name].columns), star[name]), name


# Made-up orders of three customers.
EARLY = [
    (10, 1, "2026-07-01 10:00:00", "completed", "web"),
    (10, 1, "2026-07-01 10:00:00", "completed", "web"),
    (11, 2, "2026-07-02 10:00:00", "completed", "web"),
    (12, 2, None, "shipped", "web"),
    (13, 9, "2026-07-03 10:00:00", "completed", "web"),
    (14, 3, "2026-07-04 10:00:00", "completed", "web"),
]
EARLY_ITEMS = [(1, 10, 5, 2, 3.5), (2, 11, 5, 1, 10.0), (3, 12, 5, 1, 1.0), (4, 14, 5, 1, 7.0), (5, 20, 5, 1, 8.0)]


def test_late_orders_equal_a_rebuild(spark, warehouse):
    publish_marts(feeds_of(spark, EARLY, EARLY_ITEMS), warehouse)
    untouched = set(warehouse.table("marts", "fct_orders").where("order_date = '2026-07-03'").inputFiles())
    # One order moves to another date, one is new, one comes back cancelled, one only gets other lines.
    late = [
        (14, 3, "2026-07-05 10:00:00", "completed", "web"),
        (21, 1, "2026-07-02 12:00:00", "completed", "app"),
        (21, 1, "2026-07-02 12:00:00", "completed", "app"),
        (11, 2, "2026-07-02 10:00:00", "cancelled", "web"),
        (22, 2, None, "completed", None),
    ]
    late_items = [(6, 21, 5, 3, 2.0), (7, 10, 5, 1, 99.0), (8, None, 5, 1, 1.0)]
    replaced = {r[0] for r in late}
    whole = feeds_of(
        spark,
        [r for r in EARLY if r[0] not in replaced] + late,
        [r for r in EARLY_ITEMS if r[1] not in (10, 20)] + late_items,
    )
    delivery = feeds_of(spark, late, late_items)
    out = apply_late_delivery(warehouse, delivery["raw_orders"], delivery["raw_order_items"]).collect()
    check(warehouse, whole)
    got = {str(r.order_date): (r.orders_before, r.orders_after, float(r.revenue_before), float(r.revenue_after)) for r in out}
    assert got == {
        "2026-07-05": (0, 1, 0.0, 7.0),
        "2026-07-02": (1, 2, 10.0, 12.0),
        "None": (1, 2, 1.0, 1.0),
    }
    again = apply_late_delivery(warehouse, delivery["raw_orders"], delivery["raw_order_items"]).collect()
    assert all((r.orders_before, r.revenue_before) == (r.orders_after, r.revenue_after) for r in again)
    check(warehouse, whole)
    assert set(warehouse.table("marts", "fct_orders").where("order_date = '2026-07-03'").inputFiles()) == untouched
    assert warehouse.table("marts", "fct_orders").where("order_date = '2026-07-04'").count() == 0


def test_empty_delivery_changes_nothing(spark, warehouse):
    feeds = feeds_of(spark, EARLY, EARLY_ITEMS)
    publish_marts(feeds, warehouse)
    none = feeds_of(spark, [], [])
    assert apply_late_delivery(warehouse, none["raw_orders"], none["raw_order_items"]).count() == 0
    check(warehouse, feeds)


def test_tables_by_date_hold_all_rows_and_prune(spark, warehouse):
    feeds = load_feeds(spark, data_folder("odd"))
    publish_by_date(feeds, warehouse)
    counts = publish_by_date(feeds, warehouse)
    star = build_star(feeds)
    for layer, name, by in (("marts", "fct_orders", "order_date"), ("stg", "stg_events", "event_date")):
        table = warehouse.table(layer, name)
        assert same_rows(table.select(*star[name].columns), star[name])
        own = {r.data_date: r.row_count for r in counts.where(F.col("table_name") == f"{layer}.{name}").collect()}
        assert own == {r[0]: r[1] for r in table.groupBy(by).count().collect()}
        date = min(d for d in own if d)
        for chosen in (table.where(F.col(by) == date), table.where(F.col(by).isNull())):
            assert chosen.count() == own.get(date if chosen.first() and chosen.first()[by] else None, 0)
            folders = {os.path.basename(os.path.dirname(f)) for f in chosen.inputFiles()}
            assert len(folders) <= 1


def test_dates_disappear_and_layout_changes(spark, warehouse):
    day = datetime.date(2026, 7, 1)
    df = spark.createDataFrame([(day, 1), (None, 2), (day + datetime.timedelta(1), 3)], "d date, v int")
    assert warehouse.materialize(df, "marts", "t") == 3
    with pytest.raises(ValueError, match="divided"):
        warehouse.materialize_by_date(df, "marts", "t", "d", only=[day])
    warehouse.materialize_by_date(df, "marts", "t", "d")
    warehouse.materialize_by_date(df.where("v = 2"), "marts", "t", "d", only=[day, None])
    assert sorted(r.v for r in warehouse.table("marts", "t").collect()) == [2, 3]
    warehouse.materialize_by_date(df.where("v = 1"), "marts", "t", "d")
    assert [r.v for r in warehouse.table("marts", "t").collect()] == [1]
    warehouse.materialize_by_date(df.where("v = 9"), "marts", "t", "d")
    assert warehouse.table("marts", "t").count() == 0
    assert warehouse.materialize(df, "marts", "t") == 3 and same_rows(warehouse.table("marts", "t"), df)


def test_replaced_versions_are_removed_once_old_enough(spark, warehouse):
    for n in (3, 4, 5):
        warehouse.materialize(spark.range(n), "marts", "t")
    assert warehouse.remove_replaced(unused_for=60) == []
    removed = warehouse.remove_replaced(unused_for=0)
    assert len(removed) == 2 and not any(os.path.exists(p) for p in removed)
    assert warehouse.table("marts", "t").count() == 5 and warehouse.remove_replaced(unused_for=0) == []


def test_first_publications_at_the_same_time(spark, warehouse):
    other = Warehouse(spark, warehouse.root, warehouse.prefix)
    failed = []

    def publish(to):
        try:
            to.materialize(spark.range(7), "marts", "race")
        except Exception as error:
            failed.append(error)

    jobs = [threading.Thread(target=publish, args=(w,)) for w in (warehouse, other) * 3]
    for job in jobs:
        job.start()
    for job in jobs:
        job.join()
    assert not failed and warehouse.table("marts", "race").count() == 7

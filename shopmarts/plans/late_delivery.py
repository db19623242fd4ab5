"""Publish the large tables by date, and bring the marts up to date with late orders.

A late delivery touches few dates and customers. Only those are computed anew:
the order fact replaces the partitions of the dates concerned, and the marts
above it recompute the rows of those dates and customers and keep all others
as they are stored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.money import MONEY
from shopmarts.operators import marts, staging
from shopmarts.operators.star import build_star
from shopmarts.sources.warehouse import Warehouse

DATE_COUNTS = ["table_name", "data_date", "row_count"]


def publish_by_date(feeds: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Publish ``marts.fct_orders`` by order date and ``stg.stg_events`` by event date; rows per table and date."""
    star = build_star(feeds)
    events = star["stg_events"].withColumn("event_date", F.col("event_ts").cast("date"))
    orders = warehouse.materialize_by_date(star["fct_orders"], "marts", "fct_orders", "order_date")
    clicks = warehouse.materialize_by_date(events, "stg", "stg_events", "event_date")
    named = [
        counts.withColumn("table_name", F.lit(name)).select(*DATE_COUNTS)
        for counts, name in ((orders, "marts.fct_orders"), (clicks, "stg.stg_events"))
    ]
    return named[0].unionByName(named[1])


def publish_marts(feeds: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Publish the customer dimension, the order fact by date, and both marts above them."""
    star = build_star(feeds)
    warehouse.materialize(star["dim_customers"], "marts", "dim_customers")
    warehouse.materialize_by_date(star["fct_orders"], "marts", "fct_orders", "order_date")
    customers, facts = warehouse.table("marts", "dim_customers"), warehouse.table("marts", "fct_orders")
    warehouse.materialize(marts.customer_lifetime_value(customers, facts), "marts", "customer_lifetime_value")
    warehouse.materialize(marts.daily_revenue(facts), "marts", "daily_revenue")


def _restated_orders(facts: DataFrame, headers: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows of all orders that the delivery names, and the rows that take their place.

    What the delivery doesn't have of an order, its header or its lines, comes from the stored row.
    """
    named = headers.select("order_id").unionByName(totals.select("order_id")).distinct()
    stored = facts.join(named, "order_id", "left_semi").checkpoint()
    kept_headers = stored.select(*headers.columns).join(headers.select("order_id"), "order_id", "left_anti")
    kept_totals = stored.groupBy("order_id").agg(*[F.max(c).alias(c) for c in totals.columns if c != "order_id"])
    kept_totals = kept_totals.join(totals.select("order_id"), "order_id", "left_anti")
    restated = marts.order_facts(headers.unionByName(kept_headers), totals.unionByName(kept_totals))
    return stored, restated.checkpoint()


def _on(dates: list) -> F.Column:
    """Whether ``order_date`` is one of ``dates``, of which NULL can be one."""
    known = F.col("order_date").isin([d for d in dates if d is not None])
    known = F.coalesce(known, F.lit(False))
    return known | F.col("order_date").isNull() if None in dates else known


def apply_late_delivery(warehouse: Warehouse, raw_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Bring the published marts up to date with late orders and lines; the restated dates.

    The delivery may hold new orders, orders sent before, whose header or lines
    it then replaces, and lines of stored orders. It must hold all lines of an order that it
    has any line of. Applying it again leaves all tables with the same rows; a job that stopped
    half way is simply run again. Orders of other dates stay in the files they are in.

    Returns one row per order date in the delivery with the valid orders and the revenue of
    that date before and after. Tables must have been published by :func:`publish_marts`.
    """
    headers = staging.stg_orders(raw_orders).select(*marts.ORDER_COLUMNS)
    totals = marts.order_line_rollup(staging.stg_order_items(raw_order_items).where("order_id IS NOT NULL"))
    facts, daily = warehouse.table("marts", "fct_orders"), warehouse.table("marts", "daily_revenue")
    before = daily.select("order_date", "orders", "revenue").checkpoint()
    stored, restated = _restated_orders(facts, headers, totals)

    # There are at most as many dates as the shop has been open for.
    touched = stored.select("order_date", "customer_id").unionByName(restated.select("order_date", "customer_id"))
    dates = [r["order_date"] for r in touched.select("order_date").distinct().collect()]
    untouched = facts.where(_on(dates)).join(restated.select("order_id"), "order_id", "left_anti")
    warehouse.materialize_by_date(untouched.unionByName(restated), "marts", "fct_orders", "order_date", only=dates)

    facts = warehouse.table("marts", "fct_orders")
    days = daily.where(~_on(dates)).unionByName(marts.daily_revenue(facts.where(_on(dates))))
    warehouse.materialize(days.orderBy(F.asc_nulls_last("order_date")), "marts", "daily_revenue")

    buyers = touched.select("customer_id").distinct()
    customers, values = warehouse.table("marts", "dim_customers"), warehouse.table("marts", "customer_lifetime_value")
    anew = marts.customer_lifetime_value(
        customers.join(buyers, "customer_id", "left_semi"), facts.join(buyers, "customer_id", "left_semi")
    )
    others = values.join(buyers, "customer_id", "left_anti")
    warehouse.materialize(others.unionByName(anew), "marts", "customer_lifetime_value")
    return _restated_dates(headers, before, warehouse.table("marts", "daily_revenue"))


def _restated_dates(headers: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and revenue before and after, side by side, for the dates of ``headers``."""
    none, zero = F.lit(0).cast("bigint"), F.lit(0).cast(MONEY)

    def part(df: DataFrame, late: bool, was: tuple, now: tuple) -> DataFrame:
        values = [*was, *now]
        names = ["orders_before", "revenue_before", "orders_after", "revenue_after"]
        return df.select("order_date", F.lit(late).alias("late"), *[v.alias(n) for v, n in zip(values, names)])

    stored = (F.col("orders"), F.col("revenue"))
    rows = (
        part(headers, True, (none, zero), (none, zero))
        .unionByName(part(before, False, stored, (none, zero)))
        .unionByName(part(after, False, (none, zero), stored))
    )
    # Stacked rather than joined, so that orders without a date meet too.
    return (
        rows.groupBy("order_date")
        .agg(
            F.max("late").alias("late"),
            F.sum("orders_before").alias("orders_before"),
            F.sum("orders_after").alias("orders_after"),
            F.sum("revenue_before").cast(MONEY).alias("revenue_before"),
            F.sum("revenue_after").cast(MONEY).alias("revenue_after"),
        )
        .where("late")
        .drop("late")
    )

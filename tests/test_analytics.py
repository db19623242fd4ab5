"""Estimated figures checked against exact counts over the test tables."""

from __future__ import annotations

import pytest
from shop_tables import data_folder
from pyspark.sql import functions as F

from shopmarts.operators import analytics
from shopmarts.operators.star import build_star
from shopmarts.sources.feeds import load_feeds


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_buyer_estimate_within_error_budget(spark, folder):
    fct = build_star(load_feeds(spark, data_folder(folder)))["fct_orders"]
    valid = F.col("is_valid_sale")
    exact = fct.groupBy(F.col("order_date").alias("day")).agg(
        F.count_if(valid).alias("exact_orders"),
        F.count_distinct(F.when(valid, F.col("customer_id"))).alias("exact_buyers"),
    )
    estimate = analytics.approx_daily_buyers(fct)
    rows = estimate.join(exact, estimate.order_date.eqNullSafe(exact.day), "full").collect()
    assert len(rows) == exact.count() == estimate.count()
    errors = []
    for r in rows:
        assert r.orders == r.exact_orders
        if r.exact_buyers == 0:
            assert r.buyers_estimate == 0
        errors.append(abs(r.buyers_estimate - r.exact_buyers) / max(r.exact_buyers, 1))
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_daily_buyer_estimate_ignores_partitioning(spark):
    # Made-up orders: one hot buyer on one day, and a day with only invalid sales.
    rows = [(i, 1 if i % 3 else i, "2026-07-01", True) for i in range(3000)]
    rows += [(i, i, "2026-07-02", False) for i in range(3000, 3100)]
    rows += [(3100, None, None, True), (3101, 7, None, True)]
    fct = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date string, is_valid_sale boolean")
    fct = fct.withColumn("order_date", F.col("order_date").cast("date"))
    one = sorted((str(r.order_date), r.orders, r.buyers_estimate) for r in analytics.approx_daily_buyers(fct).collect())
    many = sorted(
        (str(r.order_date), r.orders, r.buyers_estimate)
        for r in analytics.approx_daily_buyers(fct.repartition(7, "order_id")).collect()
    )
    assert one == many
    by_day = {str(r.order_date): (r.orders, r.buyers_estimate) for r in analytics.approx_daily_buyers(fct).collect()}
    assert by_day["2026-07-02"] == (0, 0)
    assert by_day["None"] == (2, 1)
    orders, buyers = by_day["2026-07-01"]
    assert orders == 3000 and abs(buyers - 1001) <= 0.05 * 1001


def test_pairs_are_dealt_to_as_many_tasks_as_they_need(spark):
    # 40 baskets of 12 products each, all invented: 66 pairs a basket, and one order that is no sale.
    lines = spark.range(41 * 12).selectExpr("id div 12 AS order_id", "id % 12 + id div 240 AS product_id")
    orders = spark.range(41).selectExpr("id AS order_id", "id < 40 AS is_valid_sale")
    found = analytics.products_bought_together(lines.unionByName(lines), orders, at_once=100)
    stages = found._jdf.queryExecution().executedPlan().toString()
    assert f"{40 * 66 // 100 + 1}), REPARTITION_BY_NUM" in stages
    rows = {(r["product_a"], r["product_b"]): (r["baskets_together"], r["lift"]) for r in found.collect()}
    assert len(rows) == 66 + 11
    assert rows[0, 1] == (20, 40 * 20 / (20 * 40))
    assert rows[1, 2] == (40, 1.0)

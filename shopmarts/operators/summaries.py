"""Small mergeable summaries per day or month that stand for the rows behind them.

A summary of fixed size holds enough of a day's buyers, or of a month's order
values, to answer questions over any range of dates without reading orders
again. Answers are estimates with a known error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buyers of up to 2**13 are counted exactly, more with a standard error of about 1.1 %.
BUYERS_LOG2 = 13
# Error of a share among order values: about 0.3 %.
VALUES_K = 1000
POINTS = 500


def daily_buyers(stg_orders: DataFrame) -> DataFrame:
    """``order_date`` and ``buyers``: a sketch of the customers with a valid sale that day."""
    buyer = F.when(F.col("is_valid_sale"), F.col("customer_id"))
    dated = stg_orders.where("order_date IS NOT NULL")
    return dated.groupBy("order_date").agg(F.theta_sketch_agg(buyer, F.lit(BUYERS_LOG2)).alias("buyers"))


def active_buyers(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Per date the buyers of the ``days`` up to it, and how many of them also bought in the ``days`` before.

    ``summaries`` is what :func:`daily_buyers` returns, one row per date; days without a row count as days.
    """
    by_day = Window.orderBy(F.unix_date("order_date"))

    def buyers(first: int, last: int):
        return F.theta_union_agg("buyers", F.lit(BUYERS_LOG2)).over(by_day.rangeBetween(first, last))

    found = summaries.select("order_date", buyers(1 - days, 0).alias("now"), buyers(1 - 2 * days, -days).alias("before"))
    returning = F.theta_sketch_estimate(F.theta_intersection("now", "before"))
    return found.select(
        "order_date",
        F.theta_sketch_estimate("now").cast("bigint").alias("active_buyers"),
        F.coalesce(returning, F.lit(0)).cast("bigint").alias("returning_buyers"),
    )


def monthly_order_values(fct_orders: DataFrame) -> DataFrame:
    """``month``, ``orders`` and ``spread``: a sketch of the net revenue of the month's valid sales."""
    valid = fct_orders.where("is_valid_sale AND order_date IS NOT NULL AND net_revenue IS NOT NULL")
    return valid.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.kll_sketch_agg_double(F.col("net_revenue").cast("double"), F.lit(VALUES_K)).alias("spread"),
    )


def order_value_drift(summaries: DataFrame, limit: float = 0.1) -> DataFrame:
    """Quality check: how far each month's order values are spread differently from the month before.

    ``summaries`` is what :func:`monthly_order_values` returns. ``drift`` is the
    largest difference between the shares of both months' values at or below any amount, between 0 and 1; a month
    with a drift over ``limit`` fails. The first month has nothing to be compared with and no row.
    """
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    by_month = Window.orderBy("month")
    values = summaries.select("month", "orders", F.kll_sketch_get_quantile_double("spread", ranks).alias("now"))
    pairs = values.withColumn("before", F.lag("now").over(by_month)).where("before IS NOT NULL")

    def side(name: str, sign: int) -> DataFrame:
        return pairs.select("month", "orders", F.explode(name).alias("amount"), F.lit(sign).alias("sign"))

    up_to = Window.partitionBy("month").orderBy("amount").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    apart = side("now", 1).unionByName(side("before", -1)).withColumn("apart", F.abs(F.sum("sign").over(up_to)) / POINTS)
    return apart.groupBy("month", "orders").agg(F.max("apart").alias("drift")).withColumn("passed", F.col("drift") <= limit)

"""Star schema marts: dimensions, the order fact and two aggregate marts.

Aggregation happens before each join (lines are rolled up per order before
they meet the order headers; facts per customer before they meet the
dimension), so the joins see one row per key on the aggregated side and the
aggregate's hash partitioning is reused by the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.money import MONEY, average_to_cents

CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "country",
    "segment",
    "signup_date",
)
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price", "cost", "unit_margin")
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_ts",
    "order_date",
    "status",
    "channel",
    "is_valid_sale",
)


def _zero_money():
    return F.lit(0).cast(MONEY)


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """The customer dimension: the staged customers, one row per id."""
    return stg_customers.select(*CUSTOMER_COLUMNS)


def dim_products(stg_products: DataFrame) -> DataFrame:
    """The product dimension: the staged catalog with its margin."""
    return stg_products.select(*PRODUCT_COLUMNS)


def order_line_rollup(stg_order_items: DataFrame) -> DataFrame:
    """Line count, units and gross revenue per order id."""
    return stg_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").alias("units"),
        F.sum("line_revenue").alias("gross_revenue"),
    )


def fct_orders(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """One row per staged order with its line totals.

    An order without lines gets zeros; lines of unknown orders are ignored.
    Net revenue is the gross revenue of a valid sale and 0.00 otherwise,
    also when the flag is NULL.
    """
    return order_facts(stg_orders, order_line_rollup(stg_order_items))


def order_facts(headers: DataFrame, rollup: DataFrame) -> DataFrame:
    """The order fact from order headers and the line totals of :func:`order_line_rollup`."""
    joined = headers.join(rollup, "order_id", "left")
    gross = F.coalesce(F.col("gross_revenue").cast(MONEY), _zero_money())
    return joined.select(
        *ORDER_COLUMNS,
        F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        gross.alias("gross_revenue"),
        F.when(F.col("is_valid_sale"), gross).otherwise(_zero_money()).alias("net_revenue"),
    )


def customer_lifetime_value(dim_customers: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Per known customer: valid orders, revenue, average order value, first and last dates.

    A customer without a valid order has 0 orders and 0.00 revenue but a NULL
    average and NULL dates. Orders of unknown customers are left out.
    """
    valid = F.col("is_valid_sale")
    per_customer = fct_orders.groupBy("customer_id").agg(
        F.count_if(valid).alias("valid_orders"),
        F.sum("net_revenue").alias("lifetime_revenue"),
        F.min(F.when(valid, F.col("order_date"))).alias("first_order_date"),
        F.max(F.when(valid, F.col("order_date"))).alias("last_order_date"),
    )
    joined = dim_customers.select("customer_id", "email", "country", "segment").join(
        per_customer, "customer_id", "left"
    )
    revenue = F.coalesce(F.col("lifetime_revenue").cast(MONEY), _zero_money())
    orders = F.coalesce(F.col("valid_orders"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id",
        "email",
        "country",
        "segment",
        orders.alias("valid_orders"),
        revenue.alias("lifetime_revenue"),
        average_to_cents(revenue, orders).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
    )


def daily_revenue(fct_orders: DataFrame, copies: str | None = None) -> DataFrame:
    """Per order date: valid orders, distinct valid buyers, revenue, average order value.

    Dates are not gap-filled; the NULL date is one row, sorted last.
    ``copies`` names a column that tells how many equal orders a row stands
    for. ``count_distinct(when(...))`` keeps the filtered distinct count to one
    extra aggregation level instead of an ``Expand``.
    """
    valid = F.col("is_valid_sale")
    weight = F.col(copies) if copies else F.lit(1)
    revenue = F.col("net_revenue") * weight if copies else F.col("net_revenue")
    per_day = fct_orders.groupBy("order_date").agg(
        F.sum(F.when(valid, weight).otherwise(0)).alias("orders"),
        F.count_distinct(F.when(valid, F.col("customer_id"))).alias("buyers"),
        F.sum(revenue).cast(MONEY).alias("revenue"),
    )
    return per_day.select(
        "order_date",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("buyers").cast("bigint").alias("buyers"),
        "revenue",
        average_to_cents("revenue", "orders").alias("avg_order_value"),
    ).orderBy(F.asc_nulls_last("order_date"))

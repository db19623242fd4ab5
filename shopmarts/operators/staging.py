"""Staging models: clean, type and deduplicate the raw shop feeds.

Each model is one ``select`` over its raw feed, so every derived column is
computed from the raw values (line revenue from the raw quantity and price,
rounded once) and the whole model fuses into the scan's code-generated stage.
Casts are strict (ANSI): a value that cannot be read fails the job rather than
turning into NULL. Only ``stg_customers`` drops rows: it keeps one per id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions.clock import strict_date, strict_timestamp
from shopmarts.functions.money import to_cents
from shopmarts.functions.text import trim_spaces

# Order statuses that count as a sale.
VALID_SALE_STATUSES = ("completed", "shipped")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key under ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a hot key sends at most one row per input partition across
    the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """One cleaned row per customer id.

    Names are trimmed; email and segment are trimmed and lower-cased; country
    is trimmed and upper-cased. Among rows sharing an id the smallest cleaned
    email wins (NULL last), then the other cleaned columns break ties.
    """
    cleaned = raw_customers.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        F.lower(trim_spaces("email")).alias("email"),
        F.upper(trim_spaces("country")).alias("country"),
        F.lower(trim_spaces("segment")).alias("segment"),
        strict_date("signup_date").alias("signup_date"),
    )
    tie_break = ("email", "first_name", "last_name", "country", "segment", "signup_date")
    return first_per_key(cleaned, ["customer_id"], [F.asc_nulls_last(c) for c in tie_break])


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Trimmed names and categories, money in cents and the unit margin."""
    return raw_products.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        trim_spaces("product_name").alias("product_name"),
        trim_spaces("category").alias("category"),
        to_cents("price").alias("price"),
        to_cents("cost").alias("cost"),
        to_cents(F.col("price") - F.col("cost")).alias("unit_margin"),
    )


def stg_orders(
    raw_orders: DataFrame, valid_statuses: Sequence[str] = VALID_SALE_STATUSES
) -> DataFrame:
    """Typed order headers with a normalised status and the valid-sale flag.

    The flag is an allow-list: an unknown status gives false, a NULL one NULL.
    Channel is trimmed but keeps its case.
    """
    order_ts = strict_timestamp("order_ts")
    status = F.lower(trim_spaces("status"))
    return raw_orders.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        order_ts.alias("order_ts"),
        order_ts.cast("date").alias("order_date"),
        status.alias("status"),
        status.isin(*valid_statuses).alias("is_valid_sale"),
        trim_spaces("channel").alias("channel"),
    )


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Typed order lines; line revenue is raw quantity times raw price, rounded once."""
    return raw_order_items.select(
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("quantity").cast("int").alias("quantity"),
        to_cents("unit_price").alias("unit_price"),
        to_cents(F.col("quantity") * F.col("unit_price"), 12).alias("line_revenue"),
    )


def stg_events(raw_events: DataFrame) -> DataFrame:
    """Typed clickstream with normalised event types; repeated deliveries stay."""
    return raw_events.select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("session_id").cast("string").alias("session_id"),
        strict_timestamp("event_ts").alias("event_ts"),
        F.lower(trim_spaces("event_type")).alias("event_type"),
        F.col("product_id").cast("bigint").alias("product_id"),
    )


STAGING_MODELS = {
    "stg_customers": ("raw_customers", stg_customers),
    "stg_products": ("raw_products", stg_products),
    "stg_orders": ("raw_orders", stg_orders),
    "stg_order_items": ("raw_order_items", stg_order_items),
    "stg_events": ("raw_events", stg_events),
}

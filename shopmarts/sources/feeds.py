"""The shop's raw feeds and finance exports: names, schemas and Parquet readers.

A feed folder holds one ``<name>.parquet`` file or directory per feed. The
schemas are the raw ones: ids and quantities as integers, prices as doubles
and every date and time as text, exactly as the source systems deliver them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The five shop feeds, in landing order.
FEED_NAMES = ("raw_customers", "raw_products", "raw_orders", "raw_order_items", "raw_events")

RAW_SCHEMAS = {
    "raw_customers": (
        "customer_id bigint, first_name string, last_name string, email string, "
        "country string, segment string, signup_date string"
    ),
    "raw_products": (
        "product_id bigint, product_name string, category string, price double, cost double"
    ),
    "raw_orders": (
        "order_id bigint, customer_id bigint, order_ts string, status string, channel string"
    ),
    "raw_order_items": (
        "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, "
        "unit_price double"
    ),
    "raw_events": (
        "event_id bigint, customer_id bigint, session_id string, event_ts string, "
        "event_type string, product_id bigint"
    ),
}

EXPORT_SCHEMAS = {
    "order_export": (
        "order_id string, customer string, order_total string, order_date string, "
        "currency string"
    ),
    "payment_export": (
        "payment_id string, order_id string, amount_paid string, status string, "
        "export_line bigint"
    ),
}


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed or export with its own Parquet schema."""
    return spark.read.parquet(feed_path(folder, name))


def load_feeds(
    spark: SparkSession, folder: str, names: tuple[str, ...] = FEED_NAMES
) -> dict[str, DataFrame]:
    """Read several feeds from one folder, keyed by feed name."""
    return {name: read_parquet_feed(spark, folder, name) for name in names}

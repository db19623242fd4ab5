"""Stage the feeds although some dates and times cannot be read."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.clock import is_date, is_timestamp
from shopmarts.operators.star import build_model
from shopmarts.sources.warehouse import Warehouse

# Feed, its staging table, its key, and the column that must be readable.
DATED_FEEDS = (
    ("raw_customers", "stg_customers", "customer_id", "signup_date", is_date),
    ("raw_orders", "stg_orders", "order_id", "order_ts", is_timestamp),
    ("raw_events", "stg_events", "event_id", "event_ts", is_timestamp),
)


def stage_readable_rows(feeds: Mapping[str, DataFrame], warehouse: Warehouse, layer: str = "quarantine") -> DataFrame:
    """Write the staging tables of customers, orders and events from the rows whose date can be read.

    All other rows go unchanged to a table of the feed's name in ``layer``, where they can be mended. Returns how many
    rows were set aside per ``table_name``, ``row_id`` and ``bad_value``.
    """
    reports = []
    for feed, model, key, column, readable in DATED_FEEDS:
        warehouse.materialize(build_model(model, {feed: feeds[feed].where(readable(column))}), "stg", model)
        warehouse.materialize(feeds[feed].where(~readable(column)), layer, feed)
        found = [F.lit(feed).alias("table_name"), F.col(key).cast("bigint").alias("row_id"), F.col(column).alias("bad_value")]
        reports.append(warehouse.table(layer, feed).groupBy(*found).agg(F.count(F.lit(1)).alias("row_count")))
    return functools.reduce(DataFrame.unionByName, reports)

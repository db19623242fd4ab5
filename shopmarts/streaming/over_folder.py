"""The streams as functions of ``(spark, folder)``: run to the end of the input, return the mart.

Each call starts a fresh stream over the feeds of ``folder`` with an
``availableNow`` trigger, waits until every file present at the start is
processed, and returns the stream's current result. Stream outputs go under
the session's warehouse folder and progress under its checkpoint folder
(``spark.checkpoint.dir``), both of which a cluster puts on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopmarts.streaming import marts as sm
from shopmarts.streaming.sources import read_feed_stream


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; streams cannot run without one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before starting a stream")
    return root.rstrip("/")


def stream_run_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new output folder and checkpoint folder for one run of stream ``name``."""
    run = f"{name}-{uuid.uuid4().hex[:12]}"
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/streams/{run}", f"{checkpoint_root(spark)}/streams/{run}"


def stream_land_events(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = stream_run_paths(spark, "land_events")
    sm.start_land_events(read_feed_stream(spark, folder, "raw_events"), out, checkpoint).awaitTermination()
    return sm.current_events(spark, out)


def stream_event_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = stream_run_paths(spark, "event_counts_hourly")
    raw = read_feed_stream(spark, folder, "raw_events")
    sm.start_event_counts_hourly(raw, out, checkpoint).awaitTermination()
    return sm.current_event_counts_hourly(spark, out)


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = stream_run_paths(spark, "daily_revenue")
    orders = read_feed_stream(spark, folder, "raw_orders")
    items = read_feed_stream(spark, folder, "raw_order_items")
    sm.start_daily_revenue(orders, items, out, checkpoint).awaitTermination()
    return sm.current_daily_revenue(spark, out)


def stream_paid_by_order(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = stream_run_paths(spark, "paid_by_order")
    sm.start_paid_by_order(read_feed_stream(spark, folder, "payment_export"), out, checkpoint).awaitTermination()
    return sm.current_paid_by_order(spark, out)


def stream_funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = stream_run_paths(spark, "funnel_by_day")
    sm.start_funnel_by_day(read_feed_stream(spark, folder, "raw_events"), out, checkpoint).awaitTermination()
    return sm.current_funnel_by_day(spark, out)

"""The streams: land events, hourly event counts, daily revenue, paid totals, the daily funnel.

Each ``start_*`` function takes streaming DataFrames of raw feed rows, a
folder for its output and a checkpoint folder, and starts the query. Each
``current_*`` function reads what the stream has committed so far as a lazy
DataFrame with the same columns and values as the batch query of the same
purpose. The cleaning is the batch staging code itself: staging models are
plain ``select`` projections, so they apply to streams unchanged.

No stream uses a watermark, because a late row must still count in its own
hour or date however late it is. The state therefore holds one entry per
key (an event hour, type and session; an order id; a payment id), spread over
the shuffle partitions, which is what an exact answer requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopmarts.functions.clock import hour_start
from shopmarts.functions.money import MONEY
from shopmarts.operators import analytics, marts, reconcile, staging
from shopmarts.streaming.keyed_log import keyed_log_sink, latest


def _start(
    df: DataFrame, log_root: str, checkpoint: str, name: str, available_now: bool, keys: list[str], ddl: str
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(keyed_log_sink(log_root, keys, ddl))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---- landing -----------------------------------------------------------------


def start_land_events(
    raw_events: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving event, cleaned as in staging, to a Parquet table.

    The file sink commits each batch's files in its own log under the table
    folder, and the checkpoint records which input files were read, so a
    restart neither loses nor repeats a row. Repeated deliveries are kept.
    """
    writer = (
        staging.stg_events(raw_events)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
        .queryName("land_events")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed events table: only files of committed batches are read."""
    return spark.read.parquet(table_path)


# ---- hourly event counts ----------------------------------------------------

_HOURLY_KEY = ["window_start", "event_type", "session_id"]
_HOURLY_STATE = (
    "window_start timestamp_ntz, event_type string, session_id string, events bigint"
)


def start_event_counts_hourly(
    raw_events: DataFrame, log_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Count events per hour, event type and session as they arrive.

    The hour is the event time truncated to the hour, without a zone; an
    event without a time counts in the NULL hour rather than being dropped.
    Keeping the session in the key is what makes the distinct session count exact; the counts per hour and type are summed when read.
    """
    events = staging.stg_events(raw_events)
    per_session = events.groupBy(
        hour_start("event_ts").alias("window_start"),
        "event_type",
        "session_id",
    ).agg(F.count(F.lit(1)).alias("events"))
    return _start(per_session, log_root, checkpoint, "event_counts_hourly", available_now, _HOURLY_KEY, _HOURLY_STATE)


def current_event_counts_hourly(spark: SparkSession, log_root: str) -> DataFrame:
    """Events and distinct sessions per hour and event type, from the stream's log."""
    per_session = latest(spark, log_root, _HOURLY_KEY, _HOURLY_STATE)
    return per_session.groupBy("window_start", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count("session_id").cast("bigint").alias("sessions"),
    )


# ---- daily revenue -----------------------------------------------------------

_ORDER_KEY = ["is_line", "order_id", "customer_id", "order_date", "is_valid_sale"]
_ORDER_STATE = (
    "is_line boolean, order_id bigint, customer_id bigint, order_date date, is_valid_sale boolean, "
    "copies bigint, gross_revenue decimal(22,2)"
)


def start_daily_revenue(
    raw_orders: DataFrame,
    raw_order_items: DataFrame,
    log_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Count every distinct header and sum the lines of every order, in any order of arrival.

    Headers and lines are unioned into one stream. A header's entry is keyed by
    all the values that the mart reads, so an order sent again with another
    status or date is a row of its own, as in the order fact, and exact repeats
    are a count. Lines are summed per order id; lines without an id belong to
    no order and are left out.
    """
    headers = staging.stg_orders(raw_orders).select(
        F.lit(False).alias("is_line"),
        *_ORDER_KEY[1:],
        F.lit(None).cast("decimal(12,2)").alias("line_revenue"),
    )
    lines = staging.stg_order_items(raw_order_items).where("order_id IS NOT NULL").select(
        F.lit(True).alias("is_line"),
        "order_id",
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(None).cast("date").alias("order_date"),
        F.lit(None).cast("boolean").alias("is_valid_sale"),
        "line_revenue",
    )
    entries = headers.unionByName(lines).groupBy(*_ORDER_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.sum("line_revenue").alias("gross_revenue")
    )
    return _start(entries, log_root, checkpoint, "daily_revenue", available_now, _ORDER_KEY, _ORDER_STATE)


def current_daily_revenue(spark: SparkSession, log_root: str) -> DataFrame:
    """The daily revenue mart over what the stream has seen, via the batch mart code.

    Headers meet the sums of their lines by order id, with the order fact's
    revenue rules; repeated headers weigh as often as they came.
    """
    entries = latest(spark, log_root, _ORDER_KEY, _ORDER_STATE)
    sums = entries.where("is_line").select("order_id", "gross_revenue")
    headers = entries.where("NOT is_line").drop("gross_revenue").join(sums, "order_id", "left")
    gross = F.coalesce(F.col("gross_revenue").cast(MONEY), F.lit(0).cast(MONEY))
    net = F.when(F.col("is_valid_sale"), gross).otherwise(F.lit(0).cast(MONEY))
    return marts.daily_revenue(headers.withColumn("net_revenue", net), copies="copies")


# ---- paid totals per order ---------------------------------------------------

_PAYMENT_STATE = (
    "payment_id string, order_id string, amount_paid decimal(18,2), status string, export_line bigint"
)


def start_paid_by_order(
    payment_export: DataFrame, log_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Remember the first row in file order of every payment id as payments arrive.

    ``min_by`` on the file position keeps the earliest row of an id within a
    batch and across batches, so a repeat that arrives later never replaces
    it. The aggregate is combined map-side before the shuffle, so even a
    payment id (or the NULL id) repeated many times moves one row per task.
    """
    normalized = reconcile.recon_normalize(payment_export)
    first = normalized.groupBy("payment_id").agg(
        F.min_by(F.struct("order_id", "amount_paid", "status", "export_line"), "export_line").alias(
            "_first"
        )
    )
    flat = first.select(
        "payment_id",
        *[F.col(f"_first.{c}").alias(c) for c in ("order_id", "amount_paid", "status", "export_line")],
    )
    return _start(flat, log_root, checkpoint, "paid_by_order", available_now, ["payment_id"], _PAYMENT_STATE)


def current_paid_by_order(spark: SparkSession, log_root: str) -> DataFrame:
    """Paid totals per order over the first row of every payment id seen so far."""
    first_rows = latest(spark, log_root, ["payment_id"], _PAYMENT_STATE)
    return reconcile.recon_paid_by_order(first_rows)


# ---- daily funnel -----------------------------------------------------------

_SESSION_STATE = "session_id string, started timestamp_ntz, viewed int, carted int, purchased int"


def start_funnel_by_day(
    raw_events: DataFrame, log_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the start of every session and the steps it reached as events arrive.

    A late event can add a step, or become the first of its session and so move
    the session to an earlier date. The log then holds the session's new state, and
    the date it left no longer counts it.
    """
    sessions = analytics.session_steps(staging.stg_events(raw_events))
    return _start(sessions, log_root, checkpoint, "funnel_by_day", available_now, ["session_id"], _SESSION_STATE)


def current_funnel_by_day(spark: SparkSession, log_root: str) -> DataFrame:
    """The daily funnel over the sessions that the stream has seen."""
    return analytics.funnel_of_sessions(latest(spark, log_root, ["session_id"], _SESSION_STATE))

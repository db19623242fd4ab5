"""Questions about the order of events in time: sessions before orders, ordered funnels, open sessions.

One visitor can have a tenth of all events, so nothing here gathers a customer
or a session in one task. Time is cut into spans of a fixed length, and what
earlier spans contribute is carried into each from small per-span totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions.clock import hour_start, microseconds
from shopmarts.operators.analytics import session_steps
from shopmarts.operators.staging import first_per_key

FUNNEL_MINUTES = 30


def order_sessions(stg_orders: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Every order with its customer's latest session that started at or before it.

    One row per order id. A session is all events with one customer id and one session id. Of
    sessions that start together the one with the smallest id counts. Without a
    session, or without an order time, ``session_id`` and ``session_start`` are NULL.
    """
    orders = first_per_key(stg_orders, ["order_id"], [F.asc_nulls_last("customer_id"), F.asc_nulls_last("order_ts")])
    sessions = (
        stg_events.where("customer_id IS NOT NULL")
        .groupBy("customer_id", "session_id")
        .agg(F.min("event_ts").alias("at"))
        .where("at IS NOT NULL")
        .groupBy("customer_id", "at")
        .agg(F.min("session_id").alias("session_id"))
    )
    moments = (
        sessions.withColumn("session", F.struct("at", "session_id"))
        .unionByName(orders.select("order_id", "customer_id", F.col("order_ts").alias("at")), allowMissingColumns=True)
        .withColumn("hour", hour_start("at"))
    )
    # Within an hour the last session before the order; an order follows a session of the same instant.
    so_far = Window.partitionBy("customer_id", "hour").orderBy("at", F.col("order_id").isNotNull())
    same_hour = F.last("session", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Else the last session of the customer's earlier hours, of which there are few.
    hours = moments.groupBy("customer_id", "hour").agg(F.max("session").alias("session"))
    earlier = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("customer_id", "hour", F.last("session", ignorenulls=True).over(earlier).alias("carried"))
    found = moments.withColumn("same_hour", same_hour).where("order_id IS NOT NULL")
    found = found.drop("session", "session_id").join(carried, ["customer_id", "hour"], "left")
    session = F.coalesce("same_hour", "carried")
    return found.select(
        "order_id",
        "customer_id",
        F.col("at").alias("order_ts"),
        session["session_id"].alias("session_id"),
        session["at"].alias("session_start"),
    )


def ordered_funnel(stg_events: DataFrame, minutes: int = FUNNEL_MINUTES) -> DataFrame:
    """Per day the sessions that went from a view to an add to cart and on to a purchase in ``minutes``.

    Steps must follow each other in time, and the last must lie at most
    ``minutes`` after the view; other events may lie between. Sessions and their dates are
    those of :func:`shopmarts.operators.analytics.funnel_by_day`.
    """
    limit = minutes * 60_000_000
    steps = (
        stg_events.where(F.col("event_type").isin("view", "add_to_cart", "purchase") & F.col("event_ts").isNotNull())
        .select("session_id", "event_type", microseconds("event_ts").alias("at"))
        .distinct()
    )
    # A chain fits into the limit, so each span only needs its own events and those of the one before.
    span = F.floor(F.col("at") / limit)
    visits = F.when(F.col("event_type") == "purchase", F.array(span)).otherwise(F.array(span, span + 1))
    steps = steps.select("*", F.explode(visits).alias("span"))
    before = Window.partitionBy("session_id", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def at(step: str, value: Column) -> Column:
        return F.when(F.col("event_type") == step, value)

    # The latest view before each cart; then the latest such view before each purchase.
    steps = steps.withColumn("view", F.max(at("view", F.col("at"))).over(before))
    steps = steps.withColumn("carted_view", F.max(at("add_to_cart", F.col("view"))).over(before))
    reached = steps.groupBy("session_id").agg(
        F.max(at("add_to_cart", F.col("at") - F.col("view") <= limit)).alias("in_cart"),
        F.max(at("purchase", F.col("at") - F.col("carted_view") <= limit)).alias("bought"),
    )
    sessions = session_steps(stg_events).join(reached, "session_id", "left")
    return (
        sessions.groupBy(F.col("started").cast("date").alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("viewed") == 1).alias("viewed"),
            F.count_if("in_cart").alias("carted"),
            F.count_if("bought").alias("purchased"),
        )
        .orderBy(F.asc_nulls_last("session_date"))
    )


def peak_sessions_hourly(stg_events: DataFrame) -> DataFrame:
    """Per clock hour the largest number of sessions open at one moment.

    A session is open from its first to its last event, both included. Hours
    in which none is open have no row.
    """
    sessions = stg_events.groupBy("session_id").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    sessions = sessions.where("first IS NOT NULL")
    # Sessions open at the start of an hour: those of an earlier hour that last into it.
    hours = sessions.groupBy(hour_start("first").alias("from"), hour_start("last").alias("to")).agg(
        F.count(F.lit(1)).alias("n")
    )
    every = F.explode(F.sequence("from", "to", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    open_at_start = hours.select(every, F.when(F.col("hour_start") > F.col("from"), F.col("n")).otherwise(0).alias("n"))

    # What changes within an hour, minute by minute and then moment by moment.
    opened = sessions.select(F.col("first").alias("at"), F.lit(1).alias("opens"), F.lit(0).alias("closes"))
    closed = sessions.select(F.col("last").alias("at"), F.lit(0).alias("opens"), F.lit(1).alias("closes"))
    moments = opened.unionByName(closed).groupBy("at").agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
    moments = moments.select("*", hour_start("at").alias("hour_start"), F.minute("at").alias("minute"))
    minute = ["hour_start", "minute"]
    earlier = Window.partitionBy("hour_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy(*minute).agg(F.sum(F.col("opens") - F.col("closes")).alias("change"))
    minutes = minutes.select(*minute, F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    inside = Window.partitionBy(*minute).orderBy("at")
    opens = F.sum("opens").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    closes = F.coalesce(F.sum("closes").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    changes = moments.withColumn("change", opens - closes).join(minutes, minute)
    rise = changes.select("hour_start", F.lit(0).alias("n"), (F.col("carried") + F.col("change")).alias("rise"))
    both = open_at_start.unionByName(rise, allowMissingColumns=True)
    highest = F.sum("n") + F.greatest(F.coalesce(F.max("rise"), F.lit(0)), F.lit(0))
    return both.groupBy("hour_start").agg(highest.cast("bigint").alias("peak_sessions"))

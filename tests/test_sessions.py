"""Sessions before orders, ordered funnels and open sessions on small made-up cases, against plain loops."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shopmarts.functions.clock import microseconds
from shopmarts.operators import sessions

EVENTS = "event_id bigint, customer_id bigint, session_id string, event_ts timestamp_ntz, event_type string, product_id bigint"
START = dt.datetime(2026, 3, 29, 1, 0)


def events(spark, rows):
    return spark.createDataFrame([(i, c, s, t, k, None) for i, (c, s, t, k) in enumerate(rows)], EVENTS)


def crowded(seed, n=900):
    """One visitor with most events, times that collide, and sessions across several hours."""
    rng = random.Random(seed)
    kinds, out = ["view", "view", "add_to_cart", "purchase", "remove_from_cart"], []
    for _ in range(n):
        visitor = rng.choice([1, 1, 1, 1, 2, 3, None])
        at = START + dt.timedelta(minutes=rng.randrange(0, 600, 5), microseconds=rng.choice([0, 0, 1]))
        out.append((visitor, f"s{visitor}-{rng.randrange(12)}", at, rng.choice(kinds)))
    return out


def test_microseconds_ignore_the_session_time_zone(spark):
    times = [dt.datetime(2026, 3, 29, 2, 30), dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2026, 1, 1, 0, 0, 1, 5)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        got = [r[0] for r in df.select(microseconds("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for t in times]


def test_orders_find_the_latest_session_before_them(spark):
    rng, rows = random.Random(1), crowded(1)
    orders = [(i, rng.choice([1, 1, 2, 3, 9]), START + dt.timedelta(minutes=rng.randrange(-5, 700, 5))) for i in range(200)]
    orders += [(500, 1, None), orders[0], orders[0]]
    begun = {}
    for c, s, t, _ in rows:
        if c is not None:
            begun[c, s] = min(t, begun.get((c, s), t))
    expected = set()
    for i, c, t in set(orders):
        before = [(at, s) for (owner, s), at in begun.items() if t and owner == c and at <= t]
        latest = max((at for at, _ in before), default=None)
        expected.add((i, c, t, min((s for at, s in before if at == latest), default=None), latest))
    df = spark.createDataFrame(orders, "order_id bigint, customer_id bigint, order_ts timestamp_ntz")
    got = [tuple(r) for r in sessions.order_sessions(df, events(spark, rows)).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_ordered_funnel_matches_a_loop(spark):
    rows = crowded(2) + crowded(3, 60)
    rows += [(7, "exact", START, "view"), (7, "exact", START + dt.timedelta(minutes=1), "add_to_cart")]
    rows += [(7, "exact", START + dt.timedelta(minutes=30), "purchase")]
    rows += [(8, "same", START, k) for k in ("view", "add_to_cart", "purchase")]
    by_session, limit = {}, dt.timedelta(minutes=30)
    for _, s, t, k in rows:
        by_session.setdefault(s, []).append((t, k))
    expected = {}
    for steps in by_session.values():
        views, carts, buys = ([t for t, k in steps if k == kind] for kind in ("view", "add_to_cart", "purchase"))
        chains = [(v, c) for v in views for c in carts if v < c <= v + limit]
        bought = any(c < p <= v + limit for v, c in chains for p in buys)
        day = expected.setdefault(min(steps)[0].date(), [0, 0, 0, 0])
        for i, reached in enumerate((True, bool(views), bool(chains), bought)):
            day[i] += reached
    got = {r[0]: list(r[1:]) for r in sessions.ordered_funnel(events(spark, rows)).collect()}
    assert got == expected


def test_peak_sessions_match_a_count_at_every_moment(spark):
    rows = crowded(4, 80) + [(5, "long", START, "view"), (5, "long", START + dt.timedelta(hours=30), "view")]
    rows += [(6, "end", START + dt.timedelta(hours=2), "view"), (6, "begin", START + dt.timedelta(hours=2), "view")]
    spans = {}
    for _, s, t, _ in rows:
        first, last = spans.get(s, (t, t))
        spans[s] = min(first, t), max(last, t)
    hours, moments = set(), {first for first, _ in spans.values()}
    for first, last in spans.values():
        at = first.replace(minute=0, second=0, microsecond=0)
        while at <= last:
            hours.add(at)
            at += dt.timedelta(hours=1)
    expected = {}
    for at in moments | hours:
        hour, n = at.replace(minute=0, second=0, microsecond=0), sum(a <= at <= b for a, b in spans.values())
        expected[hour] = max(n, expected.get(hour, 0))
    got = {r[0]: r[1] for r in sessions.peak_sessions_hourly(events(spark, rows)).collect()}
    assert got == expected


def test_no_events(spark):
    none = events(spark, [])
    orders = spark.createDataFrame([(1, 2, START)], "order_id bigint, customer_id bigint, order_ts timestamp_ntz")
    assert [tuple(r) for r in sessions.order_sessions(orders, none).collect()] == [(1, 2, START, None, None)]
    assert sessions.ordered_funnel(none).count() == sessions.peak_sessions_hourly(none).count() == 0
    assert sessions.order_sessions(orders.where(F.lit(False)), none).count() == 0

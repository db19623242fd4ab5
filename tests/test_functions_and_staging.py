"""Text and money expressions and the staging rules, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopmarts.functions import hour_start, is_plain_decimal, parse_money, strip_whitespace, to_cents, trim_spaces
from shopmarts.operators import marts, staging


def test_trim_spaces_keeps_tabs_and_strips_no_break_spaces(spark):
    df = spark.createDataFrame([(" a ",), (" b\t",), ("　c ",), (None,)], "s string")
    got = [r[0] for r in df.select(trim_spaces("s")).collect()]
    assert got == ["a", "b\t", "c", None]


def test_strip_whitespace_removes_every_kind(spark):
    df = spark.createDataFrame([("\tORD-1  \n",), (" x\u0085",)], "s string")
    assert [r[0] for r in df.select(strip_whitespace("s")).collect()] == ["ORD-1", "x"]


def test_to_cents_rounds_half_up_from_shortest_text(spark):
    df = spark.createDataFrame([(12.345,), (1.005,), (-2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(to_cents("x")).collect()]
    assert got == [Decimal("12.35"), Decimal("1.01"), Decimal("-2.68"), None]


def test_plain_decimal_and_parse_money(spark):
    df = spark.createDataFrame([(" 10.5 ",), ("1e3",), ("abc",), (None,), ("-0.005",), ("7.",)], "s string")
    rows = df.select(is_plain_decimal("s").alias("ok"), "s").collect()
    assert [r.ok for r in rows] == [True, False, False, False, True, True]
    money = df.where(is_plain_decimal("s")).select(parse_money("s")).collect()
    assert [r[0] for r in money] == [Decimal("10.50"), Decimal("-0.01"), Decimal("7.00")]


def test_stg_customers_keeps_one_row_per_id_smallest_email(spark):
    raw = spark.createDataFrame(
        [
            (1, " Ann ", "Lee", " B@X.COM", " us", "SMB ", "2025-01-02"),
            (1, "Ann", "Lee", "a@x.com ", "US", "smb", "2025-01-02"),
            (1, "Ann", "Lee", None, "US", "smb", "2025-01-02"),
            (2, "Bo", None, None, None, None, None),
            (2, "Bo", None, None, None, None, None),
        ],
        "customer_id bigint, first_name string, last_name string, email string, "
        "country string, segment string, signup_date string",
    )
    rows = sorted(staging.stg_customers(raw).collect())
    assert len(rows) == 2
    assert rows[0].email == "a@x.com" and rows[0].country == "US" and rows[0].segment == "smb"
    assert rows[0].signup_date == dt.date(2025, 1, 2)
    assert rows[1].customer_id == 2 and rows[1].email is None


def test_stg_orders_flags_valid_sales_by_allow_list(spark):
    raw = spark.createDataFrame(
        [
            (1, 9, "2026-07-01 10:00:00", "COMPLETED ", " web"),
            (2, 9, "2026-07-01T23:59:59", " Shipped", "Web"),
            (3, 9, None, "on_hold", None),
            (4, 9, "2026-07-02 00:00:00", None, "ios"),
        ],
        "order_id bigint, customer_id bigint, order_ts string, status string, channel string",
    )
    rows = {r.order_id: r for r in staging.stg_orders(raw).collect()}
    assert rows[1].is_valid_sale and rows[2].is_valid_sale
    assert rows[2].order_date == dt.date(2026, 7, 1)
    assert rows[3].is_valid_sale is False and rows[3].order_date is None
    assert rows[4].is_valid_sale is None
    assert rows[1].channel == "web" and rows[2].channel == "Web"


def test_fct_orders_counts_repeated_headers_and_ignores_unknown_lines(spark):
    orders = staging.stg_orders(
        spark.createDataFrame(
            [
                (1, 5, "2026-07-01 10:00:00", "completed", "web"),
                (1, 5, "2026-07-01 10:00:00", "completed", "web"),
                (2, 6, "2026-07-01 11:00:00", "cancelled", "ios"),
                (3, 7, "2026-07-02 11:00:00", "shipped", "ios"),
            ],
            "order_id bigint, customer_id bigint, order_ts string, status string, channel string",
        )
    )
    items = staging.stg_order_items(
        spark.createDataFrame(
            [(10, 1, 100, 2, 1.005), (11, 1, 101, -1, 3.0), (12, 2, 100, 1, 5.0), (13, 99, 100, 1, 9.0)],
            "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price double",
        )
    )
    fct = {(r.order_id, i): r for i, r in enumerate(marts.fct_orders(orders, items).orderBy("order_id").collect())}
    rows = list(fct.values())
    assert len(rows) == 4
    first = rows[0]
    assert first.item_count == 2 and first.units == 1 and first.gross_revenue == Decimal("-0.99")
    assert rows[2].net_revenue == Decimal("0.00") and rows[2].gross_revenue == Decimal("5.00")
    assert rows[3].item_count == 0 and rows[3].net_revenue == Decimal("0.00")
    daily = {r.order_date: r for r in marts.daily_revenue(marts.fct_orders(orders, items)).collect()}
    assert daily[dt.date(2026, 7, 1)].orders == 2 and daily[dt.date(2026, 7, 1)].buyers == 1
    assert daily[dt.date(2026, 7, 1)].revenue == Decimal("-1.98")
    assert daily[dt.date(2026, 7, 2)].avg_order_value == Decimal("0.00")


def test_staging_models_stream_unchanged(spark):
    """Staging models are projections only, so they apply to streams as they are."""
    raw = spark.createDataFrame([], "event_id bigint, customer_id bigint, session_id string, "
                                    "event_ts string, event_type string, product_id bigint")
    plan = staging.stg_events(raw)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" not in plan and "Window" not in plan


def test_hour_start_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame(
        [("2026-07-20 10:59:59.5",), ("2026-03-08 02:30:00",), (None,)], "t string"
    ).select(F.col("t").cast("timestamp_ntz").alias("t"))
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, "America/New_York")
    try:
        got = [r.h for r in df.select(hour_start("t").alias("h")).collect()]
    finally:
        spark.conf.set(key, before)
    assert [str(h) if h else None for h in got] == ["2026-07-20 10:00:00", "2026-03-08 02:00:00", None]

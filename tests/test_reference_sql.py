"""Models, report, check and reconciliation step equals its DuckDB statement."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from shop_tables import data_folder, duck_over

from shopmarts.operators.reference_sql import needs, reference_sql
from shopmarts.operators.star import build_star
from shopmarts.plans import over_folder as q
from shopmarts.sources.feeds import load_feeds
from shopmarts.streaming import over_folder as s

# Queries whose row order is part of the result: the number of leading
# columns that form the sort key (ties on it may come in any order).
ORDERED = {
    "daily_revenue": 1,
    "top_products": 3,
    "top_customers": 3,
    "revenue_by_channel": 2,
    "funnel_by_day": 1,
    "ordered_funnel": 1,
    "quality_contract_run": 1,
    "check_unique": 1,
    "check_not_null": 1,
    "check_accepted_values": 1,
    "check_relationships": 1,
    "check_row_count_min": 1,
    "recon_report": 1,
    "recon_exceptions": 1,
}

BATCH = [
    "stg_products",
    "stg_orders",
    "stg_order_items",
    "stg_events",
    "dim_customers",
    "dim_products",
    "customer_lifetime_value",
    "daily_revenue",
    "total_revenue",
    "valid_orders",
    "avg_order_value",
    "top_products",
    "top_customers",
    "revenue_by_channel",
    "revenue_consistency",
    "funnel_by_day",
    "check_not_null",
    "check_unique",
    "check_accepted_values",
    "check_relationships",
    "check_row_count_min",
    "check_freshness",
    "check_custom",
    "quality_contract_run",
    "quality_verdict",
    "recon_validate",
    "recon_normalize",
    "recon_dedupe_payments",
    "recon_duplicate_count",
    "recon_paid_by_order",
    "recon_balances",
    "recon_report",
    "recon_orphan_payments",
    "recon_exceptions",
    "recon_summary",
    "recon_currency_totals",
    "revenue_by_category_month",
    "repeat_purchase_rate",
    "product_profit",
    "conversion_by_segment",
    "products_bought_together",
    "revenue_by_country",
    "order_sessions",
    "ordered_funnel",
    "peak_sessions_hourly",
]

STREAMS = {
    "stream_land_events": "stg_events",
    "stream_event_counts_hourly": "event_counts_hourly",
    "stream_daily_revenue": "daily_revenue",
    "stream_paid_by_order": "recon_paid_by_order",
    "stream_funnel_by_day": "funnel_by_day",
}

FOLDERS = ["sf0.01", "odd"]


def _compare(spark_df, sql_name, folder, order_key, label):
    duck = duck_over(data_folder(folder))
    star = build_star(load_feeds(spark_df.sparkSession, data_folder(folder)))
    for given in needs(sql_name):
        duck.register(given, star[given].toArrow())
    expected = duck.execute(reference_sql(sql_name)).fetchall()
    names = [d[0] for d in duck.description]
    assert spark_df.columns == names, f"{label}: columns {spark_df.columns} vs {names}"
    assert_same_rows(spark_df.collect(), expected, order_key=order_key, label=label)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", BATCH)
def test_batch_query_matches_sql(spark, name, folder):
    df = getattr(q, name)(spark, data_folder(folder))
    _compare(df, name, folder, ORDERED.get(name), f"{name}@{folder}")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_final_result_matches_batch_sql(spark, name, folder):
    df = getattr(s, name)(spark, data_folder(folder))
    _compare(df, STREAMS[name], folder, None, f"{name}@{folder}")

"""Every model, report, check and job as a function of ``(spark, folder)``.

``folder`` holds the shop feeds and finance exports as ``<name>.parquet``.
Models and reports are lazy DataFrames built straight over the feeds; jobs
(landing, refresh, the ELT run, reconciliation, round trips) write to the
session's warehouse folder (``spark.sql.warehouse.dir``) and return what they
report. The parameters the shop uses day to day are the defaults below.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators import analytics, quality, sessions, summaries
from shopmarts.operators import reconcile as rc
from shopmarts.operators.noise import inject_duplicates as _inject_duplicates
from shopmarts.operators.noise import inject_text_noise as _inject_text_noise
from shopmarts.operators.star import build_star
from shopmarts.plans import document_totals, jobs, late_delivery
from shopmarts.plans.reconciliation import reconcile_exports as _reconcile_exports
from shopmarts.sources.csv import read_csv_feed, write_csv
from shopmarts.sources.feeds import RAW_SCHEMAS, load_feeds, read_parquet_feed
from shopmarts.sources.warehouse import Warehouse

# The shop's reporting instant: midnight starting its "today", without a zone.
SHOP_INSTANT = "2026-07-23 00:00:00"
MAX_AGE_DAYS = 2


def star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return build_star(load_feeds(spark, folder))


def _model(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return star(spark, folder)[name]

    run.__name__ = name
    run.__doc__ = f"The ``{name}`` model over the feeds in ``folder``."
    return run


stg_customers = _model("stg_customers")
stg_products = _model("stg_products")
stg_orders = _model("stg_orders")
stg_order_items = _model("stg_order_items")
stg_events = _model("stg_events")
dim_customers = _model("dim_customers")
dim_products = _model("dim_products")
fct_orders = _model("fct_orders")
customer_lifetime_value = _model("customer_lifetime_value")
daily_revenue = _model("daily_revenue")


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.total_revenue(star(spark, folder)["fct_orders"])


def valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.valid_orders(star(spark, folder)["fct_orders"])


def avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.avg_order_value(star(spark, folder)["fct_orders"])


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    m = star(spark, folder)
    return analytics.top_products(m["stg_order_items"], m["dim_products"], m["fct_orders"], k=5)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_customers(star(spark, folder)["customer_lifetime_value"], k=3)


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_by_channel(star(spark, folder)["fct_orders"])


def revenue_consistency(spark: SparkSession, folder: str) -> DataFrame:
    m = star(spark, folder)
    return analytics.revenue_consistency(
        m["fct_orders"],
        m["daily_revenue"],
        analytics.revenue_by_channel(m["fct_orders"]),
        m["customer_lifetime_value"],
        m["dim_customers"],
    )


def headline_report(spark: SparkSession, folder: str) -> DataFrame:
    m = star(spark, folder)
    return analytics.headline_report(
        m["fct_orders"], m["stg_order_items"], m["dim_products"], m["customer_lifetime_value"]
    )


def funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.funnel_by_day(star(spark, folder)["stg_events"])


def approx_daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_daily_buyers(star(spark, folder)["fct_orders"])


# ---- quality -------------------------------------------------------------


def _lazy_tables(spark: SparkSession, folder: str):
    m = star(spark, folder)
    layers = {
        "stg_customers": "stg",
        "stg_products": "stg",
        "stg_orders": "stg",
        "stg_order_items": "stg",
        "stg_events": "stg",
    }
    return {f"{layers.get(name, 'marts')}.{name}": df for name, df in m.items()}


def _checks_of_kind(kind: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        checks = quality.checks_of_kind(quality.standard_contract(SHOP_INSTANT, MAX_AGE_DAYS), kind)
        report = quality.run_checks(checks, _lazy_tables(spark, folder))
        return report.select("name", "failing_rows", "passed")

    run.__name__ = f"check_{kind}"
    run.__doc__ = f"The standard contract's ``{kind}`` checks over the models of ``folder``."
    return run


check_not_null = _checks_of_kind("not_null")
check_unique = _checks_of_kind("unique")
check_accepted_values = _checks_of_kind("accepted_values")
check_relationships = _checks_of_kind("relationships")
check_row_count_min = _checks_of_kind("row_count_min")
check_freshness = _checks_of_kind("freshness")


def check_custom(spark: SparkSession, folder: str) -> DataFrame:
    """A user rule as a check: staged order lines must have a positive quantity."""
    rule = quality.RowRule("stg.stg_order_items", "positive_quantity", F.col("quantity") <= 0)
    report = quality.run_checks([rule], _lazy_tables(spark, folder))
    return report.select("name", "kind", "failing_rows", "passed")


def _published(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse(spark)
    jobs.publish_for_quality(load_feeds(spark, folder), warehouse)
    return warehouse


def quality_contract_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema from ``folder``, then run the 18 standard checks on it."""
    return jobs.run_quality(_published(spark, folder), SHOP_INSTANT, MAX_AGE_DAYS)


def quality_verdict(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_verdict(quality_contract_run(spark, folder))


def quality_failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema from ``folder``, then list the rows behind every failed row-level check."""
    checks = quality.standard_contract(SHOP_INSTANT, MAX_AGE_DAYS)
    return quality.failing_rows(checks, jobs.published_tables(_published(spark, folder)))


# ---- reconciliation --------------------------------------------------------


def _exports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_parquet_feed(spark, folder, "order_export"),
        read_parquet_feed(spark, folder, "payment_export"),
    )


def _recon(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return rc.reconcile(*_exports(spark, folder))


def recon_validate(spark: SparkSession, folder: str) -> DataFrame:
    return rc.recon_validate(*_exports(spark, folder))


def recon_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return _recon(spark, folder)["normalized"]


def recon_dedupe_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _recon(spark, folder)["deduped"]


def recon_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return _recon(spark, folder)["duplicates"]


def recon_paid_by_order(spark: SparkSession, folder: str) -> DataFrame:
    return _recon(spark, folder)["paid_by_order"]


def recon_balances(spark: SparkSession, folder: str) -> DataFrame:
    return _recon(spark, folder)["balances"]


def recon_report(spark: SparkSession, folder: str) -> DataFrame:
    return _recon(spark, folder)["report"]


def recon_orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _recon(spark, folder)["orphans"]


def recon_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    return _recon(spark, folder)["exceptions"]


def recon_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _recon(spark, folder)["summary"]


def recon_currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rc.recon_currency_totals(_recon(spark, folder)["report"])


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return analytics.revenue_by_category_month(s["stg_order_items"], s["dim_products"], s["fct_orders"])


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return analytics.repeat_purchase_rate(s["dim_customers"], s["stg_orders"])


def product_profit(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return analytics.product_profit(s["stg_order_items"], s["dim_products"], s["fct_orders"])


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return analytics.products_bought_together(s["stg_order_items"], s["fct_orders"])


def conversion_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return analytics.conversion_by_segment(s["stg_events"], s["dim_customers"])


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return analytics.revenue_by_country(s["fct_orders"], s["dim_customers"])


def order_sessions(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return sessions.order_sessions(s["stg_orders"], s["stg_events"])


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.ordered_funnel(star(spark, folder)["stg_events"])


def peak_sessions_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.peak_sessions_hourly(star(spark, folder)["stg_events"])


def _output_dir(spark: SparkSession, folder: str, job: str) -> str:
    """A folder for a job's outputs under the warehouse, one per input folder."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/outputs/{job}-{tag}"


def reconcile_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the exports of ``folder``; outputs go under the warehouse folder."""
    orders, payments = _exports(spark, folder)
    return _reconcile_exports(orders, payments, _output_dir(spark, folder, "reconciliation"))


# ---- noise, round trips and jobs -------------------------------------------


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_parquet_feed(spark, folder, "raw_customers")
    return _inject_duplicates(raw, "customer_id", rate=0.02, seed=42)


def inject_text_noise(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_parquet_feed(spark, folder, "raw_customers")
    return _inject_text_noise(raw, "email", "customer_id", seed=42)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer feed as CSV and read it back by header, values untouched."""
    raw = read_parquet_feed(spark, folder, "raw_customers")
    path = _output_dir(spark, folder, "raw_customers_csv")
    write_csv(raw, path)
    return read_csv_feed(spark, path, RAW_SCHEMAS["raw_customers"], multi_line=True)


def materialize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``daily_revenue`` as ``marts.daily_revenue``; report the rows written."""
    warehouse = Warehouse(spark)
    rows = warehouse.materialize(star(spark, folder)["daily_revenue"], "marts", "daily_revenue")
    return spark.createDataFrame([("marts.daily_revenue", rows)], jobs.COUNTS_SCHEMA)


def land_raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.land_raw_feeds(load_feeds(spark, folder), Warehouse(spark))


def refresh_models(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feeds of ``folder``, then rebuild the ten models from the raw layer."""
    warehouse = Warehouse(spark)
    jobs.land_raw_feeds(load_feeds(spark, folder), warehouse)
    return jobs.refresh_models(warehouse)


def elt_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run over ``folder``: land, refresh, check; the report with the verdict."""
    return jobs.run_elt(load_feeds(spark, folder), Warehouse(spark), SHOP_INSTANT, MAX_AGE_DAYS).report


def publish_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order fact and the clickstream of ``folder``, each divided by date; rows per table and date."""
    return late_delivery.publish_by_date(load_feeds(spark, folder), Warehouse(spark))


def active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one summary of buyers per date of ``folder``, and answer from the summaries alone."""
    warehouse = Warehouse(spark)
    warehouse.materialize(summaries.daily_buyers(star(spark, folder)["stg_orders"]), "marts", "daily_buyers")
    return summaries.active_buyers(warehouse.table("marts", "daily_buyers"))


def token_totals_restated(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the token totals of the first delivery of texts, then apply the second."""
    warehouse = Warehouse(spark)
    document_totals.publish_token_totals(warehouse, read_parquet_feed(spark, folder, "raw_documents"))
    return document_totals.restate_token_totals(warehouse, read_parquet_feed(spark, folder, "document_changes"))

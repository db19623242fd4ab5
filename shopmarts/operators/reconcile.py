"""Reconcile the finance order export with the payment export.

Both exports arrive as text. Order ids are matched after stripping every kind
of white space and upper-casing; payment statuses after stripping and
lower-casing; amounts are read as money rounded half up to cents. Payments are
deduplicated by payment id, keeping the first row in file order (the smallest
``export_line``), before successful payments are totalled per order. Every
order export row, repeated ones included, then gets the whole paid total of
its id, a balance and a label.

Labels are decided first-match in this order: overpaid (balance < 0),
underpaid (balance > 0 and something was paid), unpaid (nothing paid),
matched. An order with a negative paid total and an open balance therefore
falls through to matched; that quirk of the original report is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions.money import MONEY, is_plain_decimal, parse_money
from shopmarts.functions.text import strip_whitespace
from shopmarts.operators.analytics import one_row
from shopmarts.operators.staging import first_per_key

REQUIRED_ORDER_COLUMNS = ("order_id", "customer", "order_total")
REQUIRED_PAYMENT_COLUMNS = ("payment_id", "order_id", "amount_paid", "status")
PAID_STATUS = "paid"


def normalize_order_id(c) -> F.Column:
    return F.upper(strip_whitespace(c))


def _validate_one(
    spark: SparkSession, df: DataFrame, label: str, required: tuple[str, ...], amount: str
) -> DataFrame:
    missing = sorted(set(required) - set(df.columns))
    if amount in df.columns:
        counts = df.agg(F.count_if(~is_plain_decimal(amount)).cast("bigint").alias("invalid_amounts"))
    else:
        counts = spark.range(1).select(F.lit(None).cast("bigint").alias("invalid_amounts"))
    return counts.select(
        F.lit(label).alias("export"),
        F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_columns"),
        "invalid_amounts",
        (F.lit(not missing) & F.coalesce(F.col("invalid_amounts") == 0, F.lit(False))).alias(
            "accepted"
        ),
    )


def recon_validate(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per export: missing required columns, unreadable amounts, accepted."""
    spark = orders.sparkSession
    return _validate_one(spark, orders, "orders", REQUIRED_ORDER_COLUMNS, "order_total").unionByName(
        _validate_one(spark, payments, "payments", REQUIRED_PAYMENT_COLUMNS, "amount_paid")
    )


def recon_normalize(payments: DataFrame) -> DataFrame:
    """Payments with clean order ids and statuses and amounts in cents."""
    return payments.select(
        "payment_id",
        normalize_order_id("order_id").alias("order_id"),
        parse_money("amount_paid").alias("amount_paid"),
        F.lower(strip_whitespace("status")).alias("status"),
        "export_line",
    )


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Order export rows with clean ids and totals in cents; extra columns pass through."""
    extra = [c for c in orders.columns if c not in REQUIRED_ORDER_COLUMNS]
    return orders.select(
        normalize_order_id("order_id").alias("order_id"),
        "customer",
        parse_money("order_total").alias("order_total"),
        *extra,
    )


def recon_dedupe_payments(normalized_payments: DataFrame, order_col: str = "export_line") -> DataFrame:
    """The first row in file order for each payment id (NULL ids count as one id)."""
    return first_per_key(normalized_payments, ["payment_id"], [F.asc(order_col)])


def recon_duplicate_count(payments: DataFrame) -> DataFrame:
    """Rows removed by deduplication: for every payment id seen n times, n - 1."""
    per_id = payments.groupBy("payment_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_payment_rows_removed")
    )


def recon_paid_by_order(deduped_payments: DataFrame, paid_status: str = PAID_STATUS) -> DataFrame:
    """Total of successful deduplicated payments per normalised order id."""
    return (
        deduped_payments.where((F.col("status") == paid_status) & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("amount_paid").cast(MONEY).alias("paid_total"))
    )


def recon_balances(normalized_orders: DataFrame, paid_by_order: DataFrame) -> DataFrame:
    """Every order row with its paid total (0.00 when none) and open balance."""
    joined = normalized_orders.join(paid_by_order, "order_id", "left")
    paid = F.coalesce(F.col("paid_total"), F.lit(0).cast(MONEY))
    return joined.select(
        *normalized_orders.columns,
        paid.alias("paid_total"),
        (F.col("order_total") - paid).cast(MONEY).alias("balance"),
    )


def reconciliation_status() -> F.Column:
    balance, paid = F.col("balance"), F.col("paid_total")
    return (
        F.when(balance < 0, "overpaid")
        .when((balance > 0) & (paid > 0), "underpaid")
        .when(paid == 0, "unpaid")
        .otherwise("matched")
    )


def recon_report(balances: DataFrame) -> DataFrame:
    """Balances labelled matched, unpaid, underpaid or overpaid, ordered by order id."""
    return balances.withColumn("reconciliation_status", reconciliation_status()).orderBy(
        F.asc_nulls_last("order_id")
    )


def recon_exceptions(report: DataFrame) -> DataFrame:
    """The report rows that need review (anything but matched), ordered by order id."""
    return report.where(F.col("reconciliation_status") != "matched").orderBy(
        F.asc_nulls_last("order_id")
    )


def recon_orphan_payments(
    deduped_payments: DataFrame, normalized_orders: DataFrame, paid_status: str = PAID_STATUS
) -> DataFrame:
    """Successful deduplicated payments whose order id is not in the order export.

    A NULL order id matches only a NULL id in the export (null-safe anti-join).
    """
    paid = deduped_payments.where(F.col("status") == paid_status)
    known = normalized_orders.select(F.col("order_id").alias("_known"))
    return paid.join(known, paid["order_id"].eqNullSafe(known["_known"]), "left_anti").select(
        "payment_id", "order_id", "amount_paid", "export_line"
    )


def recon_summary(report: DataFrame, orphans: DataFrame, duplicates: DataFrame) -> DataFrame:
    """One row of outcome counts, orphans, removed duplicates and money totals."""
    status = F.col("reconciliation_status")

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)

    outcomes = report.agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(status == "matched").cast("bigint").alias("matched"),
        F.count_if(status != "matched").cast("bigint").alias("exceptions"),
        total("order_total").alias("order_value"),
        total("paid_total").alias("paid_value"),
        total("balance").alias("open_balance"),
    )
    orphan_ids = orphans.agg(F.count_distinct("payment_id").cast("bigint").alias("orphan_payments"))
    return one_row(outcomes, orphan_ids, duplicates).select(
        "orders",
        "matched",
        "exceptions",
        "orphan_payments",
        "duplicate_payment_rows_removed",
        "order_value",
        "paid_value",
        "open_balance",
    )


def recon_currency_totals(report: DataFrame) -> DataFrame:
    """Outcome counts and money totals per currency, as written in the order export.

    Nothing is converted; payments count in the currency of the order they match.
    """
    matched = F.col("reconciliation_status") == "matched"
    return report.groupBy("currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(matched).alias("matched"),
        F.count_if(~matched).alias("exceptions"),
        F.sum("order_total").cast(MONEY).alias("order_value"),
        F.sum("paid_total").cast(MONEY).alias("paid_value"),
        F.sum("balance").cast(MONEY).alias("open_balance"),
    )


def reconcile(orders: DataFrame, payments: DataFrame, order_col: str = "export_line") -> dict[str, DataFrame]:
    """All reconciliation frames, lazily, from the two raw exports.

    ``payments`` needs a file-order column (``order_col``); it is renamed to
    ``export_line`` in the outputs.
    """
    if order_col != "export_line":
        payments = payments.withColumnRenamed(order_col, "export_line")
    normalized = recon_normalize(payments)
    deduped = recon_dedupe_payments(normalized)
    paid = recon_paid_by_order(deduped)
    norm_orders = normalize_orders(orders)
    balances = recon_balances(norm_orders, paid)
    report = recon_report(balances)
    orphans = recon_orphan_payments(deduped, norm_orders)
    duplicates = recon_duplicate_count(payments)
    return {
        "normalized": normalized,
        "deduped": deduped,
        "paid_by_order": paid,
        "orders": norm_orders,
        "balances": balances,
        "report": report,
        "exceptions": recon_exceptions(report),
        "orphans": orphans,
        "duplicates": duplicates,
        "summary": recon_summary(report, orphans, duplicates),
    }

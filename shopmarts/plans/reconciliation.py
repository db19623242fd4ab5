"""The reconciliation job: validate both exports, reconcile, write three outputs.

Validation is one action that must succeed before anything is written; a
rejected export raises ``ValueError`` and leaves the outputs untouched. The
deduplicated payments and the balances are then checkpointed once to the
session's checkpoint folder, so the report, the exceptions and the summary are
all read from those copies instead of joining the exports three times.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shopmarts.operators import reconcile as rc
from shopmarts.sources.csv import read_csv_feed, read_csv_text, replace_csv
from shopmarts.sources.file_order import read_csv_in_file_order


def reconcile_exports(
    orders: DataFrame, payments: DataFrame, output_dir: str, order_col: str = "export_line"
) -> DataFrame:
    """Reconcile the exports and write report, exceptions and summary under ``output_dir``.

    Outputs are CSV folders ``reconciliation``, ``exceptions`` and ``summary``,
    each replacing its earlier version once it is complete. Returns the summary row.
    """
    verdicts = rc.recon_validate(orders, payments).collect()
    rejected = [v for v in verdicts if not v["accepted"]]
    if rejected:
        detail = "; ".join(
            f"{v['export']}: missing {list(v['missing_columns'])}, "
            f"{v['invalid_amounts']} unreadable amounts"
            for v in rejected
        )
        raise ValueError(f"export rejected: {detail}")
    if order_col != "export_line":
        payments = payments.withColumnRenamed(order_col, "export_line")
    known = rc.normalize_orders(orders).checkpoint(eager=True)
    first_payments = rc.recon_dedupe_payments(rc.recon_normalize(payments)).checkpoint(eager=True)
    balances = rc.recon_balances(known, rc.recon_paid_by_order(first_payments)).checkpoint(eager=True)
    report = rc.recon_report(balances)
    computed = rc.recon_summary(
        report, rc.recon_orphan_payments(first_payments, known), rc.recon_duplicate_count(payments)
    )
    summary = orders.sparkSession.createDataFrame(computed.collect(), computed.schema)
    out = output_dir.rstrip("/")
    outputs = [
        (report, f"{out}/reconciliation", False),
        (rc.recon_exceptions(report), f"{out}/exceptions", False),
        (summary, f"{out}/summary", True),
    ]
    # The outputs read only the checkpoint and the one summary row, so they are written side by side.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        for done in [pool.submit(replace_csv, df, path, single_file=single) for df, path, single in outputs]:
            done.result()
    return summary


REPORT_SCHEMA = (
    "order_id string, customer string, order_total decimal(18,2), order_date string, currency string, "
    "paid_total decimal(18,2), balance decimal(18,2), reconciliation_status string"
)


def reconcile_csv_files(
    spark: SparkSession, orders_path: str, payments_path: str, output_dir: str, multi_line: bool = True
) -> DataFrame:
    """Reconcile two exports delivered as CSV files or folders; return the written report.

    Payments count in file order: the first row of a payment id wins. Outputs
    and rejections are those of :func:`reconcile_exports`. Each file is read by one task, since values may hold line
    breaks; where none do, ``multi_line=False`` lets many tasks share a large file.
    """
    orders = read_csv_text(spark, orders_path, multi_line=multi_line)
    payments = read_csv_in_file_order(spark, [payments_path], line_col="export_line", multi_line=multi_line)
    reconcile_exports(orders, payments, output_dir)
    return read_csv_feed(spark, f"{output_dir.rstrip('/')}/reconciliation", REPORT_SCHEMA, multi_line=multi_line)

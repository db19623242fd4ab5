SELECT
    CAST(count(*) AS BIGINT) AS orders,
    CAST(count(*) FILTER (WHERE reconciliation_status = 'matched') AS BIGINT) AS matched,
    CAST(count(*) FILTER (WHERE reconciliation_status <> 'matched') AS BIGINT) AS exceptions,
    (SELECT CAST(count(DISTINCT payment_id) AS BIGINT) FROM recon_orphan_payments) AS orphan_payments,
    (SELECT duplicate_payment_rows_removed FROM recon_duplicate_count) AS duplicate_payment_rows_removed,
    CAST(COALESCE(sum(order_total), 0) AS DECIMAL(18, 2)) AS order_value,
    CAST(COALESCE(sum(paid_total), 0) AS DECIMAL(18, 2)) AS paid_value,
    CAST(COALESCE(sum(balance), 0) AS DECIMAL(18, 2)) AS open_balance
FROM recon_report

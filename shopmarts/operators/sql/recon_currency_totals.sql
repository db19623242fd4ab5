-- Reconciliation outcomes and totals per currency.
SELECT currency, count(*) AS orders, count(*) FILTER (reconciliation_status = 'matched') AS matched,
       count(*) FILTER (reconciliation_status <> 'matched') AS exceptions,
       sum(order_total)::DECIMAL(18, 2) AS order_value, sum(paid_total)::DECIMAL(18, 2) AS paid_value,
       sum(balance)::DECIMAL(18, 2) AS open_balance
FROM recon_report GROUP BY currency

SELECT order_id, CAST(sum(amount_paid) AS DECIMAL(18, 2)) AS paid_total
FROM recon_dedupe_payments
WHERE status = 'paid' AND order_id IS NOT NULL
GROUP BY order_id

-- Successful payments whose id matches no export order; NULL matches only NULL.
SELECT payment_id, order_id, amount_paid, export_line
FROM recon_dedupe_payments AS p
WHERE status = 'paid'
  AND NOT EXISTS (SELECT 1 FROM recon_orders AS o WHERE o.order_id IS NOT DISTINCT FROM p.order_id)

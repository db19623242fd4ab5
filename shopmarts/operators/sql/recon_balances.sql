SELECT o.order_id, o.customer, o.order_total, o.order_date, o.currency,
       CAST(COALESCE(p.paid_total, 0) AS DECIMAL(18, 2)) AS paid_total,
       CAST(o.order_total - COALESCE(p.paid_total, 0) AS DECIMAL(18, 2)) AS balance
FROM recon_orders AS o
LEFT JOIN recon_paid_by_order AS p ON o.order_id = p.order_id

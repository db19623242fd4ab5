SELECT * FROM recon_report WHERE reconciliation_status <> 'matched' ORDER BY order_id

-- First row in file order per payment id; NULL ids form one id.
SELECT payment_id, order_id, amount_paid, status, export_line
FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY export_line) AS rn
    FROM recon_normalize
) AS r
WHERE rn = 1

-- First matching label: overpaid, underpaid, unpaid, else matched.
SELECT *,
       CASE WHEN balance < 0 THEN 'overpaid'
            WHEN balance > 0 AND paid_total > 0 THEN 'underpaid'
            WHEN paid_total = 0 THEN 'unpaid'
            ELSE 'matched' END AS reconciliation_status
FROM recon_balances
ORDER BY order_id

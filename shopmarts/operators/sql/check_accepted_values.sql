-- Rows outside the exact allow-lists; NULL passes.
SELECT name, failing_rows, failing_rows = 0 AS passed FROM (
    SELECT 1 AS pos, 'accepted_values: marts.fct_orders.status' AS name,
           CAST(count(*) FILTER (WHERE status NOT IN ('completed', 'shipped', 'cancelled', 'returned'))
                AS BIGINT) AS failing_rows FROM fct_orders
    UNION ALL SELECT 2, 'accepted_values: marts.dim_customers.segment',
           CAST(count(*) FILTER (WHERE segment NOT IN ('consumer', 'smb', 'enterprise')) AS BIGINT)
           FROM dim_customers
) AS c ORDER BY pos

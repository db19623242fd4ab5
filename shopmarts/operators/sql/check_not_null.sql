-- NULL counts on the key and critical columns of the standard contract.
SELECT name, failing_rows, failing_rows = 0 AS passed FROM (
    SELECT 1 AS pos, 'not_null: marts.dim_customers.customer_id' AS name,
           CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failing_rows FROM dim_customers
    UNION ALL SELECT 2, 'not_null: marts.dim_customers.email',
           CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) FROM dim_customers
    UNION ALL SELECT 3, 'not_null: marts.fct_orders.order_id',
           CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM fct_orders
    UNION ALL SELECT 4, 'not_null: marts.fct_orders.customer_id',
           CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM fct_orders
    UNION ALL SELECT 5, 'not_null: marts.fct_orders.net_revenue',
           CAST(count(*) FILTER (WHERE net_revenue IS NULL) AS BIGINT) FROM fct_orders
) AS c ORDER BY pos

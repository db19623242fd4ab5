-- Child rows whose non-NULL key has no parent.
SELECT name, failing_rows, failing_rows = 0 AS passed FROM (
    SELECT 1 AS pos, 'relationships: marts.fct_orders.customer_id -> marts.dim_customers.customer_id' AS name,
           (SELECT CAST(count(*) AS BIGINT) FROM fct_orders AS f WHERE f.customer_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM dim_customers AS d WHERE d.customer_id = f.customer_id))
           AS failing_rows
    UNION ALL SELECT 2, 'relationships: stg.stg_order_items.order_id -> marts.fct_orders.order_id',
           (SELECT CAST(count(*) AS BIGINT) FROM stg_order_items AS i WHERE i.order_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM fct_orders AS f WHERE f.order_id = i.order_id))
    UNION ALL SELECT 3, 'relationships: stg.stg_order_items.product_id -> marts.dim_products.product_id',
           (SELECT CAST(count(*) AS BIGINT) FROM stg_order_items AS i WHERE i.product_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM dim_products AS p WHERE p.product_id = i.product_id))
) AS c ORDER BY pos

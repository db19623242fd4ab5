-- Surplus rows on each key of the standard contract; NULLs form one value.
SELECT name, failing_rows, failing_rows = 0 AS passed FROM (
    SELECT 1 AS pos, 'unique: marts.dim_customers.customer_id' AS name,
           (SELECT CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM
              (SELECT customer_id, count(*) AS n FROM dim_customers GROUP BY customer_id) AS g WHERE n > 1)
           AS failing_rows
    UNION ALL SELECT 2, 'unique: marts.dim_products.product_id',
           (SELECT CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM
              (SELECT product_id, count(*) AS n FROM dim_products GROUP BY product_id) AS g WHERE n > 1)
    UNION ALL SELECT 3, 'unique: marts.fct_orders.order_id',
           (SELECT CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM
              (SELECT order_id, count(*) AS n FROM fct_orders GROUP BY order_id) AS g WHERE n > 1)
    UNION ALL SELECT 4, 'unique: marts.customer_lifetime_value.customer_id',
           (SELECT CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM
              (SELECT customer_id, count(*) AS n FROM customer_lifetime_value GROUP BY customer_id) AS g
            WHERE n > 1)
    UNION ALL SELECT 5, 'unique: marts.daily_revenue.order_date',
           (SELECT CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM
              (SELECT order_date, count(*) AS n FROM daily_revenue GROUP BY order_date) AS g WHERE n > 1)
) AS c ORDER BY pos

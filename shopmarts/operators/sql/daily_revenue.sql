-- Revenue per order date; the average is rounded half up in whole cents.
SELECT
    order_date,
    CAST(orders AS BIGINT) AS orders,
    CAST(buyers AS BIGINT) AS buyers,
    CAST(revenue AS DECIMAL(18, 2)) AS revenue,
    CAST(CASE WHEN orders = 0 THEN NULL
         ELSE CAST(sign(revenue) * ((2 * CAST(abs(revenue) * 100 AS HUGEINT) + orders) // (2 * orders))
                   AS DECIMAL(18, 2)) * 0.01
         END AS DECIMAL(12, 2)) AS avg_order_value
FROM (
    SELECT order_date,
           count(*) FILTER (WHERE is_valid_sale) AS orders,
           count(DISTINCT customer_id) FILTER (WHERE is_valid_sale) AS buyers,
           sum(net_revenue) AS revenue
    FROM fct_orders
    GROUP BY order_date
) AS d
ORDER BY order_date ASC NULLS LAST

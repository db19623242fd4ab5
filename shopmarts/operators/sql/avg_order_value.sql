SELECT CAST(sum(net_revenue) AS DOUBLE)
       / CAST(NULLIF(count(*) FILTER (WHERE is_valid_sale), 0) AS DOUBLE) AS avg_order_value
FROM fct_orders

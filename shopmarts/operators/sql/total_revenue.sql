SELECT CAST(sum(net_revenue) AS DECIMAL(18, 2)) AS total_revenue FROM fct_orders

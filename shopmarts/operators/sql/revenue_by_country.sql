SELECT date_trunc('month', order_date)::DATE AS month, c.country, sum(f.net_revenue)::DECIMAL(18,2) AS net_revenue
FROM fct_orders f LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
WHERE f.is_valid_sale
GROUP BY ALL

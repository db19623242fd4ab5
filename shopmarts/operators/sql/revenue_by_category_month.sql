-- Revenue of valid sales per month and category, one row per order and line.
SELECT date_trunc('month', f.order_date)::DATE AS month, p.category,
       ifnull(sum(i.line_revenue), 0)::DECIMAL(18, 2) AS net_revenue
FROM stg_order_items i JOIN fct_orders f ON f.order_id = i.order_id AND f.is_valid_sale
LEFT JOIN dim_products p ON p.product_id = i.product_id
GROUP BY 1, 2

-- Best sellers by line revenue of valid sales, grouped by name and category.
SELECT p.product_name, p.category, CAST(sum(i.line_revenue) AS DECIMAL(18, 2)) AS revenue
FROM stg_order_items AS i
JOIN dim_products AS p ON i.product_id = p.product_id
JOIN fct_orders AS f ON i.order_id = f.order_id
WHERE f.is_valid_sale
GROUP BY p.product_name, p.category
ORDER BY revenue DESC NULLS LAST, p.product_name ASC NULLS LAST, p.category ASC NULLS LAST
LIMIT 5

-- Units, revenue and profit of valid sales for every catalog product.
WITH lines AS (
    SELECT i.* FROM stg_order_items i JOIN fct_orders f ON f.order_id = i.order_id AND f.is_valid_sale
)
SELECT p.product_id, ifnull(sum(l.quantity), 0)::BIGINT AS units,
       ifnull(sum(l.line_revenue), 0)::DECIMAL(18, 2) AS revenue,
       if(p.cost IS NULL, NULL, ifnull(sum(l.line_revenue - l.quantity * p.cost), 0))::DECIMAL(18, 2) AS profit
FROM dim_products p LEFT JOIN lines l ON l.product_id = p.product_id
GROUP BY p.product_id, p.cost

-- The product dimension.
SELECT product_id, product_name, category, price, cost, unit_margin
FROM stg_products

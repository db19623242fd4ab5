-- Typed order lines; line revenue from the raw quantity and price, rounded once.
SELECT
    CAST(order_item_id AS BIGINT) AS order_item_id,
    CAST(order_id AS BIGINT) AS order_id,
    CAST(product_id AS BIGINT) AS product_id,
    CAST(quantity AS INTEGER) AS quantity,
    CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10, 2)) AS unit_price,
    CAST(CAST(quantity * unit_price AS VARCHAR) AS DECIMAL(12, 2)) AS line_revenue
FROM raw_order_items

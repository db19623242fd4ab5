SELECT 'positive_quantity: stg.stg_order_items' AS name, 'custom' AS kind,
       CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS failing_rows,
       count(*) FILTER (WHERE quantity <= 0) = 0 AS passed
FROM stg_order_items

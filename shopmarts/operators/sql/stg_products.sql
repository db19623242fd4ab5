-- Trimmed catalog with money in cents; margin from the raw doubles, rounded once.
SELECT
    CAST(product_id AS BIGINT) AS product_id,
    regexp_replace(product_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS product_name,
    regexp_replace(category, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS category,
    CAST(CAST(price AS VARCHAR) AS DECIMAL(10, 2)) AS price,
    CAST(CAST(cost AS VARCHAR) AS DECIMAL(10, 2)) AS cost,
    CAST(CAST(price - cost AS VARCHAR) AS DECIMAL(10, 2)) AS unit_margin
FROM raw_products

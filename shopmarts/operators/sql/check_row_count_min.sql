SELECT name, failing_rows, failing_rows = 0 AS passed FROM (
    SELECT 1 AS pos, 'row_count_min(1): marts.fct_orders' AS name,
           CAST(CASE WHEN count(*) < 1 THEN 1 ELSE 0 END AS BIGINT) AS failing_rows FROM fct_orders
    UNION ALL SELECT 2, 'row_count_min(1): marts.dim_customers',
           CAST(CASE WHEN count(*) < 1 THEN 1 ELSE 0 END AS BIGINT) FROM dim_customers
) AS c ORDER BY pos

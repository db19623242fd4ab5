SELECT CAST(count(*) FILTER (WHERE is_valid_sale) AS BIGINT) AS valid_orders FROM fct_orders

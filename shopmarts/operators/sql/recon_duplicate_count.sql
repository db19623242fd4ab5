SELECT CAST(COALESCE(sum(n - 1), 0) AS BIGINT) AS duplicate_payment_rows_removed
FROM (SELECT payment_id, count(*) AS n FROM payment_export GROUP BY payment_id) AS g

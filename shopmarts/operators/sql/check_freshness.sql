-- Calendar days from the newest order to the instant, against a two-day limit.
SELECT 'freshness(2d): marts.fct_orders.order_ts' AS name,
       CAST(CASE WHEN date_diff('day', CAST(max(order_ts) AS DATE), DATE '2026-07-23') > 2 THEN 1 ELSE 0 END
            AS BIGINT) AS failing_rows,
       CASE WHEN date_diff('day', CAST(max(order_ts) AS DATE), DATE '2026-07-23') > 2 THEN false ELSE true END
           AS passed
FROM fct_orders

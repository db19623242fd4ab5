-- Typed order headers with normalised status and the valid-sale flag.
SELECT
    CAST(order_id AS BIGINT) AS order_id,
    CAST(customer_id AS BIGINT) AS customer_id,
    CAST(order_ts AS TIMESTAMP) AS order_ts,
    CAST(CAST(order_ts AS TIMESTAMP) AS DATE) AS order_date,
    lower(regexp_replace(status, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS status,
    lower(regexp_replace(status, '^\p{Zs}+|\p{Zs}+$', '', 'g')) IN ('completed', 'shipped') AS is_valid_sale,
    regexp_replace(channel, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS channel
FROM raw_orders

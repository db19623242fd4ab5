-- Typed clickstream with normalised event types.
SELECT
    CAST(event_id AS BIGINT) AS event_id,
    CAST(customer_id AS BIGINT) AS customer_id,
    CAST(session_id AS VARCHAR) AS session_id,
    CAST(event_ts AS TIMESTAMP) AS event_ts,
    lower(regexp_replace(event_type, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS event_type,
    CAST(product_id AS BIGINT) AS product_id
FROM raw_events

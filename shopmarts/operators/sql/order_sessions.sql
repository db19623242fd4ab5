-- Every order beside each session of its customer that began by then; the latest one stays.
SELECT o.order_id, o.customer_id, o.order_ts, s.session_id, s.began AS session_start
FROM (SELECT DISTINCT order_id, customer_id, order_ts FROM stg_orders) o
LEFT JOIN (
    SELECT customer_id, session_id, min(event_ts) AS began
    FROM stg_events WHERE customer_id IS NOT NULL GROUP BY ALL
) s ON s.customer_id = o.customer_id AND s.began <= o.order_ts
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY s.began DESC NULLS LAST, s.session_id) = 1

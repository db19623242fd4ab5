-- How far the sessions of each customer segment got.
WITH visits AS (
    SELECT session_id, min(customer_id) AS customer_id, list(event_type) AS steps
    FROM stg_events GROUP BY session_id
)
SELECT c.segment, count(*) AS sessions,
       count(*) FILTER (list_contains(steps, 'view')) AS with_view,
       count(*) FILTER (list_contains(steps, 'add_to_cart')) AS with_cart,
       count(*) FILTER (list_contains(steps, 'purchase')) AS with_purchase,
       with_purchase / sessions AS purchase_rate
FROM visits LEFT JOIN dim_customers c USING (customer_id)
GROUP BY c.segment

-- Sessions per start date and how many reached each funnel step.
SELECT
    session_date,
    CAST(count(*) AS BIGINT) AS sessions,
    CAST(sum(has_view) AS BIGINT) AS with_view,
    CAST(sum(has_cart) AS BIGINT) AS with_cart,
    CAST(sum(has_purchase) AS BIGINT) AS with_purchase,
    CAST(sum(has_purchase) AS DOUBLE) / count(*) AS purchase_rate
FROM (
    SELECT session_id,
           CAST(min(event_ts) AS DATE) AS session_date,
           max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS has_view,
           max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS has_cart,
           max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS has_purchase
    FROM stg_events
    GROUP BY session_id
) AS s
GROUP BY session_date
ORDER BY session_date ASC NULLS LAST

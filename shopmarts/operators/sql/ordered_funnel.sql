-- Every view with every later cart and purchase of its session.
WITH chains AS (
    SELECT v.session_id, bool_or(c.event_ts IS NOT NULL) AS in_cart, bool_or(p.event_ts IS NOT NULL) AS bought
    FROM (SELECT DISTINCT session_id, event_ts FROM stg_events WHERE event_type = 'view') v
    LEFT JOIN stg_events c ON c.session_id = v.session_id AND c.event_type = 'add_to_cart'
        AND c.event_ts > v.event_ts AND c.event_ts <= v.event_ts + INTERVAL 30 MINUTE
    LEFT JOIN stg_events p ON p.session_id = v.session_id AND p.event_type = 'purchase'
        AND p.event_ts > c.event_ts AND p.event_ts <= v.event_ts + INTERVAL 30 MINUTE
    GROUP BY v.session_id
), starts AS (SELECT session_id, min(event_ts)::DATE AS session_date FROM stg_events GROUP BY session_id)
SELECT session_date, count(*) AS sessions, count(c.session_id) AS viewed,
    count(*) FILTER (in_cart) AS carted, count(*) FILTER (bought) AS purchased
FROM starts LEFT JOIN chains c USING (session_id)
GROUP BY session_date
ORDER BY session_date NULLS LAST

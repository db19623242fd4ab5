-- Events (repeated deliveries counted) and distinct sessions per hour and event type.
SELECT
    date_trunc('hour', event_ts) AS window_start,
    event_type,
    count(*) AS events,
    count(DISTINCT session_id) AS sessions
FROM stg_events
GROUP BY date_trunc('hour', event_ts), event_type

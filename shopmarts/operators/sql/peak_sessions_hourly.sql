-- The number of open sessions is highest at a session's start or at the start of an hour.
WITH spans AS (
    SELECT session_id, min(event_ts) AS began, max(event_ts) AS ended FROM stg_events GROUP BY session_id
), hours AS (
    SELECT DISTINCT unnest(generate_series(date_trunc('hour', began), date_trunc('hour', ended), INTERVAL 1 HOUR)) AS moment
    FROM spans
), moments AS (SELECT moment FROM hours UNION SELECT began FROM spans)
SELECT date_trunc('hour', moment) AS hour_start, max(n) AS peak_sessions
FROM (
    SELECT moment, count(s.began) AS n FROM moments LEFT JOIN spans s ON moment BETWEEN began AND ended GROUP BY moment
)
GROUP BY ALL

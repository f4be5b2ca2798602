-- uses: app_events
SELECT time_bucket(INTERVAL 1 HOUR, logged_at) AS hour_start, msg, count(*) AS error_count,
       count(DISTINCT file_name) AS server_count,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM app_events
WHERE lower(level) = 'error'
GROUP BY ALL

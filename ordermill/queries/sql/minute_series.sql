-- uses: valid_requests
WITH hours AS (
    SELECT DISTINCT file_name, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start FROM valid_requests
), minutes AS (
    SELECT file_name, hour_start + to_minutes(unnest(range(60))) AS minute_start FROM hours
)
SELECT file_name, minute_start, count(ts) AS requests, count(*) FILTER (status >= 500) AS failures,
       avg(duration_ms) AS mean_ms, max(duration_ms) AS max_ms
FROM minutes
LEFT JOIN (SELECT *, time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start FROM valid_requests)
    USING (file_name, minute_start)
GROUP BY file_name, minute_start

-- uses: valid_requests
WITH whole_log AS (
    SELECT count(*) AS requests, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds
    FROM valid_requests
)
SELECT method, count(*) AS requests, count(*) / (SELECT requests FROM whole_log) AS request_share,
       avg((status >= 500)::INTEGER) AS failure_share,
       avg(duration_ms) AS mean_ms, min(duration_ms) AS min_ms, max(duration_ms) AS max_ms,
       count(*) / (SELECT nullif(seconds, 0) FROM whole_log) AS requests_per_second
FROM valid_requests
GROUP BY method

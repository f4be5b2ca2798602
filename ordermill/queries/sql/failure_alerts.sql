-- uses: valid_requests
SELECT window_start, count(*) AS requests, count(*) FILTER (status >= 500) AS failures,
       failures / requests AS failure_share
FROM (
    SELECT status, time_bucket(INTERVAL 1 MINUTE, ts) - to_minutes(unnest(range(5))) AS window_start
    FROM valid_requests
)
GROUP BY window_start
HAVING failures >= 3 AND 10 * failures > requests

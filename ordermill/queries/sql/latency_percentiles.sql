-- uses: valid_requests
WITH sorted AS (
    SELECT method, split_part(url, '?', 1) AS url_path, count(*) AS requests,
           list(duration_ms ORDER BY duration_ms) AS durations
    FROM valid_requests
    GROUP BY ALL
)
SELECT method, url_path, requests,
       durations[(50 * requests + 99) // 100] AS p50_ms,
       durations[(95 * requests + 99) // 100] AS p95_ms,
       durations[(99 * requests + 99) // 100] AS p99_ms,
       durations[requests] AS max_ms
FROM sorted
